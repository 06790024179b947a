-- uses: check_not_null, check_market_prices
WITH required AS (
    SELECT 'silver_odds' AS model,
        unnest(['snapshot_ts', 'bookmaker', 'decimal_odds', 'implied_probability']) AS column_name
    UNION ALL SELECT 'silver_markets', unnest(['snapshot_ts', 'question', 'yes_price'])
    UNION ALL SELECT 'divergence_mart',
        unnest(['team', 'draftkings_prob', 'polymarket_prob', 'divergence'])
)
SELECT *, failures = 0 AS passed
FROM (
    SELECT model, 'not_null_' || column_name AS check_name, count(found.model) AS failures
    FROM required
    LEFT JOIN check_not_null found USING (model, column_name)
    GROUP BY ALL
    UNION ALL
    SELECT 'silver_odds', 'probability_range', count(*)
    FROM silver_odds
    WHERE NOT (implied_probability > 0 AND implied_probability < 1)
    UNION ALL
    SELECT 'silver_markets', 'market_prices', count(*) FROM check_market_prices
)
