-- uses: divergence_mart
SELECT model, column_name, snapshot_ts, subject
FROM (
    SELECT 'silver_odds' AS model, snapshot_ts, outcome_name AS subject,
        unnest(['snapshot_ts', 'bookmaker', 'decimal_odds', 'implied_probability']) AS column_name,
        unnest([
            snapshot_ts IS NULL, bookmaker IS NULL, decimal_odds IS NULL,
            implied_probability IS NULL
        ]) AS missing
    FROM silver_odds
    UNION ALL
    SELECT 'silver_markets', snapshot_ts, slug, unnest(['snapshot_ts', 'question', 'yes_price']),
        unnest([snapshot_ts IS NULL, question IS NULL, yes_price IS NULL])
    FROM silver_markets
    UNION ALL
    SELECT 'divergence_mart', snapshot_date::TIMESTAMP, team,
        unnest(['team', 'draftkings_prob', 'polymarket_prob', 'divergence']),
        unnest([team IS NULL, draftkings_prob IS NULL, polymarket_prob IS NULL, divergence IS NULL])
    FROM divergence_mart
)
WHERE missing
