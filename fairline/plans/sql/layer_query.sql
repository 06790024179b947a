-- uses: divergence_mart
SELECT d AS snapshot_date,
    (SELECT count(*) FROM bookmaker_odds WHERE snapshot_ts::DATE = d) AS bronze_odds_rows,
    (SELECT count(*) FROM prediction_markets WHERE snapshot_ts::DATE = d) AS bronze_market_rows,
    (SELECT count(*) FROM silver_odds WHERE snapshot_ts::DATE = d) AS silver_odds_rows,
    (SELECT count(*) FROM silver_markets WHERE snapshot_ts::DATE = d) AS silver_market_rows,
    (SELECT count(*) FROM divergence_mart mart WHERE mart.snapshot_date = d) AS gold_rows
FROM (
    SELECT snapshot_ts::DATE AS d FROM bookmaker_odds
    UNION SELECT snapshot_ts::DATE FROM prediction_markets
)
