-- uses: screened_markets
SELECT market_id, snapshot_ts, outcomes, outcome_prices, reason
FROM screened_markets
WHERE reason IS NOT NULL
