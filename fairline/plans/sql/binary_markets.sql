-- uses: screened_markets
SELECT market_id, snapshot_ts, question, outcomes, outcome_prices
FROM screened_markets
WHERE reason IS NULL OR reason = 'no_yes_price'
