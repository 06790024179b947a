-- uses: usable_markets
SELECT market_id, snapshot_ts, question, outcomes, outcome_prices, 'Yes' AS outcome_yes_label,
    yes_price, no_price
FROM usable_markets
