-- uses: quotes
SELECT event_id, snapshot_ts, bookmaker, market_type, outcome_name, decimal_odds,
    1 / nullif(decimal_odds, 0) AS implied_probability
FROM quotes
WHERE decimal_odds <= 1
