-- Each line's price at each snapshot, with its price at the snapshot before.
-- uses: quotes
SELECT event_id, bookmaker, market_type, outcome_name, snapshot_ts, max(decimal_odds) AS price,
    lag(price) OVER (
        PARTITION BY event_id, bookmaker, market_type, outcome_name ORDER BY snapshot_ts
    ) AS price_before
FROM quotes
WHERE decimal_odds > 1 AND bookmaker IS NOT NULL AND market_type IS NOT NULL
    AND outcome_name IS NOT NULL
GROUP BY event_id, bookmaker, market_type, outcome_name, snapshot_ts
