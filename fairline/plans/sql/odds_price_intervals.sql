-- uses: line_steps
SELECT event_id, bookmaker, market_type, outcome_name, min(snapshot_ts) AS valid_from,
    lead(valid_from) OVER (
        PARTITION BY event_id, bookmaker, market_type, outcome_name ORDER BY moves
    ) AS valid_to,
    price AS decimal_odds, count(*) AS snapshots
FROM (
    SELECT *, count(*) FILTER (price != price_before) OVER (
        PARTITION BY event_id, bookmaker, market_type, outcome_name ORDER BY snapshot_ts
    ) AS moves
    FROM line_steps
)
GROUP BY event_id, bookmaker, market_type, outcome_name, moves, price
