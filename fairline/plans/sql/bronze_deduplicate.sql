SELECT 'bookmaker_odds' AS source, event_id, NULL::BIGINT AS market_id, snapshot_ts,
    first_load AS loaded_at, copies
FROM (
    SELECT * EXCLUDE (loaded_at), min(loaded_at) AS first_load, count(*) AS copies
    FROM bookmaker_odds
    GROUP BY ALL
)
UNION ALL
SELECT 'prediction_markets', NULL, market_id, snapshot_ts, first_load, copies
FROM (
    SELECT * EXCLUDE (loaded_at), min(loaded_at) AS first_load, count(*) AS copies
    FROM prediction_markets
    GROUP BY ALL
)
