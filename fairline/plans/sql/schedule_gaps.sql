WITH polls AS (
    SELECT 'odds' AS feed, sport_key_requested AS sport_key, snapshot_ts FROM bookmaker_odds
    UNION SELECT 'markets', 'all', snapshot_ts FROM prediction_markets
),
days AS (
    SELECT feed, sport_key,
        unnest(generate_series(min(snapshot_ts)::DATE, max(snapshot_ts)::DATE, INTERVAL 1 DAY))
            AS midnight
    FROM polls
    GROUP BY feed, sport_key
),
slots AS (
    SELECT feed, sport_key,
        timezone('UTC', timezone('Europe/London', midnight + to_hours(unnest([8, 20])))) AS slot_ts
    FROM days
)
SELECT s.feed, s.sport_key, s.slot_ts, count(p.snapshot_ts) AS runs, runs = 0 AS missed
FROM slots s
LEFT JOIN polls p ON p.feed = s.feed AND p.sport_key = s.sport_key
    AND p.snapshot_ts >= s.slot_ts AND p.snapshot_ts < s.slot_ts + INTERVAL 1 HOUR
GROUP BY s.feed, s.sport_key, s.slot_ts
