SELECT feed, snapshot_ts::DATE AS snapshot_date, count(*) AS runs,
    count(*) FILTER (delay_us > 3600e6) AS late_runs, count(*) FILTER (loads > 1) AS reloaded_runs,
    max(delay_us) // 1000000 AS max_delay_seconds, max(last_load) AS settled_at
FROM (
    SELECT feed, snapshot_ts, epoch_us(min(loaded_at)) - epoch_us(snapshot_ts) AS delay_us,
        count(DISTINCT loaded_at) AS loads, max(loaded_at) AS last_load
    FROM (
        SELECT 'odds' AS feed, snapshot_ts, loaded_at FROM bookmaker_odds
        UNION ALL SELECT 'markets', snapshot_ts, loaded_at FROM prediction_markets
    )
    GROUP BY feed, snapshot_ts
)
GROUP BY feed, snapshot_date
