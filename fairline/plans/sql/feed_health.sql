SELECT *, format('{:,} rows', row_count) AS rows_text
FROM (
    SELECT 'bookmaker_odds' AS source, count(*) AS row_count, max(snapshot_ts) AS latest_snapshot
    FROM bookmaker_odds
    UNION ALL SELECT 'polymarket_markets', count(*), max(snapshot_ts) FROM prediction_markets
)
