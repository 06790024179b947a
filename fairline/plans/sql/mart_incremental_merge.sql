-- uses: divergence_mart
SELECT *, snapshot_date IN (
    SELECT snapshot_ts::DATE FROM bookmaker_odds WHERE loaded_at >= '2026-06-28'
    UNION SELECT snapshot_ts::DATE FROM prediction_markets WHERE loaded_at >= '2026-06-28'
) AS rebuilt
FROM divergence_mart
