SELECT snapshot_ts,
    row_number() OVER (PARTITION BY snapshot_ts ORDER BY volume_num DESC, slug, market_id)
        AS position,
    market_id, slug, volume_num
FROM prediction_markets
WHERE active AND NOT closed
QUALIFY position <= 300
