-- uses: usable_markets
SELECT *, lag(market_id) OVER (PARTITION BY event_slug ORDER BY snapshot_ts) AS previous_market_id
FROM (
    SELECT event_slug, snapshot_ts, market_id, yes_price
    FROM usable_markets
    WHERE event_slug IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY event_slug, snapshot_ts ORDER BY yes_price DESC, market_id
    )
)
QUALIFY market_id IS DISTINCT FROM previous_market_id
