-- uses: usable_markets
WITH prices AS (
    SELECT event_slug, snapshot_ts, market_id, avg(yes_price) AS price
    FROM usable_markets
    WHERE event_slug IS NOT NULL
    GROUP BY ALL
),
totals AS (
    SELECT event_slug, snapshot_ts, sum(price) AS total, list(market_id) AS ids
    FROM prices
    GROUP BY ALL
)
SELECT snapshot_ts::DATE AS snapshot_date, event_slug, count(*) AS snapshots,
    len(list_distinct(flatten(list(ids)))) AS markets,
    avg(total) AS avg_total, min(total) AS min_total, max(total) AS max_total
FROM totals
GROUP BY snapshot_date, event_slug
