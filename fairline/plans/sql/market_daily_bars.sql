-- uses: usable_markets
SELECT *,
    volume_num - lag(volume_num) OVER (PARTITION BY market_id ORDER BY snapshot_date)
        AS volume_change
FROM (
    SELECT market_id, snapshot_ts::DATE AS snapshot_date, count(DISTINCT snapshot_ts) AS snapshots,
        first(yes_price ORDER BY snapshot_ts, yes_price DESC) AS open_price,
        max(yes_price) AS high_price, min(yes_price) AS low_price,
        first(yes_price ORDER BY snapshot_ts DESC, yes_price DESC) AS close_price,
        avg(yes_price) AS mean_price, max(volume_num) AS volume_num
    FROM usable_markets
    GROUP BY market_id, snapshot_date
)
