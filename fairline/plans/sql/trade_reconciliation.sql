-- uses: usable_markets, accepted_trades
WITH gaps AS (
    SELECT p.market_id, p.snapshot_ts, abs(p.price - arg_max(t.price, (t.tick_ts, t.tick_id))) AS gap
    FROM (SELECT market_id, snapshot_ts, max(yes_price) AS price FROM usable_markets GROUP BY ALL) p
    LEFT JOIN accepted_trades t ON t.market_id = p.market_id
        AND t.tick_ts BETWEEN p.snapshot_ts - INTERVAL 24 HOUR AND p.snapshot_ts
    GROUP BY p.market_id, p.snapshot_ts, p.price
)
SELECT market_id, activity_date, coalesce(polled, 0) AS points, coalesce(traded, 0) AS trades,
    CASE WHEN polled IS NULL THEN 'trades_only' WHEN traded IS NULL THEN 'snapshots_only' ELSE 'both'
    END AS coverage,
    coalesce(with_trade, 0) AS compared, mean_gap, max_gap
FROM (
    SELECT market_id, snapshot_ts::DATE AS activity_date, count(*) AS polled,
        count(gap) AS with_trade, avg(gap) AS mean_gap, max(gap) AS max_gap
    FROM gaps
    GROUP BY ALL
)
FULL JOIN (
    SELECT market_id, tick_ts::DATE AS activity_date, count(*) AS traded
    FROM accepted_trades
    GROUP BY ALL
) USING (market_id, activity_date)
