-- uses: accepted_trades
SELECT market_id, date_trunc('hour', tick_ts) AS hour_start,
    first(price ORDER BY tick_ts, tick_id) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY tick_ts, tick_id) AS close_price,
    count(*) AS trades, sum(t.shares) AS shares, sum(price * t.shares) / sum(t.shares) AS vwap
FROM accepted_trades t
GROUP BY market_id, hour_start
