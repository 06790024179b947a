-- uses: market_forecasts
SELECT
    CASE
        WHEN resolved_at <= snapshot_ts + INTERVAL 24 HOUR THEN 'day'
        WHEN resolved_at <= snapshot_ts + INTERVAL 168 HOUR THEN 'week'
        ELSE 'longer'
    END AS horizon,
    least(floor(yes_price * 10), 9)::INT AS price_bin,
    count(*) AS forecasts, count(DISTINCT market_id) AS markets, avg(yes_price) AS mean_price,
    avg(result) AS yes_rate, avg((yes_price - result) ** 2) AS brier
FROM market_forecasts
GROUP BY ALL
