-- uses: market_forecasts
SELECT market_id, resolved_at, result, count(*) AS forecasts, avg(yes_price) AS mean_price,
    avg((yes_price - result) ** 2) AS brier
FROM market_forecasts
GROUP BY ALL
