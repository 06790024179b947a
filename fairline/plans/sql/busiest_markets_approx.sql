-- uses: accepted_trades
SELECT market_id, count(*) AS estimated_trades, (sum(count(*)) OVER ())::BIGINT AS total_trades
FROM accepted_trades
GROUP BY market_id
QUALIFY estimated_trades > 0.005e0 * total_trades
