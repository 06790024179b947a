-- uses: accepted_trades
SELECT market_id, tick_id, tick_ts, side, price
FROM accepted_trades
QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY tick_ts DESC, tick_id DESC) = 1
