-- uses: accepted_trades
WITH RECURSIVE anchors AS (
    SELECT tick_id, market_id, tick_ts, price, NULL::DOUBLE AS reference_price
    FROM accepted_trades
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY tick_ts, tick_id) = 1
    UNION ALL
    SELECT t.tick_id, market_id, t.tick_ts, t.price, a.price
    FROM anchors a
    JOIN accepted_trades t USING (market_id)
    WHERE abs(t.price - a.price) >= 0.05e0 - 1e-9
        AND (a.reference_price IS NULL OR t.tick_ts >= a.tick_ts + INTERVAL 6 HOUR)
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY t.tick_ts, t.tick_id) = 1
)
SELECT * FROM anchors WHERE reference_price IS NOT NULL
