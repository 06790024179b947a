SELECT DISTINCT tick_id, market_id, tick_ts, side, price, shares,
    CASE
        WHEN market_id IS NULL OR tick_ts IS NULL OR price IS NULL OR shares IS NULL
            THEN 'missing_field'
        WHEN price NOT BETWEEN 0 AND 1 THEN 'bad_price'
        WHEN NOT (isfinite(shares) AND shares > 0) THEN 'bad_shares'
        ELSE 'accepted'
    END AS status
FROM market_ticks
