-- Every in-range price quoted before its market was finally ruled Yes or No.
-- uses: usable_markets
SELECT market_id, snapshot_ts, yes_price, resolved_at, (outcome = 'Yes')::INT AS result
FROM usable_markets
JOIN (
    SELECT *
    FROM market_resolutions
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY resolved_at DESC, outcome) = 1
) USING (market_id)
WHERE outcome IN ('Yes', 'No') AND yes_price BETWEEN 0 AND 1 AND snapshot_ts < resolved_at
