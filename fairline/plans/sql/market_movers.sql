-- uses: usable_markets
WITH changes AS (
    SELECT *, snapshot_ts::DATE AS snapshot_date, unnest(['day', 'week']) AS horizon,
        unnest([one_day_price_change, one_week_price_change]) AS price_change
    FROM usable_markets
),
last_reported AS (
    SELECT *
    FROM changes
    WHERE price_change IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY snapshot_date, horizon, market_id
        ORDER BY snapshot_ts DESC, price_change DESC, yes_price DESC
    )
)
SELECT snapshot_date, horizon,
    row_number() OVER (
        PARTITION BY snapshot_date, horizon ORDER BY abs(price_change) DESC, market_id
    ) AS position,
    market_id, yes_price, price_change
FROM last_reported
QUALIFY position <= 10
