-- uses: loaded_elements
SELECT snapshot_ts, try_cast(element ->> 'id' AS BIGINT) AS market_id,
    element ->> 'question' AS question, element ->> 'slug' AS slug,
    element ->> 'eventSlug' AS event_slug,
    make_timestamp(epoch_us(try_cast(element ->> 'endDate' AS TIMESTAMPTZ))) AS end_date,
    try_cast(element ->> 'volumeNum' AS DOUBLE) AS volume_num,
    element ->> 'outcomes' AS outcomes, element ->> 'outcomePrices' AS outcome_prices,
    try_cast(element ->> 'active' AS BOOLEAN) AS active,
    try_cast(element ->> 'closed' AS BOOLEAN) AS closed
FROM loaded_elements
WHERE feed = 'markets'
