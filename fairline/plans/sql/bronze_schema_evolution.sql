-- uses: loaded_elements
SELECT snapshot_ts, try_cast(element ->> 'id' AS BIGINT) AS market_id,
    try_cast(element ->> 'volumeNum' AS DOUBLE) AS volume_num,
    try_cast(element ->> 'legacyFee' AS DOUBLE) AS legacy_fee,
    try_cast(element ->> 'liquidityNum' AS DOUBLE) AS liquidity_num,
    CASE WHEN json_type(element, 'topicTags') = 'ARRAY'
        THEN json_array_length(element, 'topicTags')::INT
    END AS topic_tag_count
FROM loaded_elements
WHERE feed = 'markets'
