-- uses: loaded_elements
SELECT field_name,
    CASE
        WHEN kind = 'VARCHAR' THEN 'string'
        WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind)
    END AS json_type,
    count(*) AS elements, min(snapshot_ts) AS first_seen, max(snapshot_ts) AS last_seen
FROM (
    SELECT snapshot_ts, unnest(json_keys(element)) AS field_name,
        unnest(json_type(element, '$.*')) AS kind
    FROM loaded_elements
    WHERE feed = 'markets'
)
GROUP BY ALL
