-- uses: loaded_elements
WITH RECURSIVE nodes AS (
    SELECT feed, snapshot_ts, row_number() OVER () AS serial, NULL::VARCHAR AS field_path,
        element AS node
    FROM loaded_elements
    UNION ALL
    SELECT feed, snapshot_ts, serial,
        concat_ws('.', field_path, unnest(json_keys(node))),
        unnest(json_extract(node, '$.*') || json_extract(node, '$[*]'))
    FROM nodes
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT feed, snapshot_ts, field_path, count(DISTINCT serial) AS elements, count(*) AS value_count,
    min(number) AS min_number, max(number) AS max_number
FROM (SELECT *, try_cast(node::VARCHAR AS DOUBLE) AS number FROM nodes)
WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')
GROUP BY ALL
