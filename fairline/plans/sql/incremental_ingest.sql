-- uses: loaded_elements
SELECT feed, snapshot_ts, count(*) AS row_count, count(DISTINCT element ->> 'id') AS id_count
FROM loaded_elements
GROUP BY ALL
