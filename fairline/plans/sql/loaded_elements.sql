-- Every JSON element of the runs that load, from both feeds.
SELECT feed, snapshot_ts, sport, market, unnest(elements) AS element
FROM (
    SELECT *, json_extract(document, '$[*]') AS elements
    FROM (
        SELECT *, if(json_valid(body), body, 'null') AS document
        FROM (
            SELECT 'odds' AS feed, * FROM odds_responses
            WHERE status IS NULL OR status NOT IN (404, 422)
            UNION ALL BY NAME
            SELECT 'markets' AS feed, * FROM market_responses
        )
    )
    QUALIFY bool_and(
        coalesce(status < 400, false) AND json_type(document) = 'ARRAY'
            AND list_has_all(['OBJECT'], json_type(document, '$[*]'))
    ) OVER (PARTITION BY feed, snapshot_ts)
)
