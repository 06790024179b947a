SELECT feed, snapshot_ts, response_id, status,
    if(feed = 'odds' AND status IN (404, 422), 'skip', 'fail') AS action,
    CASE
        WHEN status IS NULL THEN 'timeout'
        WHEN status >= 400 THEN 'http_status'
        WHEN json_type(document) != 'ARRAY'
            OR NOT list_has_all(['OBJECT'], json_type(document, '$[*]')) THEN 'malformed_body'
    END AS reason,
    left(body, 120) AS detail
FROM (
    SELECT *, if(json_valid(body), body, 'null') AS document
    FROM (
        SELECT 'odds' AS feed, * FROM odds_responses
        UNION ALL BY NAME SELECT 'markets' AS feed, * FROM market_responses
    )
)
WHERE reason IS NOT NULL
