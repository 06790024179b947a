SELECT 'odds' AS feed, response_id,
    CASE WHEN status IN (404, 422) THEN 'skip' WHEN status < 400 THEN 'load' ELSE 'fail' END
        AS action,
    CASE WHEN action = 'skip' THEN left(body, 120) END AS detail,
    CASE WHEN action = 'load'
        THEN coalesce([h.value FOR h IN headers IF lower(h.name) = 'x-requests-used'][1], '?')
    END AS quota_used,
    CASE WHEN action = 'load'
        THEN coalesce([h.value FOR h IN headers IF lower(h.name) = 'x-requests-remaining'][1], '?')
    END AS quota_remaining
FROM odds_responses
UNION ALL
SELECT 'markets', response_id, if(status < 400, 'load', 'fail'), NULL, NULL, NULL
FROM market_responses
