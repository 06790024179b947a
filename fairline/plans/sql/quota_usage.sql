-- uses: response_triage
SELECT snapshot_date, sport, loaded, skipped, failed, 2 * loaded AS credits,
    (sum(2 * loaded) OVER (
        PARTITION BY sport, date_trunc('month', snapshot_date) ORDER BY snapshot_date
    ))::BIGINT AS month_credits,
    min_remaining
FROM (
    SELECT snapshot_ts::DATE AS snapshot_date, sport,
        count(*) FILTER (action = 'load') AS loaded,
        count(*) FILTER (action = 'skip') AS skipped,
        count(*) FILTER (action = 'fail') AS failed,
        min(try_cast(quota_remaining AS BIGINT))
            FILTER (regexp_full_match(quota_remaining, '[0-9]{1,18}')) AS min_remaining
    FROM odds_responses
    JOIN response_triage USING (response_id)
    WHERE feed = 'odds'
    GROUP BY ALL
)
