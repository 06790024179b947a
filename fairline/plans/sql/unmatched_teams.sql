-- uses: book_slice, team_markets
WITH spellings AS (
    SELECT snapshot_ts::DATE AS snapshot_date, side, team,
        lower(trim(team, ' ' || chr(160))) AS team_key, count(*) AS observations
    FROM (
        SELECT 'bookmaker' AS side, snapshot_ts, team FROM book_slice
        UNION ALL SELECT 'market', snapshot_ts, team FROM team_markets
    )
    WHERE team IS NOT NULL
    GROUP BY ALL
)
SELECT own.snapshot_date, own.side, own.team, own.observations,
    if(count(other.team) = 0, 'no_snapshot', 'no_name_match') AS reason
FROM spellings own
LEFT JOIN spellings other ON other.snapshot_date = own.snapshot_date AND other.side != own.side
GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (other.team_key = own.team_key) = 0
