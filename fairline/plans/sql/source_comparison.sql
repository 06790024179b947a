-- uses: latest_day
SELECT row_number() OVER (ORDER BY probability DESC, team, source) AS position, *
FROM (
    SELECT team, unnest(['DraftKings (vig-normalized)', 'Polymarket']) AS source,
        unnest([draftkings_prob, polymarket_prob]) AS probability
    FROM latest_day
)
