-- The followed bookmaker's probability for each contender at each snapshot.
-- uses: title_quotes
SELECT snapshot_ts, competition, team_key, avg(fair_probability) AS price
FROM title_quotes
WHERE bookmaker = 'draftkings'
GROUP BY ALL
