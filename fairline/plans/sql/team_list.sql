-- uses: team_markets
SELECT row_number() OVER (ORDER BY team) AS position, team FROM team_markets GROUP BY team
