-- uses: team_markets
SELECT row_number() OVER (ORDER BY snapshot_ts, team, yes_price) AS position, * FROM team_markets
