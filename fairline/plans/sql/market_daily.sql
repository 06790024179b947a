-- uses: team_markets
SELECT snapshot_ts::DATE AS snapshot_date, team, avg(yes_price) AS polymarket_prob
FROM team_markets
GROUP BY ALL
