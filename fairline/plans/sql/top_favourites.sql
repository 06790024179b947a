-- uses: latest_day
SELECT row_number() OVER (ORDER BY polymarket_prob DESC, team) AS position, team, polymarket_prob
FROM latest_day
QUALIFY position <= 6
