-- The mean price of each contender on each day.
-- uses: title_markets
SELECT snapshot_ts::DATE AS snapshot_date, competition, team_key, avg(yes_price) AS market_prob
FROM title_markets
GROUP BY ALL
