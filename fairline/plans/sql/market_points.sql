-- The market's price for each contender at each snapshot.
-- uses: title_markets
SELECT snapshot_ts, competition, team_key, avg(yes_price) AS price FROM title_markets GROUP BY ALL
