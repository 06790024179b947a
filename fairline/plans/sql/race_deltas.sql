-- uses: daily_title_prices
WITH daily AS (
    SELECT * REPLACE (round(market_prob + sign(market_prob) * 1e-12, 4) + 0e0 AS market_prob)
    FROM daily_title_prices
)
SELECT t.*,
    rank() OVER (PARTITION BY t.snapshot_date, t.competition ORDER BY t.market_prob DESC)
        AS standing,
    round(t.market_prob - d.market_prob, 4) + 0e0 AS day_change,
    round(t.market_prob - w.market_prob, 4) + 0e0 AS week_change
FROM daily t
LEFT JOIN daily d ON d.competition = t.competition AND d.team_key = t.team_key
    AND d.snapshot_date = t.snapshot_date - 1
LEFT JOIN daily w ON w.competition = t.competition AND w.team_key = t.team_key
    AND w.snapshot_date = t.snapshot_date - 7
