-- uses: bookmaker_points, market_points
SELECT b.snapshot_ts, b.competition, b.team_key, b.price AS bookmaker_prob,
    max(m.snapshot_ts) AS market_ts, arg_max(m.price, m.snapshot_ts) AS market_prob,
    b.price - market_prob AS divergence
FROM bookmaker_points b
LEFT JOIN market_points m ON m.competition = b.competition AND m.team_key = b.team_key
    AND m.snapshot_ts BETWEEN b.snapshot_ts - INTERVAL 24 HOUR AND b.snapshot_ts
GROUP BY b.snapshot_ts, b.competition, b.team_key, b.price
