-- uses: accepted_trades, title_markets, bookmaker_points
SELECT t.tick_id, m.competition, m.team_key, t.tick_ts, t.price,
    max(b.snapshot_ts) AS bookmaker_ts, arg_max(b.price, b.snapshot_ts) AS bookmaker_prob,
    bookmaker_prob - t.price AS divergence
FROM accepted_trades t
JOIN (SELECT DISTINCT market_id, competition, team_key FROM title_markets) m USING (market_id)
LEFT JOIN bookmaker_points b ON b.competition = m.competition AND b.team_key = m.team_key
    AND b.snapshot_ts BETWEEN t.tick_ts - INTERVAL 24 HOUR AND t.tick_ts
GROUP BY 1, 2, 3, 4, 5
