-- uses: match_odds
SELECT *,
    CASE
        WHEN home_prob - away_prob > 1e-9 THEN 'home'
        WHEN away_prob - home_prob > 1e-9 THEN 'away'
        ELSE 'even'
    END AS favourite
FROM (
    SELECT event_id, snapshot_ts, max(home_team) AS home_team, max(away_team) AS away_team,
        count(*) AS bookmakers, avg(home_prob) AS home_prob, avg(draw_prob) AS draw_prob,
        avg(away_prob) AS away_prob
    FROM match_odds
    GROUP BY event_id, snapshot_ts
    QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY event_id)
)
