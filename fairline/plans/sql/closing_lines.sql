-- uses: match_odds
SELECT event_id, bookmaker, snapshot_ts, sport_key, commence_time, home_team, away_team,
    home_prob, draw_prob, away_prob
FROM match_odds
WHERE snapshot_ts < commence_time
QUALIFY snapshot_ts = max(snapshot_ts) OVER (PARTITION BY event_id, bookmaker)
