-- uses: silver_odds
SELECT snapshot_ts, outcome_name AS team, implied_probability AS raw_prob
FROM silver_odds
WHERE (sport_key, bookmaker, market_type)
    = ('soccer_fifa_world_cup_winner', 'draftkings', 'outrights')
