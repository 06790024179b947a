-- uses: silver_odds
SELECT bookmaker, outcome_name AS team, implied_probability
FROM silver_odds
WHERE sport_key = 'soccer_fifa_world_cup_winner'
QUALIFY snapshot_ts = max(snapshot_ts) OVER () AND market_type = 'outrights'
