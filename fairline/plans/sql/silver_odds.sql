-- uses: quotes
SELECT snapshot_ts, sport_key, home_team, away_team, bookmaker, market_type, outcome_name,
    decimal_odds, 1 / decimal_odds AS implied_probability
FROM quotes
WHERE decimal_odds > 1
