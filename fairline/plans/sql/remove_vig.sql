-- uses: fair_quotes
SELECT event_id, snapshot_ts, sport_key, competition, bookmaker, market_type, outcome_name,
    implied_probability, overround, fair_probability
FROM fair_quotes
