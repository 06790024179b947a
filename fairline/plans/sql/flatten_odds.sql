-- uses: quotes
SELECT event_id, snapshot_ts, sport_key, bookmaker, market_type, outcome_name, decimal_odds
FROM quotes
