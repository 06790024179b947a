-- The margin-free quotes on title races.
-- uses: fair_quotes
SELECT snapshot_ts, competition, bookmaker, outcome_key AS team_key, fair_probability
FROM fair_quotes
WHERE market_type = 'outrights' AND competition IS NOT NULL AND bookmaker IS NOT NULL
    AND outcome_key IS NOT NULL
