-- Every quote, valid or not.
-- uses: market_entries
SELECT * EXCLUDE (outcome), outcome.name AS outcome_name, outcome.price AS decimal_odds,
    lower(trim(outcome.name, ' ' || chr(160))) AS outcome_key
FROM (SELECT * EXCLUDE (outcomes), unnest(outcomes) AS outcome FROM market_entries)
