-- The exponent is found by bisecting its logarithm.
-- uses: fair_quotes
WITH solved AS (
    SELECT book, exp(list_reduce(
        [32 / 2 ** step FOR step IN range(56)],
        lambda guess, stride:
            guess + if(list_sum([p ** exp(guess) FOR p IN probabilities]) > 1, stride, -stride),
        0e0
    )) AS exponent
    FROM (SELECT book, list(implied_probability) AS probabilities FROM fair_quotes GROUP BY book)
    WHERE len(probabilities) >= 2
)
SELECT event_id, snapshot_ts, bookmaker, market_type, outcome_name, implied_probability, exponent,
    implied_probability ** exponent AS fair_probability
FROM fair_quotes
JOIN solved USING (book)
