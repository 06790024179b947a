-- Every valid quote with its book's overround and its share of it.
-- uses: quotes
SELECT *, 1 / decimal_odds AS implied_probability,
    sum(1 / decimal_odds) OVER (PARTITION BY book) AS overround,
    implied_probability / overround AS fair_probability
FROM quotes
WHERE decimal_odds > 1
