-- The attributable books with at least two valid quotes.
-- uses: quotes
SELECT book, snapshot_ts, sport_key, bookmaker, market_type, sum(1 / decimal_odds) AS overround
FROM quotes
WHERE decimal_odds > 1 AND bookmaker IS NOT NULL AND market_type IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
