-- uses: market_entries
SELECT snapshot_ts::DATE AS snapshot_date, bookmaker, count(*) AS books,
    count(*) FILTER (age_us > 3600e6) AS stale_books, avg(age_us // 1000000) AS mean_age_seconds,
    max(age_us) // 1000000 AS max_age_seconds
FROM (SELECT *, epoch_us(snapshot_ts) - epoch_us(last_update) AS age_us FROM market_entries)
WHERE bookmaker IS NOT NULL AND age_us IS NOT NULL
GROUP BY snapshot_date, bookmaker
