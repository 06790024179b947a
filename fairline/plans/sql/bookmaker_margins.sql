-- uses: complete_books
SELECT snapshot_ts::DATE AS snapshot_date, sport_key, bookmaker, market_type, count(*) AS books,
    avg(overround) AS avg_overround, min(overround) AS min_overround,
    max(overround) AS max_overround
FROM complete_books
GROUP BY ALL
