-- uses: book_slice
SELECT snapshot_ts::DATE AS snapshot_date, team, avg(raw_prob / overround) AS draftkings_prob,
    avg(raw_prob) AS raw_prob
FROM book_slice
JOIN (SELECT snapshot_ts, sum(raw_prob) AS overround FROM book_slice GROUP BY ALL)
    USING (snapshot_ts)
GROUP BY snapshot_date, team
