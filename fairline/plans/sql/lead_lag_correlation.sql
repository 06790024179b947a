-- uses: competition_divergence
WITH changes AS (
    SELECT competition, bookmaker, team_key, today.snapshot_date,
        today.market_prob - yesterday.market_prob AS market,
        today.bookmaker_prob - yesterday.bookmaker_prob AS book
    FROM competition_divergence today
    JOIN competition_divergence yesterday USING (competition, bookmaker, team_key)
    WHERE yesterday.snapshot_date = today.snapshot_date - 1
)
SELECT competition, bookmaker, (b.snapshot_date - m.snapshot_date)::INT AS lag_days,
    count(*) AS pairs,
    CASE WHEN pairs >= 3 AND stddev_samp(m.market) >= 1e-9 AND stddev_samp(b.book) >= 1e-9
        THEN round(corr(m.market, b.book) + sign(corr(m.market, b.book)) * 1e-12, 4) + 0e0
    END AS correlation
FROM changes m
JOIN changes b USING (competition, bookmaker, team_key)
WHERE lag_days BETWEEN -2 AND 2
GROUP BY competition, bookmaker, lag_days
