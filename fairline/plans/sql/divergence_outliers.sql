-- uses: competition_divergence
SELECT today.snapshot_date, competition, bookmaker, team_key, today.divergence,
    count(*) AS baseline_days,
    (today.divergence - avg(past.divergence)) / stddev_samp(past.divergence) AS z_score
FROM competition_divergence today
JOIN competition_divergence past USING (competition, bookmaker, team_key)
WHERE today.snapshot_date - past.snapshot_date BETWEEN 1 AND 7
GROUP BY 1, 2, 3, 4, 5
HAVING baseline_days >= 4 AND stddev_samp(past.divergence) > 1e-6 AND abs(z_score) >= 3
