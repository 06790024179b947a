-- uses: competition_divergence
SELECT competition, bookmaker, count(*) AS forecasts,
    avg((bookmaker_prob - won::INT) ** 2) AS bookmaker_brier,
    avg((market_prob - won::INT) ** 2) AS market_brier
FROM competition_divergence
JOIN (
    SELECT competition, team_key, bool_and(outcome = 'Yes') AS won, min(resolved_at) AS ruled_at
    FROM title_markets
    JOIN (
        SELECT *
        FROM (FROM market_resolutions UNION ALL FROM title_resolutions)
        QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY resolved_at DESC, outcome) = 1
    ) USING (market_id)
    WHERE outcome IN ('Yes', 'No')
    GROUP BY competition, team_key
    HAVING count(DISTINCT outcome) = 1
) USING (competition, team_key)
WHERE snapshot_date < ruled_at::DATE
GROUP BY ALL
