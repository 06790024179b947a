-- uses: team_name_clusters
SELECT *, bookmaker_prob - market_prob AS divergence
FROM (
    SELECT snapshot_ts::DATE AS snapshot_date, competition, bookmaker, canonical_name AS team_key,
        avg(fair_probability) AS bookmaker_prob
    FROM (
        SELECT * REPLACE (coalesce(canonical_name, team_key) AS canonical_name)
        FROM title_quotes LEFT JOIN team_name_clusters USING (competition, team_key)
    )
    GROUP BY 1, 2, 3, 4
)
JOIN (
    SELECT snapshot_ts::DATE AS snapshot_date, competition, canonical_name AS team_key,
        avg(yes_price) AS market_prob
    FROM (
        SELECT * REPLACE (coalesce(canonical_name, team_key) AS canonical_name)
        FROM title_markets LEFT JOIN team_name_clusters USING (competition, team_key)
    )
    GROUP BY 1, 2, 3
) USING (snapshot_date, competition, team_key)
