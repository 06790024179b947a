-- uses: competition_divergence
WITH RECURSIVE crossings AS (
    SELECT *, abs(divergence) - 0.2e0 * market_prob > 1e-9 AS high
    FROM competition_divergence
    QUALIFY high AND NOT lag(high, 1, false) OVER (
        PARTITION BY competition, bookmaker, team_key ORDER BY snapshot_date
    )
),
fired AS (
    SELECT competition, bookmaker, team_key, min(snapshot_date) AS snapshot_date,
        1::BIGINT AS alert_number
    FROM crossings
    GROUP BY competition, bookmaker, team_key
    UNION ALL
    SELECT competition, bookmaker, team_key, min(later.snapshot_date), alert_number + 1
    FROM fired
    JOIN crossings later USING (competition, bookmaker, team_key)
    WHERE later.snapshot_date >= fired.snapshot_date + 3
    GROUP BY competition, bookmaker, team_key, alert_number
)
SELECT fired.*, market_prob, divergence
FROM fired
JOIN crossings USING (competition, bookmaker, team_key, snapshot_date)
