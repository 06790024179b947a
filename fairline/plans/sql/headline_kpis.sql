-- uses: latest_day
SELECT *, strftime(latest_date, '%d %b %Y') AS date_text,
    printf('%.1f pts', round(top_abs_divergence + 1e-12, 3) * 100) AS divergence_text,
    printf('%.1f pts', round(avg_vig_share + sign(avg_vig_share) * 1e-12, 3) * 100 + 0e0)
        AS vig_text
FROM (
    SELECT max(snapshot_date) AS latest_date, count(DISTINCT team) AS teams_tracked,
        first(team ORDER BY abs_divergence DESC, team) AS top_team,
        max(abs_divergence) AS top_abs_divergence, avg(vig_share) AS avg_vig_share
    FROM latest_day
)
