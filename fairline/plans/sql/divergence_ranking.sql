-- uses: latest_day
SELECT
    row_number() OVER (
        ORDER BY abs_divergence DESC, team, draftkings_prob, polymarket_prob, divergence
    ) AS position,
    team, draftkings_prob, polymarket_prob, divergence,
    round(draftkings_prob::DECIMAL(18, 4) * 100, 1) || '%' AS draftkings_text,
    round(polymarket_prob::DECIMAL(18, 4) * 100, 1) || '%' AS polymarket_text,
    printf('%+.2f%%', divergence * 100) AS divergence_text
FROM latest_day
