-- uses: divergence_mart
SELECT
    row_number() OVER (
        ORDER BY snapshot_date, team, draftkings_prob, polymarket_prob, divergence, vig_share
    ) AS position,
    *
FROM divergence_mart
