-- uses: cross_source_join
SELECT snapshot_date, team, figures[1] AS draftkings_prob, figures[2] AS polymarket_prob,
    figures[3] AS divergence, abs(figures[3]) AS abs_divergence, figures[4] AS vig_share
FROM (
    SELECT snapshot_date, team, list_transform(
        [
            draftkings_prob, polymarket_prob,
            draftkings_prob - polymarket_prob, raw_prob - draftkings_prob
        ],
        lambda x: round(x + sign(x) * 1e-12, 4) + 0e0
    ) AS figures
    FROM cross_source_join
)
