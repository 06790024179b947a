-- uses: competition_divergence
SELECT snapshot_date, competition,
    row_number() OVER (
        PARTITION BY snapshot_date, competition ORDER BY abs(ratio) DESC, team_key
    ) AS position,
    team_key, bookmaker_prob, market_prob, ratio AS relative_divergence
FROM (
    SELECT *, round(divergence / market_prob + sign(divergence) * 1e-12, 4) + 0e0 AS ratio
    FROM competition_divergence
    WHERE bookmaker = 'draftkings' AND market_prob > 1e-9
)
QUALIFY position <= 3
