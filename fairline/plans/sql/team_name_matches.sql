-- uses: name_trigrams
SELECT competition, market_name,
    first(candidate ORDER BY score DESC, candidate) FILTER (score >= 0.4e0) AS bookmaker_name,
    max(score) FILTER (score >= 0.4e0) AS similarity
FROM (
    SELECT m.competition, m.team_key AS market_name, b.team_key AS candidate,
        len(list_intersect(m.grams, b.grams)) / len(list_distinct(m.grams || b.grams)) AS score
    FROM name_trigrams m
    LEFT JOIN name_trigrams b ON b.competition = m.competition AND b.bookmaker = 'draftkings'
    WHERE m.bookmaker IS NULL
)
GROUP BY competition, market_name
