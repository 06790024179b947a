-- uses: name_trigrams
WITH RECURSIVE spellings AS (SELECT DISTINCT ON (competition, team_key) * FROM name_trigrams),
links AS (
    SELECT competition, a.team_key AS member, b.team_key AS neighbour
    FROM spellings a
    JOIN spellings b USING (competition)
    WHERE len(list_intersect(a.grams, b.grams)) / len(list_distinct(a.grams || b.grams)) >= 0.6e0
),
reached AS (
    SELECT competition, team_key, team_key AS member FROM spellings
    UNION
    SELECT competition, team_key, neighbour FROM reached JOIN links USING (competition, member)
)
SELECT competition, team_key, first(member ORDER BY length(member), member) AS canonical_name,
    count(*) AS cluster_size
FROM reached
GROUP BY competition, team_key
