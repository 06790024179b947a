-- Every team key of a title race, with who uses it (null for the markets) and its trigrams.
-- uses: title_quotes, title_markets
SELECT *,
    list_distinct([substr(' ' || team_key || ' ', i + 1, 3) FOR i IN range(length(team_key))])
        AS grams
FROM (
    SELECT competition, team_key, bookmaker FROM title_quotes
    UNION SELECT competition, team_key, NULL FROM title_markets
)
WHERE team_key != ''
