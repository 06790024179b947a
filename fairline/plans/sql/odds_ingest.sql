-- uses: loaded_odds
SELECT * EXCLUDE (bookmakers, outcomes), coalesce(len(bookmakers), 0) AS bookmaker_count,
    coalesce(len(outcomes), 0) AS quote_count, list_sum([o.price FOR o IN outcomes]) AS price_sum
FROM (
    SELECT *, flatten([m.outcomes FOR m IN flatten([b.markets FOR b IN bookmakers])]) AS outcomes
    FROM loaded_odds
)
