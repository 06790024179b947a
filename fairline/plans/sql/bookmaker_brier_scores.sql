-- uses: closing_lines, match_winners
SELECT sport_key, bookmaker, count(*) AS matches,
    avg(home_prob ** 2 + draw_prob ** 2 + away_prob ** 2 - 2 * winner_prob + 1) AS brier,
    avg(winner_prob) AS mean_winner_prob
FROM (
    SELECT *,
        CASE winner WHEN 'home' THEN home_prob WHEN 'draw' THEN draw_prob ELSE away_prob END
            AS winner_prob
    FROM closing_lines
    JOIN match_winners USING (event_id)
)
GROUP BY ALL
