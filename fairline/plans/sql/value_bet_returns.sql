-- uses: value_bets, match_winners
SELECT bookmaker, count(*) AS bets, count(*) FILTER (side = winner) AS wins,
    avg(edge) AS expected_return, avg(if(side = winner, decimal_odds - 1, -1)) AS actual_return
FROM (
    SELECT *
    FROM value_bets
    QUALIFY snapshot_ts = min(snapshot_ts) OVER (PARTITION BY event_id, bookmaker, side)
)
JOIN match_winners USING (event_id)
GROUP BY bookmaker
