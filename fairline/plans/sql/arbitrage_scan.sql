-- uses: match_odds
SELECT *, 1 / home_odds + coalesce(1 / draw_odds, 0) + 1 / away_odds AS best_overround,
    1 - best_overround > 1e-9 AS arbitrage
FROM (
    SELECT event_id, snapshot_ts,
        max(m.home_odds) AS home_odds,
        first(bookmaker ORDER BY m.home_odds DESC, bookmaker) AS home_bookmaker,
        max(m.draw_odds) AS draw_odds,
        first(bookmaker ORDER BY m.draw_odds DESC, bookmaker) FILTER (m.draw_odds IS NOT NULL)
            AS draw_bookmaker,
        max(m.away_odds) AS away_odds,
        first(bookmaker ORDER BY m.away_odds DESC, bookmaker) AS away_bookmaker
    FROM match_odds m
    GROUP BY event_id, snapshot_ts
)
