-- uses: quotes
WITH sided AS (
    SELECT *,
        CASE outcome_key
            WHEN lower(trim(home_team, ' ' || chr(160))) THEN 'home'
            WHEN lower(trim(away_team, ' ' || chr(160))) THEN 'away'
            WHEN 'draw' THEN 'draw'
        END AS side
    FROM quotes
    WHERE decimal_odds > 1 AND market_type = 'h2h' AND bookmaker IS NOT NULL
),
best AS (
    SELECT event_id, snapshot_ts, bookmaker, max(sport_key) AS sport_key,
        max(commence_time) AS commence_time, max(home_team) AS home_team,
        max(away_team) AS away_team,
        max(decimal_odds) FILTER (side = 'home') AS home_odds,
        max(decimal_odds) FILTER (side = 'draw') AS draw_odds,
        max(decimal_odds) FILTER (side = 'away') AS away_odds,
        1 / home_odds + coalesce(1 / draw_odds, 0) + 1 / away_odds AS overround
    FROM sided
    WHERE side IS NOT NULL
    GROUP BY event_id, snapshot_ts, bookmaker
)
SELECT * EXCLUDE (overround), 1 / home_odds / overround AS home_prob,
    coalesce(1 / draw_odds, 0) / overround AS draw_prob, 1 / away_odds / overround AS away_prob
FROM best
WHERE overround IS NOT NULL
