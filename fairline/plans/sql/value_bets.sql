-- uses: match_odds
WITH sides AS (
    SELECT event_id, snapshot_ts, sport_key, bookmaker, unnest(['home', 'draw', 'away']) AS side,
        unnest([home_odds, draw_odds, away_odds]) AS decimal_odds,
        unnest([home_prob, draw_prob, away_prob]) AS prob
    FROM match_odds
    WHERE snapshot_ts < commence_time
)
SELECT * EXCLUDE (prob), consensus_prob * decimal_odds - 1 AS edge,
    edge / (decimal_odds - 1) AS kelly_stake
FROM sides
JOIN (
    SELECT event_id, snapshot_ts, side, count(*) AS bookmakers, median(prob) AS consensus_prob
    FROM sides
    WHERE decimal_odds IS NOT NULL
    GROUP BY ALL
) USING (event_id, snapshot_ts, side)
WHERE bookmakers >= 4 AND edge > 0.02e0 + 1e-9
