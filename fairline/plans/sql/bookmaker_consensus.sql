-- uses: fair_quotes
SELECT event_id, snapshot_ts, market_type, outcome_key, count(*) AS bookmakers,
    median(opinion) AS median_prob, min(opinion) AS min_prob, max(opinion) AS max_prob
FROM (
    SELECT event_id, snapshot_ts, market_type, outcome_key, bookmaker,
        avg(fair_probability) AS opinion
    FROM fair_quotes
    WHERE market_type IN ('h2h', 'outrights') AND bookmaker IS NOT NULL AND outcome_key IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
