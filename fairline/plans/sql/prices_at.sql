-- uses: odds_price_intervals
SELECT as_of_ts, event_id, bookmaker, market_type, outcome_name, decimal_odds, valid_from
FROM (
    SELECT timezone('UTC', timezone('Europe/London', day + to_hours(unnest([8, 20])))) AS as_of_ts
    FROM (SELECT DISTINCT snapshot_ts::DATE AS day FROM bookmaker_odds)
    UNION SELECT max(snapshot_ts) FROM bookmaker_odds
)
JOIN odds_price_intervals ON valid_from <= as_of_ts AND coalesce(valid_to, 'infinity') > as_of_ts
