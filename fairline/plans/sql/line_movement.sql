-- uses: line_steps
SELECT event_id, bookmaker, market_type, outcome_name, count(*) AS snapshots,
    arg_min(price, snapshot_ts) AS opening_odds, arg_max(price, snapshot_ts) AS latest_odds,
    count(*) FILTER (price != price_before) AS moves,
    1 / latest_odds - 1 / opening_odds AS net_change,
    coalesce(max(abs(1 / price - 1 / price_before)), 0) AS largest_move
FROM line_steps
GROUP BY event_id, bookmaker, market_type, outcome_name
