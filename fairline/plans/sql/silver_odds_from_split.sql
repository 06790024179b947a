SELECT e.snapshot_ts, e.sport_key_requested AS sport_key, e.home_team, e.away_team,
    b.bookmaker_key AS bookmaker, m.market_key AS market_type, o.outcome_name,
    o.price AS decimal_odds, 1 / o.price AS implied_probability
FROM split_outcomes o, split_markets m, split_bookmakers b, split_events e
WHERE o.price > 1 AND o.parent_id = m.row_id AND m.parent_id = b.row_id AND b.parent_id = e.row_id
