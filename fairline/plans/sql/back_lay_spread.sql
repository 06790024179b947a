-- uses: quotes
SELECT event_id, snapshot_ts, bookmaker, back.market_type, outcome_name,
    max(back.decimal_odds) AS back_odds, min(lay.decimal_odds) AS lay_odds,
    lay_odds - back_odds AS odds_spread, 1 / back_odds - 1 / lay_odds AS probability_spread
FROM quotes back
JOIN quotes lay USING (event_id, snapshot_ts, bookmaker, outcome_name)
WHERE back.market_type IN ('h2h', 'outrights') AND lay.market_type = back.market_type || '_lay'
    AND back.decimal_odds > 1 AND lay.decimal_odds > 1
GROUP BY 1, 2, 3, 4, 5
