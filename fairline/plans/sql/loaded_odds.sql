-- The bronze odds that the logged responses give.
-- uses: loaded_elements
SELECT snapshot_ts, sport AS sport_key_requested, market AS market_requested,
    element ->> 'id' AS event_id, element ->> 'sport_title' AS sport_title,
    make_timestamp(epoch_us(try_cast(element ->> 'commence_time' AS TIMESTAMPTZ))) AS commence_time,
    element ->> 'home_team' AS home_team, element ->> 'away_team' AS away_team,
    json_transform(
        json_extract(element, 'bookmakers'),
        '[{"key": "VARCHAR", "last_update": "TIMESTAMP", "markets":
            [{"key": "VARCHAR", "outcomes": [{"name": "VARCHAR", "price": "DOUBLE"}]}]}]'
    ) AS bookmakers
FROM loaded_elements
WHERE feed = 'odds'
