-- One row per markets entry of each stored odds row, numbered as a book.
SELECT row_number() OVER () AS book, * EXCLUDE (market), market.key AS market_type, market.outcomes
FROM (
    SELECT * EXCLUDE (offer), offer.key AS bookmaker, offer.last_update,
        unnest(offer.markets) AS market
    FROM (
        SELECT event_id, snapshot_ts, sport_key_requested AS sport_key, sport_title AS competition,
            commence_time, home_team, away_team, unnest(bookmakers) AS offer
        FROM bookmaker_odds
    )
)
