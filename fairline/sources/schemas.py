"""Source table schemas. All timestamps are TIMESTAMP_NTZ values in UTC."""

ODDS_RESPONSES_SCHEMA = """
    response_id BIGINT, snapshot_ts TIMESTAMP_NTZ, sport STRING, market STRING, status INT,
    headers ARRAY<STRUCT<name: STRING, value: STRING>>, body STRING
"""

MARKET_RESPONSES_SCHEMA = """
    response_id BIGINT, snapshot_ts TIMESTAMP_NTZ, page_offset INT, status INT, body STRING
"""

_EVENT_COLUMNS = """
    event_id STRING, snapshot_ts TIMESTAMP_NTZ, sport_key_requested STRING,
    market_requested STRING, sport_title STRING, commence_time TIMESTAMP_NTZ,
    home_team STRING, away_team STRING
"""

BOOKMAKER_ODDS_SCHEMA = f"""
    {_EVENT_COLUMNS},
    bookmakers ARRAY<STRUCT<key: STRING, last_update: TIMESTAMP_NTZ,
        markets: ARRAY<STRUCT<key: STRING,
            outcomes: ARRAY<STRUCT<name: STRING, price: DOUBLE>>>>>>,
    loaded_at TIMESTAMP_NTZ
"""

PREDICTION_MARKETS_SCHEMA = """
    market_id BIGINT, snapshot_ts TIMESTAMP_NTZ, question STRING, slug STRING, event_slug STRING,
    description STRING, end_date TIMESTAMP_NTZ, volume_num DOUBLE, outcomes STRING,
    outcome_prices STRING, active BOOLEAN, closed BOOLEAN, one_day_price_change DOUBLE,
    one_week_price_change DOUBLE, loaded_at TIMESTAMP_NTZ
"""

MARKET_TICKS_SCHEMA = """
    tick_id BIGINT, market_id BIGINT, tick_ts TIMESTAMP_NTZ, side STRING, price DOUBLE,
    shares DOUBLE, received_at TIMESTAMP_NTZ
"""

NEWS_ARTICLES_SCHEMA = """
    article_id BIGINT, published_at TIMESTAMP_NTZ, outlet STRING, team STRING, headline STRING,
    body STRING, event_label STRING
"""

_RESOLUTION_COLUMNS = "market_id BIGINT, resolved_at TIMESTAMP_NTZ, outcome STRING"
_CHILD_COLUMNS = "row_id STRING, parent_id STRING, list_idx INT"

SCHEMAS = {
    "odds_responses": ODDS_RESPONSES_SCHEMA,
    "market_responses": MARKET_RESPONSES_SCHEMA,
    "bookmaker_odds": BOOKMAKER_ODDS_SCHEMA,
    "prediction_markets": PREDICTION_MARKETS_SCHEMA,
    "split_events": f"row_id STRING, {_EVENT_COLUMNS}",
    "split_bookmakers": f"{_CHILD_COLUMNS}, bookmaker_key STRING, last_update TIMESTAMP_NTZ",
    "split_markets": f"{_CHILD_COLUMNS}, market_key STRING",
    "split_outcomes": f"{_CHILD_COLUMNS}, outcome_name STRING, price DOUBLE",
    "market_ticks": MARKET_TICKS_SCHEMA,
    "market_resolutions": _RESOLUTION_COLUMNS,
    "title_resolutions": _RESOLUTION_COLUMNS,
    "match_results": "event_id STRING, settled_at TIMESTAMP_NTZ, winner STRING",
    "news_articles": NEWS_ARTICLES_SCHEMA,
}

# The normalized odds tables, ordered from parent to child.
SPLIT_TABLES = ("split_events", "split_bookmakers", "split_markets", "split_outcomes")
