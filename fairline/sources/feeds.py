"""Response validation and JSON-to-bronze parsing for the two polled feeds.

A run is the set of a feed's responses that share a ``snapshot_ts``. Runs load atomically,
because downstream consumers cannot distinguish a partial snapshot from a complete one.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    from_json,
    inline,
    isnull,
    lit,
    substring,
    transform,
    when,
)

from fairline.functions.jsontext import STRICT_JSON_OPTIONS, is_object_array
from fairline.functions.numbers import safe_double
from fairline.functions.times import parse_utc, utc_literal
from fairline.session import materialize

ODDS_BODY_SCHEMA = """
    ARRAY<STRUCT<id: STRING, sport_title: STRING, commence_time: STRING,
        home_team: STRING, away_team: STRING,
        bookmakers: ARRAY<STRUCT<key: STRING, last_update: STRING,
            markets: ARRAY<STRUCT<key: STRING,
                outcomes: ARRAY<STRUCT<name: STRING, price: DOUBLE>>>>>>>>
"""

# This feed sends both quoted and unquoted numbers, so they are read as strings and cast later.
MARKET_BODY_SCHEMA = """
    ARRAY<STRUCT<id: STRING, question: STRING, slug: STRING, eventSlug: STRING,
        description: STRING, endDate: STRING, volumeNum: STRING, outcomes: STRING,
        outcomePrices: STRING, active: BOOLEAN, closed: BOOLEAN,
        oneDayPriceChange: STRING, oneWeekPriceChange: STRING>>
"""
MARKET_NUMERIC_COLUMNS = ("volume_num", "one_day_price_change", "one_week_price_change")

# Maximum number of characters of an error body included in an issue report.
MAX_DETAIL_LENGTH = 120


def snake_case(name: str) -> str:
    """Convert a JSON field name to snake_case, e.g. ``volume24hUSD`` to ``volume24h_usd``."""
    underscored = re.sub(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])", "_", name)
    return re.sub(r"\W+", "_", underscored).lower() or "_"


def normalize_columns(df: DataFrame, timestamps: Sequence[str] = ()) -> DataFrame:
    """Rename all columns to snake_case, then parse the ISO 8601 ``timestamps`` columns as UTC."""
    renamed_df = df.toDF(*map(snake_case, df.columns))
    return renamed_df.withColumns({name: parse_utc(name) for name in timestamps})


def with_snapshot_metadata(
    df: DataFrame, run_ts: Column | datetime, **tags: Column | str
) -> DataFrame:
    """Add the run timestamp as ``snapshot_ts``, plus one column per tag."""
    snapshot_ts = utc_literal(run_ts) if isinstance(run_ts, datetime) else run_ts
    return df.withColumns(
        {"snapshot_ts": snapshot_ts, **{k: lit(v) for k, v in tags.items()}}
    )


def _explode_elements(
    responses: DataFrame, body_schema: str, *keep_cols: str
) -> DataFrame:
    """Return one row per array element, with its declared fields and raw JSON in ``element``."""
    parsed, raw = (
        from_json("body", schema, STRICT_JSON_OPTIONS)
        for schema in (body_schema, "ARRAY<STRING>")
    )
    exploded = inline(arrays_zip(parsed, raw)).alias("declared", "element")
    return responses.select(*keep_cols, exploded).select(
        *keep_cols, "declared.*", "element"
    )


def parse_odds(responses: DataFrame) -> DataFrame:
    """Parse responses into one row per event, with the run timestamp and request parameters."""
    raw_events = with_snapshot_metadata(
        _explode_elements(
            responses, ODDS_BODY_SCHEMA, "snapshot_ts", "sport", "market"
        ),
        col("snapshot_ts"),
        sport_key_requested=col("sport"),
        market_requested=col("market"),
    )
    bookmakers = transform(
        "bookmakers",
        lambda bookmaker: bookmaker.withField(
            "last_update", parse_utc(bookmaker["last_update"])
        ),
    )
    events = normalize_columns(raw_events, timestamps=["commence_time"])
    return events.withColumns({"event_id": col("id"), "bookmakers": bookmakers})


def parse_markets(responses: DataFrame) -> DataFrame:
    """Parse response pages into one row per market, with the run timestamp."""
    return cast_market_fields(
        _explode_elements(responses, MARKET_BODY_SCHEMA, "snapshot_ts")
    )


def cast_market_fields(elements: DataFrame) -> DataFrame:
    """Rename and cast declared market fields to the bronze schema; invalid values become null."""
    markets = normalize_columns(elements, timestamps=["end_date"])
    numeric_cols = {name: safe_double(name) for name in MARKET_NUMERIC_COLUMNS}
    return markets.withColumns(
        {"market_id": col("id").try_cast("bigint"), **numeric_cols}
    ).drop("id")


@dataclass(frozen=True)
class Feed:
    """Configuration and response validation for a polled feed."""

    name: str
    response_table: str
    bronze_table: str
    id_column: str
    parse: Callable[[DataFrame], DataFrame]
    skip_statuses: tuple[int, ...] = ()

    def action(self) -> Column:
        """Classify a response as ``load``, ``skip`` or ``fail`` using only its HTTP status."""
        status = col("status")
        skip_case = when(status.isin(list(self.skip_statuses)), "skip")
        return skip_case.when(status < 400, "load").otherwise("fail")

    def issues(self, responses: DataFrame) -> DataFrame:
        """Return the responses that are skipped or that fail their run, each with a reason."""
        action = self.action()
        reason = (
            when(isnull("status"), "timeout")
            .when(action == "load", "malformed_body")
            .otherwise("http_status")
        )
        return responses.filter((action != "load") | ~is_object_array("body")).select(
            lit(self.name).alias("feed"),
            "snapshot_ts",
            "response_id",
            "status",
            when(action == "skip", "skip").otherwise("fail").alias("action"),
            reason.alias("reason"),
            substring("body", 1, MAX_DETAIL_LENGTH).alias("detail"),
        )

    def loadable(
        self, responses: DataFrame, issues: DataFrame | None = None
    ) -> DataFrame:
        """Return the responses that are neither skipped nor part of a failed run.

        ``issues`` is read from a materialized table so that Spark has size statistics and can
        broadcast the few failed runs in the anti join instead of shuffling the response bodies.
        """
        issues = materialize(self.issues(responses)) if issues is None else issues
        failed_runs = issues.filter("action = 'fail'").select("snapshot_ts").distinct()
        return responses.filter(self.action() == "load").join(
            failed_runs, "snapshot_ts", "left_anti"
        )


# The odds feed returns 404 or 422 for a sport that is out of season.
ODDS = Feed(
    "odds", "odds_responses", "bookmaker_odds", "event_id", parse_odds, (404, 422)
)
MARKETS = Feed(
    "markets", "market_responses", "prediction_markets", "market_id", parse_markets
)
FEEDS = (ODDS, MARKETS)
