"""Feed monitoring: failed requests, quota usage, missed polls, schema drift and unmatched teams."""

from collections.abc import Sequence
from datetime import datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    convert_timezone,
    count,
    count_if,
    explode,
    expr,
    get,
    isnull,
    lit,
    lower,
    substring,
    trunc,
    when,
)

from fairline.functions.names import team_key
from fairline.functions.times import HOUR, hour_start, snapshot_date
from fairline.models.mart import (
    WORLD_CUP,
    MartConfig,
    select_bookmaker_odds,
    select_team_markets,
)
from fairline.models.odds import explode_markets
from fairline.operators.ranking import union_by_name
from fairline.session import materialize
from fairline.sources.feeds import MAX_DETAIL_LENGTH, MARKETS, ODDS

# The odds feed charges one credit per market and region. A request covers one market, two regions.
CREDITS_PER_REQUEST = 2

# Polling schedule for the feeds.
SCHEDULE_HOURS = (8, 20)
SCHEDULE_ZONE = "Europe/London"


def _get_header(name: str) -> Column:
    """Return the value of the first header called ``name``, ignoring header case, or ``?``."""
    matching_headers = F.filter("headers", lambda header: lower(header["name"]) == name)
    return coalesce(get(matching_headers, 0)["value"], lit("?"))


def classify_odds_responses(responses: DataFrame) -> DataFrame:
    """Add the ``action``, skip reason and reported quota to each odds response."""
    is_loaded = expr("action = 'load'")
    is_skipped = expr("action = 'skip'")
    return responses.withColumn("action", ODDS.action()).withColumns(
        {
            "detail": when(is_skipped, substring("body", 1, MAX_DETAIL_LENGTH)),
            "quota_used": when(is_loaded, _get_header("x-requests-used")),
            "quota_remaining": when(is_loaded, _get_header("x-requests-remaining")),
        }
    )


def classify_responses(
    odds_responses: DataFrame, market_responses: DataFrame
) -> DataFrame:
    """Classify the logged responses of both feeds as load, skip or fail, based only on status."""
    odds = classify_odds_responses(odds_responses).withColumn("feed", lit(ODDS.name))
    markets = market_responses.withColumns(
        {"feed": lit(MARKETS.name), "action": MARKETS.action()}
    )
    return union_by_name([odds, markets]).select(
        "feed", "response_id", "action", "detail", "quota_used", "quota_remaining"
    )


def quota_usage(
    responses: DataFrame, credits_per_request: int = CREDITS_PER_REQUEST
) -> DataFrame:
    """Compute each sport's daily and month-to-date credit usage, and the minimum quota remaining."""
    remaining = col("quota_remaining")
    parsed_remaining = when(
        remaining.rlike(r"\A[0-9]{1,18}\z"), remaining.try_cast("bigint")
    )
    daily = (
        classify_odds_responses(responses)
        .groupBy(snapshot_date(), "sport")
        .agg(
            expr("count_if(action = 'load') AS loaded"),
            expr("count_if(action = 'skip') AS skipped"),
            expr("count_if(action = 'fail') AS failed"),
            F.min(parsed_remaining).alias("min_remaining"),
        )
    )
    credits = col("loaded") * credits_per_request
    month_window = Window.partitionBy("sport", trunc("snapshot_date", "month")).orderBy(
        "snapshot_date"
    )
    return daily.select(
        "snapshot_date",
        "sport",
        "loaded",
        "skipped",
        "failed",
        credits.alias("credits"),
        F.sum(credits).over(month_window).alias("month_credits"),
        "min_remaining",
    )


def schedule_gaps(
    events: DataFrame,
    markets: DataFrame,
    hours: Sequence[int] = SCHEDULE_HOURS,
    zone: str = SCHEDULE_ZONE,
) -> DataFrame:
    """Count the runs in the hour after each scheduled poll, per sport and for the market feed.

    Each source is expected to run every day from its first snapshot to its last. Slots with no
    runs are flagged as ``missed``.
    """
    source_keys = ["feed", "sport_key"]
    utc_tz = lit("UTC")
    local_tz = lit(zone)
    runs = union_by_name(
        [
            events.selectExpr(
                "'odds' AS feed", "sport_key_requested AS sport_key", "snapshot_ts"
            ),
            markets.selectExpr(
                "'markets' AS feed", "'all' AS sport_key", "snapshot_ts"
            ),
        ]
    ).distinct()
    local_hour = hour_start(convert_timezone(utc_tz, local_tz, "snapshot_ts"))
    hourly_runs = materialize(
        runs.groupBy(*source_keys, local_hour.alias("slot")).agg(
            count("*").alias("runs"),
            F.min("snapshot_ts").alias("first_run"),
            F.max("snapshot_ts").alias("last_run"),
        )
    )
    expected_slots = (
        hourly_runs.groupBy(*source_keys)
        .agg(expr("sequence(date(min(first_run)), date(max(last_run))) AS days"))
        .withColumn("day", explode("days"))
        .withColumn("hour", explode(lit(list(hours))))
        .selectExpr(
            *source_keys, "timestampadd(HOUR, hour, CAST(day AS TIMESTAMP_NTZ)) AS slot"
        )
    )
    return expected_slots.join(hourly_runs, [*source_keys, "slot"], "left").select(
        *source_keys,
        convert_timezone(local_tz, utc_tz, "slot").alias("slot_ts"),
        expr("coalesce(runs, 0) AS runs"),
        isnull("runs").alias("missed"),
    )


def get_freshness_check_times(
    bronze: DataFrame, hours: Sequence[int] = SCHEDULE_HOURS, zone: str = SCHEDULE_ZONE
) -> list[datetime]:
    """Return the scheduled poll times of each day with a snapshot, plus the latest snapshot time."""
    latest_by_day = dict(
        bronze.groupBy(snapshot_date()).agg(F.max("snapshot_ts")).collect()
    )
    poll_times = [
        datetime.combine(day, time(hour), ZoneInfo(zone))
        for day in latest_by_day
        for hour in hours
    ]
    return [*poll_times, max(latest_by_day.values())] if latest_by_day else []


def schema_drift(fields: DataFrame) -> DataFrame:
    """Count each field and JSON type in ``explode_element_fields``, with first and last seen times."""
    return fields.groupBy("field_name", "json_type").agg(
        count("*").alias("elements"),
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
    )


def unmatched_teams(
    odds: DataFrame, markets: DataFrame, config: MartConfig = WORLD_CUP
) -> DataFrame:
    """Return the team spellings in the two silver models that the mart's join drops, per day.

    The reason is ``no_snapshot`` if the other source has no teams that day, and
    ``no_name_match`` otherwise.
    """
    join_sides = [
        select_bookmaker_odds(odds, config).withColumn("side", lit("bookmaker")),
        select_team_markets(markets).withColumn("side", lit("market")),
    ]
    spellings = materialize(
        union_by_name(join_sides)
        .filter("team IS NOT NULL AND snapshot_ts IS NOT NULL")
        .groupBy(snapshot_date(), "side", "team")
        .agg(count("*").alias("observations"))
        .withColumn("team_key", team_key("team"))
    )
    has_both_sides = expr(
        "sum(IF(side = 'bookmaker', observations, 0)) BETWEEN 1 AND sum(observations) - 1"
    )
    key_coverage = spellings.groupBy("snapshot_date", "team_key").agg(
        has_both_sides.alias("matched")
    )
    day_coverage = spellings.groupBy("snapshot_date").agg(
        has_both_sides.alias("both_polled")
    )
    return (
        spellings.join(
            key_coverage.filter("NOT matched"), ["snapshot_date", "team_key"]
        )
        .join(day_coverage, "snapshot_date")
        .selectExpr(
            "snapshot_date",
            "side",
            "team",
            "observations",
            "IF(both_polled, 'no_name_match', 'no_snapshot') AS reason",
        )
    )


def load_lateness(
    events: DataFrame, markets: DataFrame, late_after: timedelta = HOUR
) -> DataFrame:
    """Count the runs loaded into bronze late or more than once, per feed and day.

    ``settled_at`` is the time of the day's last load; its gold metrics could change until then.
    """
    loads = union_by_name(
        df.select(lit(feed.name).alias("feed"), "snapshot_ts", "loaded_at")
        for feed, df in ((ODDS, events), (MARKETS, markets))
    )
    runs = loads.groupBy("feed", "snapshot_ts").agg(
        F.min("loaded_at").alias("first_load"), F.max("loaded_at").alias("last_load")
    )
    delay = expr("first_load - snapshot_ts")
    return runs.groupBy("feed", snapshot_date()).agg(
        count("*").alias("runs"),
        count_if(delay > late_after).alias("late_runs"),
        expr("count_if(last_load > first_load) AS reloaded_runs"),
        F.max(delay).cast("bigint").alias("max_delay_seconds"),
        F.max("last_load").alias("settled_at"),
    )


def quote_staleness(events: DataFrame, stale_after: timedelta = HOUR) -> DataFrame:
    """Measure the age of the books at poll time, per day and bookmaker.

    Stale prices cause spurious divergence and arbitrage opportunities that cannot be executed.
    """
    age = expr("snapshot_ts - last_update")
    return (
        explode_markets(events)
        .filter("bookmaker IS NOT NULL AND last_update IS NOT NULL")
        .groupBy(snapshot_date(), "bookmaker")
        .agg(
            count("*").alias("books"),
            count_if(age > stale_after).alias("stale_books"),
            avg(age.cast("bigint")).alias("mean_age_seconds"),
            F.max(age).cast("bigint").alias("max_age_seconds"),
        )
    )
