"""Incrementally merge loads into silver and gold tables. All merges are idempotent."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    col,
    concat,
    explode,
    expr,
    inline,
    isnull,
    lit,
    sort_array,
    struct,
    to_date,
)

from fairline.analytics.lines import LINE_KEYS, price_intervals
from fairline.analytics.signals import SERIES_KEYS
from fairline.functions.times import hour_start, snapshot_date, utc_literal
from fairline.jobs.build import mart_table
from fairline.models.mart import WORLD_CUP, MartConfig, mart_from_bronze
from fairline.operators.days import filter_date_range, filter_dates
from fairline.operators.ranking import union_by_name
from fairline.operators.skew import skew_join
from fairline.session import materialize
from fairline.sources.warehouse import (
    AppendOnlyTable,
    Table,
    Warehouse,
    collect_partition_values,
)

CATALOG_SCHEMA = """
    market_id BIGINT, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, loaded_at TIMESTAMP_NTZ,
    volume_num DOUBLE, question STRING, outcome_prices STRING, closed BOOLEAN, last_seen_on DATE
"""

# Sort columns that determine a market's latest record, in priority order.
CATALOG_ORDER_COLUMNS = (
    "last_seen",
    "loaded_at",
    "volume_num",
    "question",
    "outcome_prices",
    "closed",
)

INTERVAL_SCHEMA = """
    event_id STRING, bookmaker STRING, market_type STRING, outcome_name STRING,
    valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ, decimal_odds DOUBLE, snapshots BIGINT,
    pieces ARRAY<STRUCT<snapshot_ts: TIMESTAMP_NTZ, weight: BIGINT>>, shelf STRING
"""

INTERVAL_PARTITION_EXPR = """
    coalesce('closed-' || date(valid_to), 'open-' || date(array_max(pieces.snapshot_ts)))
"""

ALERT_SCHEMA = """
    competition STRING, bookmaker STRING, team_key STRING, snapshot_date DATE,
    alert_number BIGINT, market_prob DOUBLE, divergence DOUBLE
"""


def merge_mart(
    warehouse: Warehouse,
    events: DataFrame,
    markets: DataFrame,
    loaded_since: datetime,
    race: MartConfig = WORLD_CUP,
) -> list[date]:
    """Rebuild mart partitions with bronze rows loaded since a given time, and return their dates.

    Each partition depends only on that date's rows, so other partitions are neither read nor
    written. Bronze is append-only, so an existing mart partition never becomes empty.
    """
    load_times = union_by_name(
        df.select(snapshot_date(), "loaded_at") for df in (events, markets)
    )
    new_loads = load_times.filter(col("loaded_at") >= utc_literal(loaded_since))
    affected_dates = sorted(collect_partition_values(new_loads, "snapshot_date"))
    if affected_dates:
        rebuilt_df = mart_from_bronze(
            filter_dates(events, affected_dates),
            filter_dates(markets, affected_dates),
            race,
        )
        mart_table(warehouse).replace_partitions(rebuilt_df)
    return affected_dates


def market_catalog(warehouse: Warehouse) -> Table:
    """Return the catalog table, which holds the latest values of every market ever seen.

    It is partitioned by last-seen date, so loads do not rewrite inactive markets.
    """
    return warehouse.table("silver", "market_catalog", CATALOG_SCHEMA, "last_seen_on")


def merge_market_catalog(
    warehouse: Warehouse, batch_df: DataFrame, load_id: str | None = None
) -> None:
    """Upsert a batch of markets into the catalog. Late rows never overwrite newer values."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("market_id").agg(
            F.min("first_seen").alias("first_seen"),
            F.max(struct(*CATALOG_ORDER_COLUMNS, "last_seen_on")).alias("newest"),
        )
        return merged_df.select("market_id", "first_seen", "newest.*")

    snapshot_ts = col("snapshot_ts")
    time_cols = {
        "first_seen": snapshot_ts,
        "last_seen": snapshot_ts,
        "last_seen_on": to_date(snapshot_ts),
    }
    market_catalog(warehouse).upsert_by(
        "market_id", get_latest_records, batch_df.withColumns(time_cols), load_id
    )


def interval_table(warehouse: Warehouse) -> Table:
    """Return the table of each line's price history as validity intervals (SCD Type 2).

    The ``shelf`` partition column uses the close date for closed intervals and the last quote date
    for open ones, so a load does not rewrite past events or historical prices.
    """
    return warehouse.table("silver", "odds_price_intervals", INTERVAL_SCHEMA, "shelf")


def _read_intervals_since(warehouse: Warehouse, start_date: Column) -> DataFrame:
    """Read open intervals and those closed on or after a date. Open partitions sort last."""
    return (
        interval_table(warehouse)
        .read()
        .filter(col("shelf") >= concat(lit("closed-"), start_date))
    )


def merge_price_intervals(
    warehouse: Warehouse,
    batch_df: DataFrame,
    history_df: DataFrame,
    load_id: str | None = None,
) -> None:
    """Extend, close or split the stored intervals of the events in a batch of odds.

    ``history_df`` is all bronze odds so far, including the batch. Each event is recomputed from
    the hour of its earliest new snapshot. Older bronze rows are not read: an interval that extends
    into that hour is continued from its stored ``pieces``.
    """
    start_hour = hour_start(F.min("snapshot_ts")).alias("since")
    recompute_starts = materialize(batch_df.groupBy("event_id").agg(start_hour))
    start_date = recompute_starts.agg(to_date(F.min("since"))).first()[0]
    if start_date is None:
        return
    existing_df = _read_intervals_since(warehouse, lit(start_date))
    joined_df = skew_join(existing_df, recompute_starts, "event_id", how="left")
    is_stale = expr("since IS NOT NULL AND (valid_to IS NULL OR valid_to >= since)")
    unchanged_df = joined_df.filter(~is_stale)
    stale_df = materialize(joined_df.filter(is_stale))

    segments_df = stale_df.select(*LINE_KEYS, "decimal_odds", "since", inline("pieces"))
    recomputed_df = price_intervals(
        filter_date_range(history_df, start_date),
        segments_df.filter("snapshot_ts < since"),
        recompute_starts,
    ).withColumns(
        {"pieces": sort_array("pieces"), "shelf": expr(INTERVAL_PARTITION_EXPR)}
    )
    interval_table(warehouse).revise(unchanged_df, stale_df, recomputed_df, load_id)


def prices_at(warehouse: Warehouse, timestamps: Collection[datetime]) -> DataFrame:
    """Return each line's price at each distinct ``as_of_ts``. The latest price never expires."""
    as_of_times = array_distinct(
        array(*map(utc_literal, timestamps)).cast("array<timestamp_ntz>")
    )

    def is_valid_at(ts: Column) -> Column:
        return (col("valid_from") <= ts) & (isnull("valid_to") | (col("valid_to") > ts))

    as_of_ts = explode(F.filter(as_of_times, is_valid_at)).alias("as_of_ts")
    intervals = _read_intervals_since(warehouse, to_date(array_min(as_of_times)))
    return intervals.select(as_of_ts, *LINE_KEYS, "decimal_odds", "valid_from")


def alert_history_table(warehouse: Warehouse) -> Table:
    """Return the table of divergence alerts computed from all data so far."""
    return warehouse.table("gold", "divergence_alerts", ALERT_SCHEMA, "snapshot_date")


def alert_notification_log(warehouse: Warehouse) -> AppendOnlyTable:
    """Return the log of alerts as first raised, even if later retracted. Notifiers can stream it."""
    return warehouse.log("audit", "divergence_alert_notices", ALERT_SCHEMA)


def record_alerts(warehouse: Warehouse, alerts: DataFrame) -> None:
    """Sync the history with the full set of ``alerts``, and log notifications for new ones.

    Late-arriving data can renumber a series' alerts or move one into a cooldown period.
    """
    history = alert_history_table(warehouse)
    notifications = alert_notification_log(warehouse)
    existing_df = history.read()
    history.revise(existing_df.limit(0), existing_df, alerts)
    notifications.append(
        history.read().join(
            notifications.read(), [*SERIES_KEYS, "snapshot_date"], "left_anti"
        )
    )
