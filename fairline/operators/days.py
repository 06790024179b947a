"""Filter snapshot history by date to avoid full scans."""

from collections.abc import Callable, Collection
from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date

from fairline.functions.times import DAY, utc_literal
from fairline.operators.ranking import union_by_name
from fairline.session import materialize

# Multiplier applied to the lookback window each time it produces an empty result.
LOOKBACK_GROWTH_FACTOR = 8


def filter_date_range(
    bronze_df: DataFrame, start_date: date, end_date: date | None = None
) -> DataFrame:
    """Filter to an inclusive date range, using predicates that prune the scan."""
    df = bronze_df.filter(
        col("snapshot_ts") >= utc_literal(datetime.combine(start_date, time()))
    )
    if end_date:
        df = df.filter(
            col("snapshot_ts") < utc_literal(datetime.combine(end_date + DAY, time()))
        )
    if "snapshot_date" in bronze_df.columns:
        df = df.filter(col("snapshot_date").between(start_date, end_date or date.max))
    return df


def filter_dates(bronze_df: DataFrame, dates: Collection[date]) -> DataFrame:
    """Filter to the given ``dates``, which must not be empty."""
    date_col = (
        col("snapshot_date")
        if "snapshot_date" in bronze_df.columns
        else to_date("snapshot_ts")
    )
    return filter_date_range(bronze_df, min(dates), max(dates)).filter(
        date_col.isin(list(dates))
    )


def apply_to_latest_days(
    model: Callable[..., DataFrame], *bronze_dfs: DataFrame
) -> DataFrame:
    """Apply a model to the latest days of its inputs, widening the lookback until it returns rows.

    If the model processes each day independently, the result includes the latest day of its full
    output. This usually reads one day instead of the whole history.
    """
    timestamps_df = union_by_name(df.select("snapshot_ts") for df in bronze_dfs)
    min_date, max_date = timestamps_df.selectExpr(
        "date(min(snapshot_ts))", "date(max(snapshot_ts))"
    ).first()
    lookback_days = 1
    while max_date and lookback_days <= (max_date - min_date).days:
        recent_dfs = (
            filter_date_range(df, max_date - (lookback_days - 1) * DAY)
            for df in bronze_dfs
        )
        result_df = materialize(model(*recent_dfs))
        if not result_df.isEmpty():
            return result_df
        lookback_days *= LOOKBACK_GROWTH_FACTOR
    return materialize(model(*bronze_dfs))
