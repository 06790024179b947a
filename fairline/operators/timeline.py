"""Ordered time series operators that tolerate heavily skewed keys.

A window over a whole series would put a hot key in a single task. These operators split each series
into time slices, process the slices in parallel, and pass only the slice boundary rows through a
per-series step. The size of that step depends on the time range, not on the data volume.

Keys and timestamps must be non-null, with at most one point per series and timestamp.
``max_per_timestamp`` produces such points from quotes already bucketed by ``stretch``; those
buckets then replace the time slices.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from fairline.functions.times import DAY, HOUR, time_bucket
from fairline.operators.ranking import union_by_name
from fairline.operators.stretches import UNSPLIT_BUCKET
from fairline.session import materialize

# The band exit search refines through these bucket widths until no bucket exceeds LEAF_POINTS points.
SEARCH_WIDTHS = (HOUR, timedelta(minutes=1), timedelta(seconds=1))
LEAF_POINTS = 256

# The as-of join salts any slice with more probe rows than this across several tasks.
PROBES_PER_TASK = 1_000_000


def _with_partition_columns(
    df: DataFrame, keys: Sequence[str], partition_id: Column
) -> tuple[DataFrame, list[str]]:
    """Add ``_part`` and ``_hash``, and return the DataFrame with its window partition columns.

    The hash comes first because Spark sorts numbers much faster than long, similar strings. Its
    upper 32 bits keep series with the same leading key adjacent, which improves compression.
    """
    high_bits = shiftleft(xxhash64(*keys[:1], "_part"), 32)
    low_bits = shiftrightunsigned(xxhash64(*keys, "_part"), 32)
    hashed_df = df.withColumn("_part", partition_id).withColumn(
        "_hash", high_bits.bitwiseOR(low_bits)
    )
    return hashed_df, ["_hash", "_part", *keys]


def _with_time_slices(
    points: DataFrame, keys: Sequence[str], time_col: str, slice_width: timedelta
) -> tuple[DataFrame, list[str]]:
    """Partition points by time slice, unless ``max_per_timestamp`` already partitioned and sorted them."""
    if "_hash" in points.columns:
        return points, ["_hash", "_part", *keys]
    return _with_partition_columns(points, keys, time_bucket(time_col, slice_width))


def _boundary_partition(is_boundary: Column) -> Column:
    """Return a partition ID that groups a series' boundary rows under null; other rows keep their slice."""
    return when(~is_boundary, col("_part"))


def max_per_timestamp(
    quotes: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Keep the row with the highest value per series and timestamp.

    The input must have a ``stretch`` column. ``summarize_slices`` and ``value_intervals`` can reuse
    the sort performed here.
    """
    partitioned_df, partition_cols = _with_partition_columns(
        quotes, keys, col("stretch")
    )
    previous_ts = lag(time_col).over(
        Window.partitionBy(partition_cols).orderBy(time_col, desc(value_col))
    )
    flagged_df = partitioned_df.withColumn(
        "_again", previous_ts.eqNullSafe(col(time_col))
    )
    return flagged_df.filter("NOT _again").drop("_again", "stretch")


def with_previous(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    slice_width: timedelta = HOUR,
) -> DataFrame:
    """Add ``previous_<value_col>``, the non-null value at the series' previous timestamp, however old."""
    previous_col = f"previous_{value_col}"
    sliced_df, partition_cols = _with_partition_columns(
        points, keys, time_bucket(time_col, slice_width)
    )
    window = Window.partitionBy(partition_cols).orderBy(time_col)
    previous_value = lag(value_col).over(window)
    lagged_df = sliced_df.withColumns(
        {previous_col: previous_value, "_next": lead(time_col).over(window)}
    )
    regrouped_df, _ = _with_partition_columns(
        lagged_df, keys, _boundary_partition(isnull(previous_col) | isnull("_next"))
    )
    return regrouped_df.select(
        *points.columns, coalesce(previous_col, previous_value).alias(previous_col)
    )


def summarize_slices(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    aggregations: Sequence[Column],
    slice_width: timedelta = DAY,
) -> DataFrame:
    """Aggregate each time slice to one row, so that only these rows are shuffled by series.

    ``aggregations`` are evaluated per slice and may use ``previous_<value_col>``, the lag within
    the slice. Each summary also has its ``start`` time, its ``first`` and ``last`` values, and
    ``before``: the last value of the series' previous slice.
    """
    sliced_df, partition_cols = _with_time_slices(points, keys, time_col, slice_width)
    previous_value = lag(value_col).over(
        Window.partitionBy(partition_cols).orderBy(time_col)
    )
    first_last = min_by(value_col, time_col).alias("first"), max_by(
        value_col, time_col
    ).alias("last")
    lagged_df = sliced_df.withColumn(f"previous_{value_col}", previous_value)
    summaries = lagged_df.groupBy(partition_cols).agg(
        F.min(time_col).alias("start"), *first_last, *aggregations
    )
    previous_slice_last = lag("last").over(Window.partitionBy(*keys).orderBy("start"))
    return summaries.drop("_hash", "_part").withColumn("before", previous_slice_last)


def value_intervals(
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    slice_width: timedelta = HOUR,
) -> DataFrame:
    """Collapse consecutive equal values into intervals from ``valid_from`` to ``valid_to``.

    ``valid_to`` is the start of the next interval, or null for the last one. Each point must have
    a ``weight``, which is summed per interval. ``pieces`` holds the interval's first timestamp and
    weight in each slice, and can replace the original points when the intervals are recomputed.

    Only the first and last interval in each partition of a split series are shuffled a second time.
    """
    sliced_df, partition_cols = _with_time_slices(points, keys, time_col, slice_width)
    window = Window.partitionBy(partition_cols).orderBy(time_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    segments = (
        sliced_df.withColumn("_slice", time_bucket(time_col, slice_width))
        .withColumns(
            {
                "_repeats": lag(value_col).over(window).eqNullSafe(col(value_col)),
                "_stays": lag("_slice").over(window).eqNullSafe(col("_slice")),
                "_before": F.sum("weight").over(running_window) - col("weight"),
                "_total": F.sum("weight").over(full_window),
            }
        )
        .filter("NOT (_repeats AND _stays)")
        .withColumns(
            {
                "valid_from": F.max(when(~col("_repeats"), col(time_col))).over(
                    running_window
                ),
                "_next": lead(time_col).over(window),
                "weight": coalesce(lead("_before").over(window), "_total")
                - col("_before"),
            }
        )
    )
    output_cols = [*keys, "valid_from", "valid_to", value_col, "weight", "pieces"]
    is_boundary = (col("_part") != UNSPLIT_BUCKET) & expr(
        "_before = 0 OR valid_to IS NULL"
    )
    intervals = materialize(
        segments.groupBy(*partition_cols, "valid_from", value_col)
        .agg(
            max_by("_next", time_col).alias("valid_to"),
            F.sum("weight").alias("weight"),
            collect_list(struct(time_col, "weight")).alias("pieces"),
            F.min("_before").alias("_before"),
        )
        .select(*output_cols, is_boundary.alias("_edge"))
    )
    merged_df = _merge_boundary_intervals(intervals.filter("_edge"), keys, value_col)
    return union_by_name([intervals.filter("NOT _edge"), merged_df]).select(output_cols)


def _merge_boundary_intervals(
    boundary_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Close each partition's last interval at the next partition's start, or merge them if the values match."""
    window = Window.partitionBy(*keys).orderBy("_start")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    previous_is_open = lag(isnull("valid_to"), default=False).over(window)
    is_continuation = previous_is_open & lag(value_col).over(window).eqNullSafe(
        col(value_col)
    )
    end_ts = coalesce("valid_to", lead("_start").over(window))
    return (
        boundary_df.withColumnRenamed("valid_from", "_start")
        .withColumns({"_continues": is_continuation, "_end": end_ts})
        .withColumn(
            "valid_from",
            F.max(when(~col("_continues"), col("_start"))).over(running_window),
        )
        .groupBy(*keys, "valid_from", value_col)
        .agg(
            max_by("_end", "_start").alias("valid_to"),
            F.sum("weight").alias("weight"),
            flatten(collect_list("pieces")).alias("pieces"),
        )
    )


def asof_join(
    probes: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    point_time_col: str,
    tolerance: timedelta,
    slice_width: timedelta = HOUR,
    probes_per_task: int = PROBES_PER_TASK,
) -> DataFrame:
    """Join each probe row to the latest point in its series at or before the probe's timestamp.

    The point columns are null if there is no such point or it is older than ``tolerance``. The
    inputs are unioned and forward-filled in time order, so each probe matches at most one point.
    They must share no column names other than the keys, and both are read more than once. Slices
    with more than ``probes_per_task`` probes are salted, with their points replicated to every salt.
    """
    value_cols = [
        name for name in points.columns if name not in (*keys, point_time_col)
    ]
    timeline = (
        union_by_name([probes, points])
        .withColumn("_at", coalesce(probe_time_col, point_time_col))
        .withColumn("_slice", time_bucket("_at", slice_width))
    )
    point_struct = when(isnotnull(point_time_col), struct(point_time_col, *value_cols))

    slice_summaries = timeline.groupBy(*keys, "_slice").agg(
        count(probe_time_col).alias("_probes"),
        F.max(point_time_col).alias(point_time_col),
        *(max_by(name, point_time_col).alias(name) for name in value_cols),
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_points = (
        slice_summaries.withColumn(
            "_point", last(point_struct, ignorenulls=True).over(preceding_window)
        )
        .filter("_probes > 0")
        .select(*keys, "_slice", "_point")
    )

    merged_df = union_by_name(
        [timeline.withColumn("_point", point_struct), seed_points]
    )
    partition_cols = [*keys, "_slice"]
    if probes.count() > probes_per_task:
        salts_needed = ceil(col("_probes") / probes_per_task).alias("_lanes")
        skewed_slices = materialize(
            slice_summaries.select(*partition_cols, salts_needed).filter("_lanes > 1")
        )
        num_salts = coalesce("_lanes", lit(1))
        probe_salt = pmod(xxhash64(*probes.columns), num_salts)
        all_salts = sequence(lit(0), num_salts - 1)
        salt = explode(
            when(isnotnull(probe_time_col), array(probe_salt)).otherwise(all_salts)
        )
        merged_df = merged_df.join(skewed_slices, partition_cols, "left").withColumn(
            "_lane", salt
        )
        partition_cols = [*partition_cols, "_lane"]

    running_window = (
        Window.partitionBy(partition_cols)
        .orderBy(asc_nulls_first("_at"), isnotnull(probe_time_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    filled_df = merged_df.withColumn(
        "_point", last("_point", ignorenulls=True).over(running_window)
    )
    matched_df = filled_df.filter(isnotnull(probe_time_col))
    latest_point = col("_point")
    valid_point = when(
        latest_point[point_time_col] >= col(probe_time_col) - tolerance, latest_point
    )
    return matched_df.select(
        *probes.columns,
        *(valid_point[c].alias(c) for c in (point_time_col, *value_cols)),
    )


def find_first_band_exit(
    bands: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    leaf_points: int = LEAF_POINTS,
) -> DataFrame:
    """Find the first time a series exits each band, omitting bands that it never exits.

    A band is a distinct row with ``after``, ``until``, ``centre`` and ``radius``. Its ``exit_ts``
    is the first timestamp in (after, until] whose value is more than the radius from the centre.

    To avoid joining bands to every point, the search prunes on the min and max of progressively
    narrower time buckets. Only two buckets per width can contain the exit: the first with an
    out-of-band value, which may precede ``after``, and the first such bucket that lies entirely
    after it. ``points`` is read once per width.
    """
    band_cols, parent_width = bands.columns, DAY
    day_buckets = sequence(time_bucket("after", DAY), time_bucket("until", DAY))
    candidates = bands.withColumn("_parent", explode(day_buckets))
    for width in SEARCH_WIDTHS:
        parent_bucket = time_bucket(time_col, parent_width)
        bucket = time_bucket(time_col, width)
        bucket_stats = materialize(
            points.groupBy(
                *keys, parent_bucket.alias("_parent"), bucket.alias("_cell")
            ).agg(
                count("*").alias("_points"),
                F.min(time_col).alias("_first"),
                F.max(time_col).alias("_last"),
                F.min(value_col).alias("_low"),
                F.max(value_col).alias("_high"),
            )
        )
        candidates = (
            candidates.join(bucket_stats, [*keys, "_parent"])
            .filter("_last > after AND _first <= until")
            .filter("greatest(_high - centre, centre - _low) > radius")
            .groupBy(*band_cols)
            .agg(
                expr(
                    "array(min(_cell), min(_cell) FILTER (WHERE _first > after)) AS _cells"
                )
            )
            .select(*band_cols, explode(array_distinct("_cells")).alias("_parent"))
        )
        parent_width = width
        if bucket_stats.filter(col("_points") > leaf_points).isEmpty():
            break

    bucketed_points = points.select(
        *keys, time_col, value_col, time_bucket(time_col, parent_width).alias("_parent")
    )
    return (
        candidates.join(bucketed_points, [*keys, "_parent"])
        .filter((col(time_col) > col("after")) & (col(time_col) <= col("until")))
        .filter(F.abs(col(value_col) - col("centre")) > col("radius"))
        .groupBy(*band_cols)
        .agg(F.min(time_col).alias("exit_ts"))
    )
