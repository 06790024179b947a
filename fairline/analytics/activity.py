"""Prediction-market activity: daily OHLC bars, top movers, active markets and heavy hitters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    expr,
    lag,
    max_by,
    min_by,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
)

from fairline.functions.times import snapshot_date
from fairline.models.markets import filter_open_markets, filter_valid_markets
from fairline.models.trades import filter_accepted_ticks
from fairline.operators.ranking import greatest_per_key, top_k_per_group

TOP_MARKETS_LIMIT = 300
TOP_MOVERS_LIMIT = 10

# A theta sketch retains 2**14 hashes: exact up to that many markets, and within about 1% beyond.
SKETCH_LG_NOM_ENTRIES = 14

# Share of all trades above which a market is a heavy hitter.
HEAVY_HITTER_SHARE = 0.005


def top_markets(markets: DataFrame, n: int = TOP_MARKETS_LIMIT) -> DataFrame:
    """Return the top ``n`` open markets by volume for each snapshot."""
    order_by = [desc_nulls_last("volume_num"), asc_nulls_last("slug"), "market_id"]
    top = top_k_per_group(filter_open_markets(markets), ["snapshot_ts"], order_by, n)
    return top.select("snapshot_ts", "position", "market_id", "slug", "volume_num")


def market_movers(markets: DataFrame, n: int = TOP_MOVERS_LIMIT) -> DataFrame:
    """Return each day's ``n`` largest one-day and one-week price changes.

    Uses each market's latest non-null change of the day.
    """
    changes = filter_valid_markets(markets).select(
        snapshot_date(),
        expr(
            "stack(2, 'day', one_day_price_change, 'week', one_week_price_change)"
            " AS (horizon, price_change)"
        ),
        "market_id",
        "snapshot_ts",
        "yes_price",
    )
    group_keys = ["snapshot_date", "horizon"]
    latest_changes = greatest_per_key(
        changes.filter("price_change IS NOT NULL"),
        [*group_keys, "market_id"],
        ["snapshot_ts", "price_change", "yes_price"],
    )
    top = top_k_per_group(
        latest_changes, group_keys, [F.abs("price_change").desc(), "market_id"], n
    )
    return top.select(*group_keys, "position", "market_id", "yes_price", "price_change")


def daily_bars(markets: DataFrame) -> DataFrame:
    """Compute each market's daily OHLC prices, mean price and change in volume."""
    snapshots = (
        filter_valid_markets(markets)
        .groupBy("market_id", "snapshot_ts")
        .agg(
            F.max("yes_price").alias("high"),
            F.min("yes_price").alias("low"),
            F.sum("yes_price").alias("total"),
            count("*").alias("observations"),
            F.max("volume_num").alias("volume_num"),
        )
    )
    bars = snapshots.groupBy("market_id", snapshot_date()).agg(
        count("*").alias("snapshots"),
        min_by("high", "snapshot_ts").alias("open_price"),
        F.max("high").alias("high_price"),
        F.min("low").alias("low_price"),
        max_by("high", "snapshot_ts").alias("close_price"),
        expr("sum(total) / sum(observations) AS mean_price"),
        F.max("volume_num").alias("volume_num"),
    )
    prev_volume = lag("volume_num").over(
        Window.partitionBy("market_id").orderBy("snapshot_date")
    )
    return bars.withColumn("volume_change", col("volume_num") - prev_volume)


def active_markets(
    markets: DataFrame, lg_nom_entries: int = SKETCH_LG_NOM_ENTRIES
) -> DataFrame:
    """Estimate the distinct open markets per day, over the trailing week, and to date.

    A single pass builds one theta sketch per day, and these are merged for the longer periods.
    The unpartitioned window therefore processes only one fixed-size row per calendar day.
    """
    daily_sketches = (
        filter_open_markets(markets)
        .groupBy(snapshot_date())
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg("market_id", lg_nom_entries).alias("sketch"),
        )
    )

    def estimate_distinct(start_offset: int) -> Column:
        window = Window.orderBy(unix_date("snapshot_date")).rangeBetween(
            start_offset, 0
        )
        return theta_sketch_estimate(
            theta_union_agg("sketch", lg_nom_entries).over(window)
        )

    return daily_sketches.select(
        "snapshot_date",
        "row_count",
        estimate_distinct(0).alias("markets_day"),
        estimate_distinct(-6).alias("markets_week"),
        estimate_distinct(Window.unboundedPreceding).alias("markets_to_date"),
    )


def heavy_hitter_markets(
    ticks: DataFrame, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return the markets with more than ``share`` of all accepted trades, after deduplication.

    Deduplicating redelivered ticks needs a shuffle anyway. After that, partial aggregation makes
    exact counts no more expensive than a sketch, so ``estimated_trades`` is in fact exact.
    """
    trades = filter_accepted_ticks(ticks).select("tick_id", "market_id").distinct()
    counts = trades.groupBy("market_id").agg(count("*").alias("estimated_trades"))
    with_total = counts.withColumn(
        "total_trades", counts.agg(F.sum("estimated_trades")).scalar()
    )
    return with_total.filter(col("estimated_trades") > col("total_trades") * share)
