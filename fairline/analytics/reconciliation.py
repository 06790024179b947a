"""Reconciliation of the live trade feed against polled snapshots of the same markets."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, isnull, to_date, when

from fairline.functions.times import DAY
from fairline.models.markets import filter_valid_markets
from fairline.models.trades import filter_accepted_ticks
from fairline.operators.ranking import union_by_name
from fairline.operators.timeline import asof_join
from fairline.session import materialize, materialize_all

ONE_MICROSECOND = timedelta(microseconds=1)


def reconcile_trades(markets: DataFrame, ticks: DataFrame) -> DataFrame:
    """Report feed coverage and snapshot-to-trade price gaps per market and day.

    A point is a market's highest Yes price at a snapshot. It is compared with the latest trade in
    the 24 hours up to it. Duplicate rows and redelivered trades do not affect the result.
    """
    points = filter_valid_markets(markets).groupBy("market_id", "snapshot_ts")
    points, trades = materialize_all(
        points.agg(F.max("yes_price").alias("yes_price")),
        filter_accepted_ticks(ticks)
        .select("market_id", "tick_id", "tick_ts", "price")
        .distinct(),
    )
    # Only the last trade between two points can match, so pre-aggregate each interval by day.
    lookups = trades.withColumn("just_before", col("tick_ts") - ONE_MICROSECOND)
    trade_intervals = materialize(
        asof_join(lookups, points, ["market_id"], "just_before", "snapshot_ts", DAY)
        .groupBy("market_id", to_date("tick_ts").alias("activity_date"), "snapshot_ts")
        .agg(
            count("*").alias("trades"),
            expr("max(struct(tick_ts, tick_id, price)) AS last"),
        )
    )
    last_trades = trade_intervals.select("market_id", "last.tick_ts", "last.price")
    gaps = asof_join(
        points, last_trades, ["market_id"], "snapshot_ts", "tick_ts", DAY
    ).selectExpr(
        "market_id",
        "date(snapshot_ts) AS activity_date",
        "abs(yes_price - price) AS gap",
    )
    by_market_day = union_by_name([gaps, trade_intervals]).groupBy(
        "market_id", "activity_date"
    )
    point_count = count_if(isnull("trades"))
    trade_count = expr("coalesce(sum(trades), 0)")
    coverage = when(point_count == 0, "trades_only").when(
        trade_count == 0, "snapshots_only"
    )
    return by_market_day.agg(
        point_count.alias("points"),
        trade_count.alias("trades"),
        coverage.otherwise("both").alias("coverage"),
        count("gap").alias("compared"),
        avg("gap").alias("mean_gap"),
        F.max("gap").alias("max_gap"),
    )
