"""Incremental price alerts from the trade table, with corrections for late-arriving trades."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from fairline.analytics.moves import (
    DEFAULT_MOVE_RULE,
    TRADE_COLUMNS,
    MoveAlertRule,
    extend_anchors,
)
from fairline.operators.skew import skew_join
from fairline.session import materialize
from fairline.sources.warehouse import Table, Warehouse
from fairline.streaming.runner import run_available_now
from fairline.streaming.ticks import trade_table

ANCHOR_SCHEMA = """
    tick_id BIGINT, market_id BIGINT, tick_ts TIMESTAMP_NTZ, price DOUBLE, reference_price DOUBLE,
    tick_date DATE
"""


def anchor_table(warehouse: Warehouse) -> Table:
    """Return the table of anchors: each market's opening trade and its alerts.

    A market's latest anchor determines its reference price and cooldown.
    """
    return warehouse.table("gold", "price_alerts", ANCHOR_SCHEMA, "tick_date")


def price_alerts(warehouse: Warehouse) -> DataFrame:
    """Read the alert history, including each alert's reference price."""
    return (
        anchor_table(warehouse)
        .read()
        .filter("reference_price IS NOT NULL")
        .drop("tick_date")
    )


def update_price_alerts(
    warehouse: Warehouse, rule: MoveAlertRule = DEFAULT_MOVE_RULE
) -> None:
    """Update the alert history with newly ingested trades.

    Each market is replayed from its earliest new trade. In-order trades leave existing alerts
    unchanged; a late-arriving trade can change or retract the alerts after it.
    """
    table = anchor_table(warehouse)
    trades = trade_table(warehouse)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        replay_starts_df = materialize(
            batch_df.groupBy("market_id").agg(F.min("tick_ts").alias("since"))
        )
        start_date = replay_starts_df.agg(to_date(F.min("since"))).first()[0]
        if start_date is None:
            return
        recent_df = skew_join(
            trades.read_days_from(start_date), replay_starts_df, "market_id"
        )
        replay_df = materialize(
            recent_df.filter("tick_ts >= since").select("market_id", *TRADE_COLUMNS)
        )
        stored_df = table.read().join(replay_starts_df, "market_id", "left")
        anchors_df = extend_anchors(
            stored_df.filter("tick_ts < since"), replay_df, rule
        )
        updated_df = anchors_df.withColumn("tick_date", to_date("tick_ts"))
        table.revise(
            stored_df.filter("since IS NULL"),
            stored_df.dropna(subset="since"),
            updated_df,
            load_id,
        )

    run_available_now(
        warehouse,
        "price_alerts",
        trades.stream().select("market_id", "tick_ts"),
        process_batch,
    )
