"""Alerts on large moves in a market's traded price.

Moves are measured against a market's *anchor*: initially its opening trade, then the trade that
triggered its latest alert. Anchor rows have the ``ANCHOR_COLUMNS``, where ``reference_price`` is
the previous anchor's price, or null for an opening trade.

Each alert depends on the previous one, so a market's trades cannot simply be split across tasks.
Markets within a trade count limit are folded in time order, in a single job. The few hot markets
above it are processed in consecutive time spans, each as long as the limit allows. A cooldown
period that exceeds the limit on its own can contain at most one alert per market, so a plain
aggregation is used for it instead.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    count,
    element_at,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from fairline.functions.numbers import TOLERANCE
from fairline.functions.times import time_bucket_start, time_bucket, utc_literal
from fairline.operators.ranking import union_by_name
from fairline.operators.skew import skew_join
from fairline.session import materialize

TRADE_COLUMNS = ("tick_ts", "tick_id", "price")
ANCHOR_COLUMNS = (*TRADE_COLUMNS, "reference_price")

# Maximum number of trades per market that a task collects and sorts at once.
TRADES_PER_FOLD = 250_000


@dataclass(frozen=True)
class MoveAlertRule:
    """The minimum price move that triggers an alert, and the cooldown between a market's alerts."""

    move: float = 0.05
    cooldown: timedelta = timedelta(hours=6)

    def __post_init__(self) -> None:
        if (
            self.move <= TOLERANCE
            or self.cooldown <= timedelta()
            or self.cooldown.microseconds
        ):
            raise ValueError(
                "the move must be positive, and the cooldown whole seconds above 0"
            )

    def fires(self, anchor: Column, trade: Column) -> Column:
        """Return whether a trade that follows ``anchor`` triggers an alert."""
        meets_threshold = (
            F.abs(trade["price"] - anchor["price"]) >= self.move - TOLERANCE
        )
        cooldown_elapsed = trade["tick_ts"] >= anchor["tick_ts"] + self.cooldown
        return meets_threshold & (anchor["reference_price"].isNull() | cooldown_elapsed)


DEFAULT_MOVE_RULE = MoveAlertRule()


@dataclass
class _TimeSpan:
    """A range of consecutive cooldown periods, with an upper bound on its trades per market."""

    first: int
    last: int
    trades: int


def extend_anchors(
    anchors: DataFrame,
    trades: DataFrame,
    rule: MoveAlertRule = DEFAULT_MOVE_RULE,
    trades_per_fold: int = TRADES_PER_FOLD,
) -> DataFrame:
    """Return the existing ``anchors`` plus the new anchors produced by ``trades``.

    ``trades`` must be deduplicated and come after the existing anchors. It is scanned several
    times, so it should be materialized.
    """
    anchors = anchors.select("market_id", *ANCHOR_COLUMNS)
    opening_anchor = F.min(
        struct(*TRADE_COLUMNS, lit(None).cast("double").alias("reference_price"))
    )
    initial_state = materialize(
        trades.groupBy("market_id")
        .agg(
            opening_anchor.alias("opening"),
            (count("*") > trades_per_fold).alias("is_hot"),
        )
        .join(_get_latest_anchors(anchors), "market_id", "left")
    )
    anchor_dfs = [
        anchors,
        initial_state.filter("anchor IS NULL").select("market_id", "opening.*"),
    ]
    current_anchors = initial_state.selectExpr(
        "market_id", "is_hot", "coalesce(anchor, opening) AS anchor"
    )
    cold_anchors, hot_anchors = current_anchors.filter(
        "NOT is_hot"
    ), current_anchors.filter("is_hot")
    if hot_anchors.isEmpty():
        return union_by_name(
            [*anchor_dfs, _fold_alerts(cold_anchors, _to_trade_structs(trades), rule)]
        )

    hot_anchors = materialize(hot_anchors)
    cold_trades, hot_trades = (
        trades.join(hot_anchors, "market_id", how) for how in ("left_anti", "left_semi")
    )
    anchor_dfs.append(_fold_alerts(cold_anchors, _to_trade_structs(cold_trades), rule))
    hot_trades = materialize(hot_trades.sortWithinPartitions("tick_ts"))
    for span in _split_into_spans(hot_trades, rule.cooldown, trades_per_fold):
        find_alerts = _fold_alerts if span.trades <= trades_per_fold else _first_alerts
        anchor_dfs.append(
            materialize(
                find_alerts(
                    hot_anchors,
                    _filter_trades_in_span(hot_trades, span, rule.cooldown),
                    rule,
                )
            )
        )
        hot_anchors = materialize(
            _get_latest_anchors(
                union_by_name(
                    [hot_anchors.select("market_id", "anchor.*"), anchor_dfs[-1]]
                )
            )
        )
    return union_by_name(anchor_dfs)


def _get_latest_anchors(anchors: DataFrame) -> DataFrame:
    return anchors.groupBy("market_id").agg(
        F.max(struct(*ANCHOR_COLUMNS)).alias("anchor")
    )


def _to_trade_structs(trades: DataFrame) -> DataFrame:
    return trades.select("market_id", struct(*TRADE_COLUMNS).alias("trade"))


def _split_into_spans(
    trades: DataFrame, cooldown: timedelta, limit: int
) -> list[_TimeSpan]:
    """Greedily pack cooldown periods into spans, by each period's maximum trades per market."""
    counts = trades.groupBy(
        "market_id", time_bucket("tick_ts", cooldown).alias("period")
    ).count()
    spans = []
    for period, max_count in sorted(counts.groupBy("period").max("count").collect()):
        if spans and spans[-1].trades + max_count <= limit:
            spans[-1].last = period
            spans[-1].trades += max_count
        else:
            spans.append(_TimeSpan(period, period, max_count))
    return spans


def _filter_trades_in_span(
    trades: DataFrame, span: _TimeSpan, cooldown: timedelta
) -> DataFrame:
    start = time_bucket_start(span.first, cooldown)
    end = time_bucket_start(span.last + 1, cooldown)
    tick_ts = col("tick_ts")
    return _to_trade_structs(
        trades.filter((tick_ts >= utc_literal(start)) & (tick_ts < utc_literal(end)))
    )


def _fold_alerts(
    current_anchors: DataFrame, trades: DataFrame, rule: MoveAlertRule
) -> DataFrame:
    """Find alerts by folding each market's trades in time order, starting from its current anchor."""

    def append_if_alert(acc: Column, trade: Column) -> Column:
        anchor = element_at(acc, -1)
        alert = trade.withField("reference_price", anchor["price"])
        return when(rule.fires(anchor, trade), array_append(acc, alert)).otherwise(acc)

    sorted_trades = trades.groupBy("market_id").agg(
        sort_array(collect_list("trade")).alias("all")
    )
    anchors = posexplode(aggregate("all", array("anchor"), append_if_alert)).alias(
        "index", "alert"
    )
    exploded = sorted_trades.join(current_anchors, "market_id").select(
        "market_id", anchors
    )
    return exploded.filter("index > 0").select("market_id", "alert.*")


def _first_alerts(
    current_anchors: DataFrame, trades: DataFrame, rule: MoveAlertRule
) -> DataFrame:
    """Return each market's first trade that triggers an alert against its current anchor."""
    return (
        skew_join(trades, current_anchors, "market_id")
        .filter(rule.fires(col("anchor"), col("trade")))
        .groupBy("market_id", col("anchor.price").alias("reference_price"))
        .agg(F.min("trade").alias("alert"))
        .select("market_id", "reference_price", "alert.*")
    )
