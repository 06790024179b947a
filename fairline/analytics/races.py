"""Title race standings and lead changes, derived from prediction market prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, unix_date

from fairline.functions.numbers import round_probability
from fairline.models.competitions import CONTENDER_KEYS, daily_title_prices
from fairline.models.markets import filter_valid_markets
from fairline.operators.ranking import with_rank
from fairline.operators.timeline import with_previous
from fairline.session import materialize


def race_deltas(markets: DataFrame) -> DataFrame:
    """Return each race's daily standings by mean price, with 1-day and 7-day price changes.

    A change is null if the team had no price exactly that many calendar days earlier.
    """
    return compute_standings(materialize(daily_title_prices(markets)))


def compute_standings(prices: DataFrame) -> DataFrame:
    """Compute ``race_deltas`` from materialized ``daily_title_prices``, which are read twice."""
    daily_prices = prices.withColumn("market_prob", round_probability("market_prob"))
    daily_window = Window.partitionBy(*CONTENDER_KEYS).orderBy(
        unix_date("snapshot_date")
    )

    def price_change(days: int) -> Column:
        previous_prob = F.max("market_prob").over(
            daily_window.rangeBetween(-days, -days)
        )
        return col("market_prob") - previous_prob

    return (
        with_rank(daily_prices, ["snapshot_date", "competition"], "market_prob")
        .withColumns({"day_change": price_change(1), "week_change": price_change(7)})
        .select(
            "snapshot_date",
            *CONTENDER_KEYS,
            "market_prob",
            "standing",
            round_probability("day_change").alias("day_change"),
            round_probability("week_change").alias("week_change"),
        )
    )


def lead_changes(markets: DataFrame) -> DataFrame:
    """Return the snapshots at which an event's highest-priced market first appeared or changed."""
    leaders = (
        filter_valid_markets(markets.filter("event_slug IS NOT NULL"))
        .groupBy("event_slug", "snapshot_ts")
        .agg(
            expr("min_by(market_id, struct(-yes_price, market_id)) AS market_id"),
            F.max("yes_price").alias("yes_price"),
        )
    )
    leaders_with_previous = with_previous(
        leaders, ["event_slug"], "snapshot_ts", "market_id"
    )
    return leaders_with_previous.filter("market_id IS DISTINCT FROM previous_market_id")
