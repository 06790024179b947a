"""House edge metrics: bookmaker margins, exchange spreads and prediction-market overround."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, percentile_approx, substring_index

from fairline.functions.times import snapshot_date
from fairline.models.markets import filter_valid_markets
from fairline.models.odds import (
    market_overrounds,
    explode_outcomes,
    explode_markets,
    filter_valid_odds,
)
from fairline.session import materialize

# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def complete_books(events: DataFrame) -> DataFrame:
    """Return the books with a non-null bookmaker and market type and at least two valid quotes."""
    return market_overrounds(events).filter(
        "bookmaker IS NOT NULL AND market_type IS NOT NULL AND quotes >= 2"
    )


def bookmaker_margins(events: DataFrame) -> DataFrame:
    """Aggregate overround by day, sport, bookmaker and market type; 1.05 is a five-point margin."""
    return (
        complete_books(events)
        .groupBy(snapshot_date(), "sport_key", "bookmaker", "market_type")
        .agg(
            count("*").alias("books"),
            avg("overround").alias("avg_overround"),
            F.min("overround").alias("min_overround"),
            F.max("overround").alias("max_overround"),
        )
    )


def margin_quantiles(events: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Estimate p05, p50 and p95 overround per bookmaker and market type with mergeable sketches."""
    quantiles = percentile_approx("overround", [0.05, 0.5, 0.95], accuracy)
    return (
        complete_books(events)
        .groupBy("bookmaker", "market_type")
        .agg(count("*").alias("books"), quantiles.alias("q"))
        .selectExpr("* EXCEPT (q)", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95")
    )


def back_lay_spread(events: DataFrame) -> DataFrame:
    """Compute the spread between an exchange's best back and lay odds for each outcome.

    Most bookmakers offer no lay odds, so their quotes are filtered out before the shuffle.
    """
    books = (
        explode_markets(events)
        .filter("market_type IN ('h2h', 'h2h_lay', 'outrights', 'outrights_lay')")
        .withColumn("lay", expr("endswith(market_type, '_lay')"))
        .withColumn("market_type", substring_index("market_type", "_", 1))
    )
    exchanges = materialize(books.filter("lay").select("bookmaker").distinct())
    exchange_quotes = explode_outcomes(books.join(exchanges, "bookmaker", "left_semi"))
    valid_quotes = filter_valid_odds(exchange_quotes).filter("outcome_name IS NOT NULL")
    return (
        valid_quotes.groupBy(
            "event_id", "snapshot_ts", "bookmaker", "market_type", "outcome_name"
        )
        .agg(
            expr("max(decimal_odds) FILTER (WHERE NOT lay) AS back_odds"),
            expr("min(decimal_odds) FILTER (WHERE lay) AS lay_odds"),
        )
        .filter("back_odds IS NOT NULL AND lay_odds IS NOT NULL")
        .selectExpr(
            "*",
            "lay_odds - back_odds AS odds_spread",
            "1 / back_odds - 1 / lay_odds AS probability_spread",
        )
    )


def event_price_totals(markets: DataFrame) -> DataFrame:
    """Compute the daily mean and range of the sum of Yes prices across each event's markets.

    For mutually exclusive markets, as in a title race, the excess over 1 is the margin. A market
    that is duplicated within a snapshot is counted once, at its mean price.
    """
    event_day_keys = ["snapshot_date", "event_slug"]
    prices = (
        filter_valid_markets(markets.filter("event_slug IS NOT NULL"))
        .groupBy(snapshot_date(), "event_slug", "snapshot_ts", "market_id")
        .agg(avg("yes_price").alias("price"))
    )
    # Grouping sets give one row per snapshot and one per market, so one pass can count both.
    subtotals = prices.groupingSets(
        [[*event_day_keys, "snapshot_ts"], [*event_day_keys, "market_id"]],
        *event_day_keys,
        "snapshot_ts",
        "market_id",
    ).agg(F.sum("price").alias("total"))
    return subtotals.groupBy(*event_day_keys).agg(
        count("snapshot_ts").alias("snapshots"),
        count("market_id").alias("markets"),
        expr("avg(total) FILTER (WHERE snapshot_ts IS NOT NULL) AS avg_total"),
        expr("min(total) FILTER (WHERE snapshot_ts IS NOT NULL) AS min_total"),
        expr("max(total) FILTER (WHERE snapshot_ts IS NOT NULL) AS max_total"),
    )
