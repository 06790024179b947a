"""Bookmaker versus prediction market divergence across all competitions and bookmakers.

Unlike the mart, these models merge a team's spellings under its team key before averaging.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    btrim,
    coalesce,
    col,
    count,
    expr,
    lit,
    regexp_extract,
)

from fairline.functions.names import TRIM_CHARS, team_key
from fairline.functions.times import DAY, snapshot_date
from fairline.models.markets import TITLE_QUESTION, title_markets
from fairline.models.mart import WORLD_CUP, aggregate_price_sums
from fairline.models.odds import remove_vig
from fairline.operators.timeline import asof_join
from fairline.session import materialize_all

CONTENDER_KEYS = ("competition", "team_key")


def title_quotes(
    events: DataFrame, bookmaker: str | None = None, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return vig-free outright quotes with a ``team_key``, optionally for a single bookmaker."""
    quotes = (
        remove_vig(events, extra_columns)
        .filter("market_type = 'outrights' AND competition IS NOT NULL")
        .filter("bookmaker IS NOT NULL AND outcome_name IS NOT NULL")
        .withColumn("team_key", team_key("outcome_name"))
    )
    return quotes if bookmaker is None else quotes.filter(col("bookmaker") == bookmaker)


def title_lookup(markets: DataFrame) -> DataFrame:
    """Map each title market to its competition and team key, across the whole bronze table."""
    return title_markets(markets).select("market_id", *CONTENDER_KEYS).distinct()


def competition_divergence(
    events: DataFrame, markets: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Compare mean fair probability with mean Yes price per day, competition, bookmaker and team.

    ``aliases`` optionally maps contenders to a ``canonical_name`` used to merge their spellings.
    """
    return divergence_from_market_prices(
        events, daily_title_prices(markets, aliases), aliases
    )


def divergence_from_market_prices(
    events: DataFrame, market_prices: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Compute ``competition_divergence`` from bronze odds and existing ``daily_title_prices``."""
    bookmaker_daily = _daily_mean(
        title_quotes(events), "fair_probability", aliases, "bookmaker"
    )
    bookmaker_daily = bookmaker_daily.withColumnRenamed("mean", "bookmaker_prob")
    return bookmaker_daily.join(
        market_prices, ["snapshot_date", *CONTENDER_KEYS]
    ).selectExpr(
        "snapshot_date",
        "competition",
        "bookmaker",
        "team_key",
        "bookmaker_prob",
        "market_prob",
        "bookmaker_prob - market_prob AS divergence",
    )


def daily_title_prices(
    markets: DataFrame, aliases: DataFrame | None = None
) -> DataFrame:
    """Return the mean Yes price as ``market_prob`` per day, competition and team."""
    daily_means = _daily_mean(title_markets(markets), "yes_price", aliases)
    return daily_means.withColumnRenamed("mean", "market_prob")


def title_price_sums(markets: DataFrame) -> DataFrame:
    """Sum and count Yes prices per day, contender and ``team`` spelling."""
    team = btrim(regexp_extract("question", TITLE_QUESTION, 1), lit(TRIM_CHARS))
    titles = title_markets(markets).withColumn("team", team)
    return aggregate_price_sums(titles, "yes_price", *CONTENDER_KEYS, "team")


def daily_prices_from_sums(sums: DataFrame) -> DataFrame:
    """Compute ``daily_title_prices`` from the output of ``title_price_sums``."""
    mean = expr("sum(total) / sum(observations) AS market_prob")
    return sums.groupBy("snapshot_date", *CONTENDER_KEYS).agg(mean)


def most_common_spellings(sums: DataFrame) -> DataFrame:
    """Return each contender's most frequent spelling in ``title_price_sums``.

    Ties go to the spelling that sorts first.
    """
    spelling_counts = sums.groupBy(*CONTENDER_KEYS, "team").agg(
        F.sum("observations").alias("uses")
    )
    return spelling_counts.groupBy(*CONTENDER_KEYS).agg(
        expr("min_by(team, struct(-uses, team)) AS team")
    )


def _daily_mean(
    df: DataFrame, value_col: str, aliases: DataFrame | None, *group_cols: str
) -> DataFrame:
    grouped = df.groupBy(snapshot_date(), *CONTENDER_KEYS, *group_cols)
    if aliases is None:
        return grouped.agg(avg(value_col).alias("mean"))
    # Pre-aggregate each spelling so that only the sums have to be joined with the aliases.
    return (
        grouped.agg(F.sum(value_col).alias("total"), count("*").alias("observations"))
        .join(aliases, list(CONTENDER_KEYS), "left")
        .withColumn("team_key", coalesce("canonical_name", "team_key"))
        .groupBy("snapshot_date", *CONTENDER_KEYS, *group_cols)
        .agg(expr("sum(total) / sum(observations) AS mean"))
    )


def bookmaker_points(
    events: DataFrame, bookmaker: str = WORLD_CUP.bookmaker
) -> DataFrame:
    """Average a bookmaker's fair probability as ``bookmaker_prob`` per snapshot and contender."""
    mean = avg("fair_probability").alias("bookmaker_prob")
    return (
        title_quotes(events, bookmaker)
        .groupBy("snapshot_ts", *CONTENDER_KEYS)
        .agg(mean)
    )


def market_points(markets: DataFrame) -> DataFrame:
    """Average the Yes price as ``market_prob`` per snapshot and contender."""
    mean = avg("yes_price").alias("market_prob")
    return title_markets(markets).groupBy("snapshot_ts", *CONTENDER_KEYS).agg(mean)


def divergence_asof(
    bookmaker_df: DataFrame, market_df: DataFrame, tolerance: timedelta = DAY
) -> DataFrame:
    """As-of join each bookmaker snapshot to the latest market price and compute the divergence.

    The feeds are polled at different times, which daily means hide. Later prices are never used;
    if there is no price within ``tolerance``, the market columns are null.
    """
    bookmaker_df, market_df = materialize_all(
        bookmaker_df, market_df.withColumnRenamed("snapshot_ts", "market_ts")
    )
    joined_df = asof_join(
        bookmaker_df, market_df, CONTENDER_KEYS, "snapshot_ts", "market_ts", tolerance
    )
    return joined_df.selectExpr("*", "bookmaker_prob - market_prob AS divergence")
