"""The divergence mart, which compares one bookmaker with the prediction market per team and day.

Both sources are pre-aggregated to sums and counts. These are additive at any grain, which avoids
skew from a hot snapshot or team and lets a streaming job maintain the same mart incrementally.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from fairline.functions.names import WORLD_CUP_PATTERN, team_key
from fairline.functions.numbers import round_probability
from fairline.functions.times import snapshot_date
from fairline.models.markets import silver_markets
from fairline.models.odds import silver_odds

MART_METRICS = (
    "draftkings_prob",
    "polymarket_prob",
    "divergence",
    "abs_divergence",
    "vig_share",
)


@dataclass(frozen=True)
class MartConfig:
    """The mart's bookmaker odds filter and market question regex (group 1 is the team)."""

    sport: str = "soccer_fifa_world_cup_winner"
    bookmaker: str = "draftkings"
    market_type: str = "outrights"
    pattern: str = WORLD_CUP_PATTERN


WORLD_CUP = MartConfig()


def select_bookmaker_odds(
    odds: DataFrame, race: MartConfig = WORLD_CUP, carry: Sequence[str] = ()
) -> DataFrame:
    """Select ``team`` and ``raw_prob`` from silver odds of one sport, bookmaker and market type."""
    return odds.filter(
        (col("sport_key") == race.sport)
        & (col("bookmaker") == race.bookmaker)
        & (col("market_type") == race.market_type)
    ).selectExpr(
        "snapshot_ts", "outcome_name AS team", "implied_probability AS raw_prob", *carry
    )


def select_team_markets(markets: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select ``snapshot_ts``, ``team`` and ``yes_price`` from silver markets that name a team."""
    team_markets = markets.filter("world_cup_team IS NOT NULL")
    return team_markets.selectExpr(
        "snapshot_ts", "world_cup_team AS team", "yes_price", *carry
    )


def aggregate_price_sums(df: DataFrame, price_col: str, *keys: str) -> DataFrame:
    """Aggregate ``price_col`` into a ``total`` and ``observations`` count per day and ``keys``."""
    total = F.sum(price_col).alias("total")
    observations = count("*").alias("observations")
    return df.groupBy(snapshot_date(), *keys).agg(total, observations)


def aggregate_bookmaker_sums(bookmaker_odds: DataFrame) -> DataFrame:
    """Sum and count the output of ``select_bookmaker_odds`` per snapshot and team spelling."""
    return aggregate_price_sums(bookmaker_odds, "raw_prob", "snapshot_ts", "team")


def aggregate_market_sums(prices: DataFrame) -> DataFrame:
    """Sum and count the output of ``select_team_markets`` per day and team spelling."""
    return aggregate_price_sums(prices, "yes_price", "team")


def bookmaker_daily_means(sums: DataFrame) -> DataFrame:
    """Compute the daily mean fair and raw probability per team spelling.

    ``sums`` comes from ``aggregate_bookmaker_sums``. The vig is removed per snapshot, before
    averaging. The denominator includes outcomes that have no name or that the market does not list.
    """
    return (
        sums.selectExpr(
            "*", "total / sum(total) OVER (PARTITION BY snapshot_ts) AS fair_total"
        )
        .groupBy("snapshot_date", "team")
        .agg(
            expr("sum(fair_total) / sum(observations) AS draftkings_prob"),
            expr("sum(total) / sum(observations) AS raw_prob"),
        )
    )


def market_daily_means(sums: DataFrame) -> DataFrame:
    """Compute the daily mean Yes price per team spelling from ``aggregate_market_sums``.

    Prices are not normalized.
    """
    mean = expr("sum(total) / sum(observations) AS polymarket_prob")
    return sums.groupBy("snapshot_date", "team").agg(mean)


def join_daily_sources(
    bookmaker_daily: DataFrame, market_daily: DataFrame
) -> DataFrame:
    """Inner join the daily means on date and team key, keeping the bookmaker's spelling.

    Two spellings of a team produce two rows; a team listed by only one source is dropped.
    """
    bookmaker_df = bookmaker_daily.withColumn("team_key", team_key("team"))
    market_df = market_daily.withColumn("team_key", team_key("team")).drop("team")
    return bookmaker_df.join(market_df, ["snapshot_date", "team_key"]).drop("team_key")


def with_divergence(joined_df: DataFrame) -> DataFrame:
    """Add ``divergence`` (bookmaker minus market probability) and its absolute value."""
    divergence = expr("draftkings_prob - polymarket_prob")
    return joined_df.withColumns(
        {"divergence": divergence, "abs_divergence": F.abs(divergence)}
    )


def with_vig_share(joined_df: DataFrame) -> DataFrame:
    """Add ``vig_share``, the team's raw probability minus its fair probability."""
    return joined_df.selectExpr("*", "raw_prob - draftkings_prob AS vig_share")


def build_mart_from_sums(
    bookmaker_sums: DataFrame, market_sums: DataFrame
) -> DataFrame:
    """Build the mart from bookmaker and market sums. Differences are computed before rounding."""
    joined_df = join_daily_sources(
        bookmaker_daily_means(bookmaker_sums), market_daily_means(market_sums)
    )
    metrics = (round_probability(name).alias(name) for name in MART_METRICS)
    return with_vig_share(with_divergence(joined_df)).select(
        "snapshot_date", "team", *metrics
    )


def divergence_mart(
    odds: DataFrame, markets: DataFrame, race: MartConfig = WORLD_CUP
) -> DataFrame:
    """Build the mart from the silver odds and market models."""
    return build_mart_from_sums(
        aggregate_bookmaker_sums(select_bookmaker_odds(odds, race)),
        aggregate_market_sums(select_team_markets(markets)),
    )


def mart_from_bronze(
    events: DataFrame, markets: DataFrame, race: MartConfig = WORLD_CUP
) -> DataFrame:
    """Build the mart from the bronze event and market tables."""
    return divergence_mart(
        silver_odds(events), silver_markets(markets, race.pattern), race
    )
