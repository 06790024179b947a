"""Intermediate steps from bronze to the mart, for debugging a value or a missing row."""

from pyspark.sql import DataFrame, SparkSession

from fairline.analytics import dashboard
from fairline.models import markets, mart, odds
from fairline.operators.days import apply_to_latest_days
from fairline.sources.tables import read_feeds, read_markets, read_odds


def flatten_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten bronze odds to one row per quote, including invalid quotes."""
    return odds.flatten_odds(read_odds(spark, data_dir)).select(
        "event_id",
        "snapshot_ts",
        "sport_key",
        "bookmaker",
        "market_type",
        "outcome_name",
        "decimal_odds",
    )


def valid_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes with decimal odds above 1, with their event IDs and implied probabilities."""
    return odds.with_implied_probability(
        odds.filter_valid_odds(flatten_odds(spark, data_dir))
    )


def open_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bronze markets that are active and not closed."""
    open_df = markets.filter_open_markets(read_markets(spark, data_dir))
    return open_df.select(
        "market_id", "snapshot_ts", "question", "outcomes", "outcome_prices"
    )


def binary_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open markets whose outcomes are Yes and No."""
    return markets.filter_binary_markets(open_markets(spark, data_dir))


def priced_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open Yes/No markets with parsed prices alongside the raw price strings."""
    return markets.priced_markets(binary_markets(spark, data_dir))


def book_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reference bookmaker's raw World Cup winner probabilities at every snapshot."""
    return mart.select_bookmaker_odds(odds.silver_odds(read_odds(spark, data_dir)))


def team_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Yes price of every World Cup team market."""
    return mart.select_team_markets(
        markets.silver_markets(read_markets(spark, data_dir))
    )


def bookmaker_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookmaker's daily mean fair and raw probability per team name, matched or not."""
    return mart.bookmaker_daily_means(
        mart.aggregate_bookmaker_sums(book_slice(spark, data_dir))
    )


def market_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prediction market's daily mean price per team name, matched or not."""
    return mart.market_daily_means(
        mart.aggregate_market_sums(team_markets(spark, data_dir))
    )


def cross_source_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the daily means of both sources, before divergence is computed or rounded."""
    return mart.join_daily_sources(
        bookmaker_daily(spark, data_dir), market_daily(spark, data_dir)
    )


def latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows for the latest day, which feed the dashboard panels."""
    recent_mart = apply_to_latest_days(
        mart.mart_from_bronze, *read_feeds(spark, data_dir)
    )
    return dashboard.filter_latest_day(recent_mart)
