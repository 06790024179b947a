"""Queries on prediction market prices, activity and accuracy."""

from pyspark.sql import DataFrame, SparkSession

from fairline.analytics import activity, margins, races, reconciliation, scoring
from fairline.sources.tables import read_markets, read_table


def _build_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    resolutions = read_table(spark, data_dir, "market_resolutions")
    return scoring.market_forecasts(read_markets(spark, data_dir), resolutions)


def top_markets_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 300 open markets by volume in each snapshot."""
    return activity.top_markets(read_markets(spark, data_dir))


def market_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest one-day and one-week price changes for each day."""
    return activity.market_movers(read_markets(spark, data_dir))


def market_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily OHLC bars per market, with mean price and volume."""
    return activity.daily_bars(read_markets(spark, data_dir))


def active_markets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily, trailing-week and cumulative distinct counts of open markets."""
    return activity.active_markets(read_markets(spark, data_dir))


def busiest_markets_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: markets that account for more than 0.5% of all trades."""
    return activity.heavy_hitter_markets(read_table(spark, data_dir, "market_ticks"))


def trade_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile snapshots with trades by day, reporting unmatched markets and price differences."""
    ticks = read_table(spark, data_dir, "market_ticks")
    return reconciliation.reconcile_trades(read_markets(spark, data_dir), ticks)


def event_price_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the Yes prices of each event's markets to measure the prediction market's margin."""
    return margins.event_price_totals(read_markets(spark, data_dir))


def race_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily standings per title race, with day-over-day and week-over-week changes."""
    return races.race_deltas(read_markets(spark, data_dir))


def race_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the leading market in each event and when the leader changed."""
    return races.lead_changes(read_markets(spark, data_dir))


def market_brier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Brier scores for each resolved market's prices."""
    return scoring.market_brier_scores(_build_forecasts(spark, data_dir))


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the observed Yes rate by price bucket and forecast horizon."""
    return scoring.calibration_curve(_build_forecasts(spark, data_dir))
