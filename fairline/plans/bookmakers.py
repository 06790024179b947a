"""Queries on bookmaker margins, lines and accuracy."""

from pyspark.sql import DataFrame, SparkSession

from fairline.analytics import lines, margins, scoring, value
from fairline.models import matches, odds
from fairline.sources.tables import read_odds, read_odds_repartitioned, read_table


def remove_vig(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's fair probability by removing the margin proportionally."""
    return odds.remove_vig(read_odds(spark, data_dir))


def remove_vig_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each quote's fair probability by removing the margin with the power method."""
    return odds.remove_vig_power(read_odds_repartitioned(spark, data_dir))


def bookmaker_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the margin per day, sport, bookmaker and market type."""
    return margins.bookmaker_margins(read_odds(spark, data_dir))


def margin_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate margin quantiles per bookmaker over the full history."""
    return margins.margin_quantiles(read_odds(spark, data_dir))


def back_lay_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spread between back and lay prices on exchanges."""
    return margins.back_lay_spread(read_odds(spark, data_dir))


def line_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price movement across snapshots per bookmaker and outcome."""
    return lines.line_movement(read_odds(spark, data_dir))


def bookmaker_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and range of bookmakers' fair probabilities per outcome and snapshot."""
    return lines.bookmaker_consensus(read_odds(spark, data_dir))


def matchup_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match's latest snapshot with mean probabilities and the favourite."""
    return lines.matchup_cards(
        matches.match_odds(read_odds_repartitioned(spark, data_dir))
    )


def arbitrage_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best price for each match outcome and flag arbitrage opportunities."""
    return lines.arbitrage_scan(
        matches.match_odds(read_odds_repartitioned(spark, data_dir))
    )


def closing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bookmaker's last fair probabilities before each match started."""
    return matches.closing_lines(
        matches.match_odds(read_odds_repartitioned(spark, data_dir))
    )


def bookmaker_brier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Brier scores for closing lines per bookmaker and sport."""
    results = read_table(spark, data_dir, "match_results")
    return scoring.bookmaker_brier_scores(closing_lines(spark, data_dir), results)


def value_bets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pre-match prices that beat the bookmaker consensus, with their edge and stake."""
    return value.value_bets(
        matches.match_odds(read_odds_repartitioned(spark, data_dir))
    )


def value_bet_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expected and realized returns of backing every value bet, per bookmaker."""
    results = read_table(spark, data_dir, "match_results")
    return value.value_bet_returns(value_bets(spark, data_dir), results)
