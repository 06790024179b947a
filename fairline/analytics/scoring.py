"""Scoring of prices against actual outcomes. The Brier score is a forecast's squared error."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    expr,
    to_date,
)

from fairline.models.competitions import CONTENDER_KEYS
from fairline.models.markets import filter_valid_markets
from fairline.models.matches import SIDES
from fairline.operators.ranking import top_k_per_group
from fairline.operators.skew import skew_join


def _get_latest_resolutions(
    df: DataFrame, key_col: str, time_col: str, outcome_col: str
) -> DataFrame:
    """Return the latest resolution per key. A void or null outcome still supersedes older ones."""
    return top_k_per_group(
        df, [key_col], [desc(time_col), asc_nulls_last(outcome_col)], 1
    )


def market_results(resolutions: DataFrame) -> DataFrame:
    """Return markets last resolved as Yes (``result`` 1) or No (0), with ``resolved_at``."""
    return (
        _get_latest_resolutions(resolutions, "market_id", "resolved_at", "outcome")
        .filter("outcome IN ('Yes', 'No')")
        .selectExpr("market_id", "resolved_at", "IF(outcome = 'Yes', 1, 0) AS result")
    )


def match_winners(results: DataFrame) -> DataFrame:
    """Return matches last settled as home, draw or away, with ``settled_at`` and ``winner``."""
    latest = _get_latest_resolutions(results, "event_id", "settled_at", "winner")
    return latest.filter(col("winner").isin(*SIDES)).select(
        "event_id", "settled_at", "winner"
    )


def market_forecasts(markets: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Return each price in [0, 1] quoted before its market resolved, joined to the result."""
    prices = filter_valid_markets(markets).filter("yes_price BETWEEN 0 AND 1")
    quotes = prices.select("market_id", "snapshot_ts", "yes_price")
    resolved_quotes = skew_join(quotes, market_results(resolutions), "market_id")
    return resolved_quotes.filter("snapshot_ts < resolved_at")


def market_brier_scores(forecasts: DataFrame) -> DataFrame:
    """Compute the mean price and Brier score of each resolved market."""
    return forecasts.groupBy("market_id", "resolved_at", "result").agg(
        count("*").alias("forecasts"),
        avg("yes_price").alias("mean_price"),
        expr("avg(pow(yes_price - result, 2)) AS brier"),
    )


def calibration_curve(forecasts: DataFrame) -> DataFrame:
    """Compute the observed Yes rate by price bin (of width 0.1) and time to resolution."""
    horizon = expr("""
        CASE
            WHEN resolved_at - snapshot_ts <= INTERVAL 24 HOURS THEN 'day'
            WHEN resolved_at - snapshot_ts <= INTERVAL 168 HOURS THEN 'week'
            ELSE 'longer'
        END AS horizon
    """)
    price_bin = expr("least(int(floor(yes_price * 10)), 9) AS price_bin")
    return forecasts.groupBy(horizon, price_bin).agg(
        count("*").alias("forecasts"),
        count_distinct("market_id").alias("markets"),
        avg("yes_price").alias("mean_price"),
        avg("result").alias("yes_rate"),
        expr("avg(pow(yes_price - result, 2)) AS brier"),
    )


def bookmaker_brier_scores(closing_odds: DataFrame, results: DataFrame) -> DataFrame:
    """Compute the mean three-way Brier score (0 to 2) of closing lines per sport and bookmaker."""
    brier_sql = " + ".join(
        f"pow({side}_prob - IF(winner = '{side}', 1, 0), 2)" for side in SIDES
    )
    winner_prob_sql = " + ".join(
        f"IF(winner = '{side}', {side}_prob, 0)" for side in SIDES
    )
    return (
        closing_odds.join(match_winners(results), "event_id")
        .groupBy("sport_key", "bookmaker")
        .agg(
            count("*").alias("matches"),
            avg(expr(brier_sql)).alias("brier"),
            avg(expr(winner_prob_sql)).alias("mean_winner_prob"),
        )
    )


def source_accuracy(
    divergence: DataFrame, lookup: DataFrame, resolutions: DataFrame
) -> DataFrame:
    """Compare each bookmaker's Brier score with the market's, per competition.

    Both are scored on the same rows of ``competition_divergence``: the days before a contender's
    market resolved. ``lookup``, from ``title_lookup``, maps markets to contenders. Contenders
    whose markets have conflicting results are excluded.
    """
    outcomes = (
        lookup.join(market_results(resolutions), "market_id")
        .groupBy(*CONTENDER_KEYS)
        .agg(
            avg("result").alias("result"),
            to_date(F.min("resolved_at")).alias("ruled_on"),
        )
        .filter("result IN (0, 1)")
    )
    return (
        divergence.join(outcomes, list(CONTENDER_KEYS))
        .filter("snapshot_date < ruled_on")
        .groupBy("competition", "bookmaker")
        .agg(
            count("*").alias("forecasts"),
            expr("avg(pow(bookmaker_prob - result, 2)) AS bookmaker_brier"),
            expr("avg(pow(market_prob - result, 2)) AS market_brier"),
        )
    )
