"""Signals from ``competition_divergence``: top divergences, alerts, outliers and lead-lag.

A series has at most one row per day, so a window partition is bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    covar_samp,
    element_at,
    expr,
    least,
    posexplode,
    sort_array,
    stddev_samp,
    struct,
    unix_date,
    when,
)

from fairline.functions.numbers import TOLERANCE, round_probability
from fairline.models.mart import WORLD_CUP
from fairline.operators.ranking import top_k_per_group

SERIES_KEYS = ("competition", "bookmaker", "team_key")

# Below this standard deviation a baseline is effectively constant, so a z-score is meaningless.
MIN_BASELINE_STDDEV = 1e-6


def _daily_series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS).orderBy("day")


def _with_day_number(divergence: DataFrame) -> DataFrame:
    return divergence.withColumn("day", unix_date("snapshot_date"))


def relative_divergence(
    divergence: DataFrame, bookmaker: str = WORLD_CUP.bookmaker, k: int = 3
) -> DataFrame:
    """Return the top ``k`` teams per competition and day by divergence relative to market price."""
    relative_df = (
        divergence.filter(col("bookmaker") == bookmaker)
        .filter(col("market_prob") > TOLERANCE)
        .withColumn(
            "relative_divergence", round_probability(expr("divergence / market_prob"))
        )
    )
    group_keys = ["snapshot_date", "competition"]
    top_teams = top_k_per_group(
        relative_df, group_keys, [F.abs("relative_divergence").desc(), "team_key"], k
    )
    return top_teams.select(
        *group_keys,
        "position",
        "team_key",
        "bookmaker_prob",
        "market_prob",
        "relative_divergence",
    )


def divergence_alerts(
    divergence: DataFrame, threshold: float = 0.2, cooldown_days: int = 3
) -> DataFrame:
    """Alert when a series' divergence rises above ``threshold`` times the market price.

    Alerts are edge-triggered: staying above the threshold does not alert again. A crossing fewer
    than ``cooldown_days`` after the last alert is dropped rather than deferred, and does not
    restart the cooldown.
    """
    above_threshold = F.abs("divergence") - col("market_prob") * threshold > TOLERANCE
    crossings = (
        _with_day_number(divergence)
        .withColumn(
            "crosses",
            above_threshold
            & ~F.lag(above_threshold, 1, False).over(_daily_series_window()),
        )
        .filter("crosses")
        .groupBy(*SERIES_KEYS)
        .agg(
            collect_list(struct("day", "market_prob", "divergence")).alias("crossings")
        )
    )

    def apply_cooldown(acc: Column, crossing: Column) -> Column:
        cooldown_elapsed = crossing["day"] - element_at(acc, -1)["day"] >= max(
            cooldown_days, 1
        )
        return when(cooldown_elapsed, concat(acc, array(crossing))).otherwise(acc)

    sorted_crossings = sort_array("crossings")
    alerts = aggregate(
        sorted_crossings, F.slice(sorted_crossings, 1, 1), apply_cooldown
    )
    return crossings.select(
        *SERIES_KEYS, posexplode(alerts).alias("index", "alert")
    ).selectExpr(
        *SERIES_KEYS,
        "date_from_unix_date(alert.day) AS snapshot_date",
        "index + 1L AS alert_number",
        "alert.market_prob",
        "alert.divergence",
    )


def divergence_outliers(
    divergence: DataFrame, window_days: int = 7, min_days: int = 4, min_z: float = 3.0
) -> DataFrame:
    """Return divergences at least ``min_z`` standard deviations from their trailing mean."""
    baseline_window = _daily_series_window().rangeBetween(-window_days, -1)
    return (
        _with_day_number(divergence)
        .withColumns(
            {
                "baseline_days": count("*").over(baseline_window),
                "mean": avg("divergence").over(baseline_window),
                "deviation": stddev_samp("divergence").over(baseline_window),
            }
        )
        .filter(
            (col("baseline_days") >= min_days)
            & (col("deviation") > MIN_BASELINE_STDDEV)
        )
        .withColumn("z_score", expr("try_divide(divergence - mean, deviation)"))
        .filter(F.abs("z_score") >= min_z)
        .select("snapshot_date", *SERIES_KEYS, "divergence", "baseline_days", "z_score")
    )


def lead_lag_correlation(divergence: DataFrame, max_lag: int = 2) -> DataFrame:
    """Correlate the market's daily changes with each bookmaker's, ``lag_days`` later.

    A high correlation at a positive lag means that the market moved first. The correlation is null
    with fewer than three pairs, or when either side has zero variance.
    """

    def value_at_offset(offset_days: int, column: str) -> Column:
        return F.max(column).over(
            _daily_series_window().rangeBetween(offset_days, offset_days)
        )

    daily_changes = _with_day_number(divergence).withColumns(
        {
            "market": col("market_prob") - value_at_offset(-1, "market_prob"),
            "book": col("bookmaker_prob") - value_at_offset(-1, "bookmaker_prob"),
        }
    )
    lagged_changes = array(
        *(value_at_offset(lag, "book") for lag in range(-max_lag, max_lag + 1))
    )
    lag_stats = (
        daily_changes.withColumn("lagged", lagged_changes)
        .select(*SERIES_KEYS, "market", posexplode("lagged").alias("index", "book"))
        .filter("market IS NOT NULL AND book IS NOT NULL")
        .groupBy("competition", "bookmaker", (col("index") - max_lag).alias("lag_days"))
        .agg(
            count("*").alias("pairs"),
            covar_samp("market", "book").alias("covariance"),
            stddev_samp("market").alias("market_sd"),
            stddev_samp("book").alias("book_sd"),
        )
    )
    is_defined = (col("pairs") >= 3) & (least("market_sd", "book_sd") >= TOLERANCE)
    pearson = round_probability(expr("try_divide(covariance, market_sd * book_sd)"))
    correlation = when(is_defined, pearson).alias("correlation")
    return lag_stats.select(
        "competition", "bookmaker", "lag_days", "pairs", correlation
    )
