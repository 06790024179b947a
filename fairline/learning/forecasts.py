"""Models that calibrate prices into probabilities using settled outcomes.

Both models train only on outcomes settled before a cutoff, so later ones form a holdout test set.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, isnull, median, when

from fairline.analytics.scoring import match_winners
from fairline.functions.times import utc_literal
from fairline.learning.choice import Feature, fit_choice_model
from fairline.models.matches import SIDE_PROBABILITY_COLUMNS, SIDES
from fairline.session import materialize

# Probabilities are clipped to this minimum so that one upset cannot outweigh all other examples.
MIN_PROBABILITY = 1e-4

# Standard deviation of the prior on price weights, which is centered on using prices unchanged.
PRICE_PRIOR_STDDEV = 0.2


def fold(time_col: str, cutoff: datetime) -> Column:
    """Return ``train`` for times before the cutoff, and ``test`` otherwise, including for nulls."""
    return when(col(time_col) < utc_literal(cutoff), "train").otherwise("test")


def _clipped_log_sql(prob_sql: str) -> str:
    return f"ln(greatest({prob_sql}, {MIN_PROBABILITY}))"


def _has_multiple_classes(df: DataFrame, label_col: str) -> bool:
    return bool(df.agg(F.min(label_col) != F.max(label_col)).first()[0])


def calibrate_prices(forecasts: DataFrame, cutoff: datetime) -> DataFrame:
    """Map each resolved market's last price to a ``calibrated_prob`` of Yes, using Platt scaling.

    The mapping is non-decreasing: if the fitted slope is negative, an intercept-only model is used.
    If the training set has fewer than two distinct results, prices are returned unchanged.
    """
    markets = materialize(
        forecasts.groupBy("market_id", "resolved_at", "result")
        .agg(expr("max_by(yes_price, struct(snapshot_ts, yes_price)) AS last_price"))
        .select(
            "market_id",
            fold("resolved_at", cutoff).alias("fold"),
            "last_price",
            "result",
        )
    )
    train = markets.filter("fold = 'train'").selectExpr(
        "*", "IF(result = 1, 'yes', 'no') AS ruling"
    )
    if not _has_multiple_classes(train, "result"):
        return markets.withColumn("calibrated_prob", col("last_price"))

    bias = Feature({"yes": "1"})
    log_price = Feature(
        {
            "yes": _clipped_log_sql("last_price"),
            "no": _clipped_log_sql("1 - last_price"),
        },
        1.0,
        PRICE_PRIOR_STDDEV,
    )
    model = fit_choice_model(train, "ruling", ["yes", "no"], [log_price, bias])
    if model.weights[0] < 0:
        model = fit_choice_model(train, "ruling", ["yes", "no"], [bias])
    return model.transform(markets).selectExpr(
        *markets.columns, "yes_chance AS calibrated_prob"
    )


def forecast_matches(
    closing_lines: DataFrame, results: DataFrame, cutoff: datetime
) -> DataFrame:
    """Combine the bookmakers' closing lines into one forecast per match, settled or still open.

    The model learns how much to sharpen the bookmakers' mean, how far to shift towards their median
    (which is robust to a stale line), and any bias towards home wins or draws. If the training set
    has fewer than two distinct ``winner`` values, the forecast is the unadjusted mean.
    """
    consensus = closing_lines.groupBy("event_id").agg(
        count("*").alias("bookmakers"),
        *(avg(col_name).alias(col_name) for col_name in SIDE_PROBABILITY_COLUMNS),
        *(median(f"{side}_prob").alias(f"{side}_median") for side in SIDES),
    )
    fold_label = when(isnull("winner"), "open").otherwise(fold("settled_at", cutoff))
    with_winners = consensus.join(match_winners(results), "event_id", "left")
    matches = materialize(with_winners.withColumn("fold", fold_label))
    metadata_cols = ("event_id", "fold", "bookmakers", "winner")
    train = matches.filter("fold = 'train'")
    if not _has_multiple_classes(train, "winner"):
        return matches.select(*metadata_cols, *SIDE_PROBABILITY_COLUMNS)

    log_mean = {side: _clipped_log_sql(f"{side}_prob") for side in SIDES}
    median_offset = {
        side: f"{_clipped_log_sql(f'{side}_median')} - {log_mean[side]}"
        for side in SIDES
    }
    features = [
        Feature(log_mean, 1.0, PRICE_PRIOR_STDDEV),
        Feature(median_offset, 0.0, PRICE_PRIOR_STDDEV),
        Feature({"home": "1"}),
        Feature({"draw": "1"}),
    ]
    scored = fit_choice_model(train, "winner", SIDES, features).transform(matches)
    return scored.selectExpr(
        *metadata_cols, *(f"{side}_chance AS {side}_prob" for side in SIDES)
    )
