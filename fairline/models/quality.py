"""Data quality checks. Each check is a predicate for invalid rows and passes if no rows match."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from fairline.operators.ranking import union_by_name

# Non-nullable columns of each model.
REQUIRED_COLUMNS = {
    "silver_odds": ("snapshot_ts", "bookmaker", "decimal_odds", "implied_probability"),
    "silver_markets": ("snapshot_ts", "question", "yes_price"),
    "divergence_mart": ("team", "draftkings_prob", "polymarket_prob", "divergence"),
}

# Time and label columns that identify each model's failing rows in reports.
ROW_IDENTIFIER_COLUMNS = {
    "silver_odds": ("snapshot_ts", "outcome_name"),
    "silver_markets": ("snapshot_ts", "slug"),
    "divergence_mart": ("snapshot_date", "team"),
}

# Allowed range for the sum of a market's Yes and No prices.
PRICE_SUM_LOW, PRICE_SUM_HIGH = 0.95, 1.05


def _is_invalid_probability() -> Column:
    return expr(
        "implied_probability <= 0 OR implied_probability >= 1 OR decimal_odds = 0"
    )


def _has_invalid_prices(
    low: float = PRICE_SUM_LOW, high: float = PRICE_SUM_HIGH
) -> Column:
    return ~col("yes_price").between(0, 1) | ~expr("yes_price + no_price").between(
        low, high
    )


RANGE_CHECKS = {
    "silver_odds": {"probability_range": _is_invalid_probability},
    "silver_markets": {"market_prices": _has_invalid_prices},
}


def model_checks(model: str) -> dict[str, Column]:
    """Return all checks for a model, keyed by check name."""
    null_checks = {f"not_null_{name}": isnull(name) for name in REQUIRED_COLUMNS[model]}
    return null_checks | {
        name: check() for name, check in RANGE_CHECKS.get(model, {}).items()
    }


def null_violations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the column's name in ``column_name``."""
    null_columns = array(*(when(isnull(name), name) for name in columns))
    invalid_df = df.filter(" OR ".join(f"`{name}` IS NULL" for name in columns))
    return invalid_df.withColumn("column_name", explode(null_columns)).filter(
        "column_name IS NOT NULL"
    )


def null_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """Report null values in the required columns of the given models."""

    def build_report(model: str, df: DataFrame) -> DataFrame:
        time_col, subject_col = ROW_IDENTIFIER_COLUMNS[model]
        return null_violations(df, REQUIRED_COLUMNS[model]).select(
            lit(model).alias("model"),
            "column_name",
            col(time_col).cast("timestamp_ntz").alias("snapshot_ts"),
            col(subject_col).alias("subject"),
        )

    return union_by_name(build_report(model, df) for model, df in models.items())


def probability_violations(quotes: DataFrame) -> DataFrame:
    """Return quotes whose odds imply no probability strictly between 0 and 1. Null odds pass."""
    return quotes.filter(_is_invalid_probability())


def price_violations(
    markets: DataFrame, low: float = PRICE_SUM_LOW, high: float = PRICE_SUM_HIGH
) -> DataFrame:
    """Return silver markets with a Yes price outside [0, 1] or a price sum outside [low, high]."""
    return markets.filter(_has_invalid_prices(low, high))


def count_by_condition(
    model: str, df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Return one row per named condition with its matching ``row_count``, using a single scan."""
    count_exprs = (
        struct(lit(name).alias("name"), count_if(condition).alias("row_count"))
        for name, condition in conditions.items()
    )
    counts_df = df.agg(array(*count_exprs).alias("counts"))
    return counts_df.select(lit(model).alias("model"), inline("counts"))


def quality_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """Run all checks for the given models without stopping at the first failure."""
    counts_df = union_by_name(
        count_by_condition(model, df, model_checks(model))
        for model, df in models.items()
    )
    return counts_df.selectExpr(
        "model",
        "name AS check_name",
        "row_count AS failures",
        "row_count = 0 AS passed",
    )
