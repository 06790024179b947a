"""Validate trades from the prediction market's live feed and aggregate them into OHLC candles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, to_date

from fairline.functions.times import hour_start

# Spark sorts NaN above infinity, so these comparisons also reject NaN.
TICK_STATUS_SQL = """
    CASE
        WHEN market_id IS NULL OR tick_ts IS NULL OR price IS NULL OR shares IS NULL
            THEN 'missing_field'
        WHEN price < 0 OR price > 1 THEN 'bad_price'
        WHEN shares <= 0 OR shares >= double('Infinity') THEN 'bad_shares'
        ELSE 'accepted'
    END
"""


def with_tick_status(ticks: DataFrame) -> DataFrame:
    """Add ``status`` (``accepted`` or the first validation failure) and ``tick_date``."""
    return ticks.withColumns(
        {"status": expr(TICK_STATUS_SQL), "tick_date": to_date("tick_ts")}
    )


def filter_accepted_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks that describe a valid trade. Redelivered messages are not deduplicated."""
    return with_tick_status(ticks).filter("status = 'accepted'")


def trades_to_candles(trades: DataFrame) -> DataFrame:
    """Convert each trade to a single-trade candle, as input for ``combine_candles``."""
    return trades.withColumn("hour_start", hour_start("tick_ts")).selectExpr(
        "market_id",
        "hour_start",
        *(f"price AS {prefix}_price" for prefix in ("open", "high", "low", "close")),
        "1L AS trades",
        "shares",
        "price AS vwap",
        "struct(tick_ts, tick_id) AS first_trade",
        "struct(tick_ts, tick_id) AS last_trade",
        "tick_date",
    )


def combine_candles(candles: DataFrame) -> DataFrame:
    """Merge candles for the same market and hour, regardless of trade arrival order."""
    return candles.groupBy("market_id", "hour_start", "tick_date").agg(
        expr("min_by(open_price, first_trade) AS open_price"),
        expr("max(high_price) AS high_price"),
        expr("min(low_price) AS low_price"),
        expr("max_by(close_price, last_trade) AS close_price"),
        expr("sum(trades) AS trades"),
        expr("sum(shares) AS shares"),
        expr("sum(vwap * shares) / sum(shares) AS vwap"),
        expr("min(first_trade) AS first_trade"),
        expr("max(last_trade) AS last_trade"),
    )
