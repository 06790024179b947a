"""Value bets (prices that beat the bookmaker consensus) and their realized returns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count, expr, median

from fairline.analytics.scoring import match_winners
from fairline.functions.numbers import TOLERANCE
from fairline.models.matches import SIDES
from fairline.operators.ranking import top_k_per_group


def value_bets(
    matches: DataFrame, min_edge: float = 0.02, min_bookmakers: int = 4
) -> DataFrame:
    """Return the pre-match prices in ``match_odds`` whose expected return exceeds ``min_edge``.

    A side's probability is estimated as the bookmakers' median fair probability in the same
    snapshot. With a mean, a single outlier would inflate every other bookmaker's edge.
    ``kelly_stake`` is the bankroll fraction given by the Kelly criterion. Each window partition
    holds one row per bookmaker.
    """
    stack_args = ", ".join(f"'{side}', {side}_odds, {side}_prob" for side in SIDES)
    quotes = matches.filter("snapshot_ts < commence_time").selectExpr(
        "event_id",
        "snapshot_ts",
        "sport_key",
        "bookmaker",
        f"stack({len(SIDES)}, {stack_args}) AS (side, decimal_odds, own_prob)",
    )
    consensus_window = Window.partitionBy("event_id", "snapshot_ts", "side")
    return (
        quotes.filter("decimal_odds IS NOT NULL")
        .withColumn("bookmakers", count("*").over(consensus_window))
        .withColumn("consensus_prob", median("own_prob").over(consensus_window))
        .withColumn("edge", expr("consensus_prob * decimal_odds - 1"))
        .filter(
            (col("bookmakers") >= min_bookmakers) & (col("edge") > min_edge + TOLERANCE)
        )
        .selectExpr("* EXCEPT (own_prob)", "edge / (decimal_odds - 1) AS kelly_stake")
    )


def value_bet_returns(bets: DataFrame, results: DataFrame) -> DataFrame:
    """Compute returns per bookmaker from staking one unit on each value bet when first seen."""
    earliest_bets = top_k_per_group(
        bets, ["event_id", "bookmaker", "side"], ["snapshot_ts"], 1
    )
    return (
        earliest_bets.join(match_winners(results), "event_id")
        .groupBy("bookmaker")
        .agg(
            count("*").alias("bets"),
            expr("count_if(side = winner) AS wins"),
            avg("edge").alias("expected_return"),
            expr("avg(IF(side = winner, decimal_odds, 0)) - 1 AS actual_return"),
        )
    )
