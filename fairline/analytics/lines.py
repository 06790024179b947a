"""Bookmaker line analytics: price history, line movement, consensus and arbitrage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_size,
    avg,
    coalesce,
    collect_list,
    count,
    expr,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    when,
)

from fairline.functions.names import team_key
from fairline.functions.numbers import TOLERANCE, sorted_array_median
from fairline.functions.times import HOUR
from fairline.models.matches import SIDE_PROBABILITY_COLUMNS, SIDES
from fairline.models.odds import (
    explode_outcomes,
    explode_fair_quotes,
    explode_markets,
    filter_valid_odds,
)
from fairline.operators.ranking import greatest_per_key, union_by_name
from fairline.operators.skew import estimate_num_partitions
from fairline.operators.stretches import partition_by_time_bucket
from fairline.operators.timeline import (
    max_per_timestamp,
    summarize_slices,
    value_intervals,
)

# A line is the time series of one bookmaker's price for one outcome.
LINE_KEYS = ("event_id", "bookmaker", "market_type", "outcome_name")

# A book holds one bookmaker's outcomes for one market at one snapshot.
BOOK_KEYS = ("event_id", "bookmaker", "market_type", "snapshot_ts")

QUOTES_PER_TASK = 1_000_000


def line_points(
    events: DataFrame,
    prior_points: DataFrame | None = None,
    replay_starts: DataFrame | None = None,
    quotes_per_task: int = QUOTES_PER_TASK,
) -> DataFrame:
    """Deduplicate quotes to the highest valid ``decimal_odds`` per line and snapshot.

    Points from ``events`` have a ``weight`` of 1; ``prior_points`` are added with their own. If
    ``replay_starts`` is given, only the events it lists are included, and rows from ``events``
    are limited to snapshots at or after ``since``.
    """
    books = explode_markets(events).select(
        *BOOK_KEYS, "outcomes", lit(None).alias("weight")
    )
    if prior_points is not None:
        outcomes_expr = "array(named_struct('name', outcome_name, 'price', decimal_odds)) AS outcomes"
        books = union_by_name(
            [books, prior_points.selectExpr(*BOOK_KEYS, outcomes_expr, "weight")]
        )
    books = books.filter(" AND ".join(f"{name} IS NOT NULL" for name in LINE_KEYS[:-1]))
    partitioned = partition_by_time_bucket(
        books, "event_id", "snapshot_ts", "outcomes", quotes_per_task, replay_starts
    )
    if replay_starts is not None:
        partitioned = partitioned.filter(
            "weight IS NOT NULL OR snapshot_ts >= since"
        ).drop("since")
    quotes = filter_valid_odds(explode_outcomes(partitioned)).filter(
        "outcome_name IS NOT NULL"
    )
    weighted = quotes.withColumn("weight", coalesce("weight", lit(1)))
    return max_per_timestamp(weighted, LINE_KEYS, "snapshot_ts", "decimal_odds")


def price_intervals(
    events: DataFrame,
    prior_points: DataFrame | None = None,
    replay_starts: DataFrame | None = None,
    quotes_per_task: int = QUOTES_PER_TASK,
) -> DataFrame:
    """Return each line's constant-price intervals, with their number of ``snapshots``.

    ``prior_points`` optionally holds the segments of existing intervals that precede ``events``,
    one per row. ``replay_starts`` optionally lists the events to process, each with the ``since``
    timestamp from which its quotes are included.
    """
    points = line_points(events, prior_points, replay_starts, quotes_per_task)
    intervals = value_intervals(points, LINE_KEYS, "snapshot_ts", "decimal_odds", HOUR)
    return intervals.withColumnRenamed("weight", "snapshots")


def line_movement(
    events: DataFrame, quotes_per_task: int = QUOTES_PER_TASK
) -> DataFrame:
    """Compute each line's opening and latest odds, and its moves in implied probability."""
    slice_aggs = [
        count("*").alias("snapshots"),
        expr("count_if(decimal_odds != previous_decimal_odds) AS moves"),
        expr("max(abs(1 / decimal_odds - 1 / previous_decimal_odds)) AS largest"),
    ]
    points = line_points(events, quotes_per_task=quotes_per_task)
    slices = summarize_slices(
        points, LINE_KEYS, "snapshot_ts", "decimal_odds", slice_aggs
    )
    opening_odds = min_by("first", "start")
    latest_odds = max_by("last", "start")
    return slices.groupBy(*LINE_KEYS).agg(
        F.sum("snapshots").alias("snapshots"),
        opening_odds.alias("opening_odds"),
        latest_odds.alias("latest_odds"),
        expr("sum(moves) + count_if(first != before) AS moves"),
        (1 / latest_odds - 1 / opening_odds).alias("net_change"),
        expr("max(greatest(largest, abs(1 / first - 1 / before), 0)) AS largest_move"),
    )


def bookmaker_consensus(
    events: DataFrame, quotes_per_task: int = QUOTES_PER_TASK
) -> DataFrame:
    """Compute the median and range of the bookmakers' fair probabilities per outcome and snapshot.

    Probabilities are first averaged per bookmaker, so each contributes one value to the median.
    The only shuffle repartitions the books by event and snapshot, before their quotes are exploded.
    """
    snapshot_keys = ["event_id", "snapshot_ts"]
    outcome_keys = [*snapshot_keys, "market_type", "outcome_key"]
    books = explode_markets(events).select(*BOOK_KEYS, "outcomes")
    books = books.filter(
        "market_type IN ('h2h', 'outrights') AND bookmaker IS NOT NULL"
    )
    num_quotes = books.agg(F.sum(array_size("outcomes"))).first()[0] or 0
    num_partitions = estimate_num_partitions(
        events.sparkSession, num_quotes, quotes_per_task
    )
    bookmaker_probs = (
        explode_fair_quotes(books.repartition(num_partitions, *snapshot_keys))
        .filter("outcome_name IS NOT NULL")
        .withColumn("outcome_key", team_key("outcome_name"))
        .groupBy(*outcome_keys, "bookmaker")
        .agg(avg("fair_probability").alias("opinion"))
    )
    sorted_probs = bookmaker_probs.groupBy(*outcome_keys).agg(
        sort_array(collect_list("opinion")).alias("p")
    )
    return sorted_probs.select(
        *outcome_keys,
        size("p").cast("bigint").alias("bookmakers"),
        sorted_array_median("p").alias("median_prob"),
        array_min("p").alias("min_prob"),
        array_max("p").alias("max_prob"),
    )


def matchup_cards(matches: DataFrame) -> DataFrame:
    """Return each match's mean probabilities and favourite at its latest ``match_odds`` snapshot."""
    snapshots = matches.groupBy("event_id", "snapshot_ts").agg(
        F.max("home_team").alias("home_team"),
        F.max("away_team").alias("away_team"),
        count("*").alias("bookmakers"),
        *(avg(name).alias(name) for name in SIDE_PROBABILITY_COLUMNS),
    )
    prob_diff = expr("home_prob - away_prob")
    favourite = (
        when(prob_diff > TOLERANCE, "home")
        .when(prob_diff < -TOLERANCE, "away")
        .otherwise("even")
    )
    latest = greatest_per_key(snapshots, ["event_id"], ["snapshot_ts"])
    return latest.withColumn("favourite", favourite)


def arbitrage_scan(matches: DataFrame) -> DataFrame:
    """Find the best odds for each side in ``match_odds`` and flag arbitrage opportunities."""
    best_odds_aggs = []
    for side in SIDES:
        best_odds_aggs += [
            expr(f"max({side}_odds) AS {side}_odds"),
            expr(
                f"min_by(bookmaker, struct(-{side}_odds, bookmaker))"
                f" FILTER (WHERE {side}_odds IS NOT NULL) AS {side}_bookmaker"
            ),
        ]
    overround = expr("1 / home_odds + coalesce(1 / draw_odds, 0) + 1 / away_odds")
    best_odds = matches.groupBy("event_id", "snapshot_ts").agg(*best_odds_aggs)
    return best_odds.withColumns(
        {"best_overround": overround, "arbitrage": overround < 1 - TOLERANCE}
    )
