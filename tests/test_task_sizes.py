"""Test that large events and wide rows are partitioned into bounded tasks, with few shuffles and unchanged results."""

import random
import re
from itertools import groupby

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, inline, spark_partition_id

from fairline.analytics import lines
from fairline.jobs import merges
from fairline.jobs.exports import without_replays
from fairline.operators.copies import aggregate_duplicates
from fairline.operators.nesting import with_row_ids
from tests.builders import at, make_odds_df, make_bookmaker, race
from tests.comparing import assert_rows_equal


def get_shuffle_keys(plan: str) -> list[list[str]]:
    """Return the partitioning columns of each hash shuffle in the plan, from last shuffle to first."""
    shuffles = re.findall(r"Exchange hashpartitioning\((.*)", plan)
    return [re.findall(r"(\w+)#\d+", shuffle) for shuffle in shuffles]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def prices() -> dict[str, list[tuple]]:
    rng = random.Random(3)
    return {
        event_id: [
            (at(step / 6), rng.choice([2.0, 2.0, 2.0, 4.0]))
            for step in range(num_steps)
        ]
        for event_id, num_steps in {"large": 300, "small": 12}.items()
    }


@pytest.fixture(scope="module")
def events(spark, prices) -> DataFrame:
    rows = (
        race(
            time,
            make_bookmaker(outrights=[("Peru", 1.5), ("Peru", price)]),
            event_id=event_id,
        )
        for event_id, points in prices.items()
        for time, price in points
    )
    return make_odds_df(spark, *rows)


@pytest.fixture(scope="module")
def intervals(prices) -> list[tuple]:
    expected = []
    for event_id, points in prices.items():
        runs = [list(run) for _, run in groupby(points, key=lambda point: point[1])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        line_key = (event_id, "draftkings", "outrights", "Peru")
        expected += [
            (*line_key, run[0][0], end, run[0][1], len(run))
            for run, end in zip(runs, end_times)
        ]
    return expected


def test_only_large_events_are_split_across_tasks(events, intervals):
    points = lines.line_points(events, quotes_per_task=100)
    event_tasks_df = points.select(
        "event_id", spark_partition_id().alias("task")
    ).distinct()
    task_counts = dict(event_tasks_df.groupBy("event_id").count().collect())
    assert task_counts["small"] == 1 and task_counts["large"] > 4
    assert_rows_equal(
        lines.price_intervals(events, quotes_per_task=100).drop("pieces"), intervals
    )


def test_quotes_are_never_shuffled_by_event_id_alone(
    warehouse, events, configure, written_plans
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "199",
        }
    )
    merges.merge_price_intervals(warehouse, events, events)
    (interval_plan,) = (
        plan for plan in written_plans if "Window" in plan and "outcomes" in plan
    )
    assert get_shuffle_keys(interval_plan) == [["event_id", "stretch"]] * 2
    assert interval_plan.count("- Sort ") == 1 and ", 199)" not in interval_plan


def test_recomputing_a_split_event_shuffles_its_quotes_once(
    events, intervals, written_plans
):
    since = expr("TIMESTAMP_NTZ '2026-07-01 01:00:00'")
    existing_df = lines.price_intervals(events.filter(col("snapshot_ts") < since))
    segments_df = existing_df.select(
        *lines.LINE_KEYS, "decimal_odds", inline("pieces")
    ).localCheckpoint()
    cutoffs_df = (
        events.select("event_id", since.alias("since")).distinct().localCheckpoint()
    )
    recomputed_df = lines.price_intervals(
        events, segments_df, cutoffs_df, quotes_per_task=100
    )
    assert get_shuffle_keys(written_plans[-1]) == [["event_id", "stretch"]] * 2
    assert_rows_equal(recomputed_df.drop("pieces"), intervals)


@pytest.mark.parametrize("quotes_per_task", [100, 10_000])
def test_line_movement_shuffles_quotes_once(events, prices, quotes_per_task):
    expected = []
    for event_id, points in prices.items():
        odds = [price for _, price in points]
        num_moves = len(list(groupby(odds))) - 1
        net_change = 1 / odds[-1] - 1 / odds[0]
        expected.append(
            (event_id, len(odds), odds[0], odds[-1], num_moves, net_change, 0.25)
        )
    movement_df = lines.line_movement(events, quotes_per_task)
    assert get_shuffle_keys(get_executed_plan(movement_df)) == [
        list(lines.LINE_KEYS),
        ["event_id", "stretch"],
    ]
    assert_rows_equal(movement_df.drop(*lines.LINE_KEYS[1:]), expected)


def test_consensus_shuffles_once_into_partitions_sized_by_quote_count(events, prices):
    consensus_df = lines.bookmaker_consensus(events, quotes_per_task=24)
    assert get_shuffle_keys(get_executed_plan(consensus_df)) == [
        ["event_id", "snapshot_ts"]
    ]
    assert consensus_df.rdd.getNumPartitions() >= 26
    expected = [
        (event_id, time, 1, 0.5)
        for event_id, points in prices.items()
        for time, _ in points
    ]
    assert_rows_equal(
        consensus_df.select("event_id", "snapshot_ts", "bookmakers", "median_prob"),
        expected,
    )


def test_row_ids_avoid_map_side_aggregation(events, written_plans):
    assert with_row_ids(events).count() == events.count()
    (count_plan,) = written_plans
    assert get_shuffle_keys(count_plan) == [["_mark"]]
    assert "Aggregate" not in count_plan.partition("Exchange")[2]


def test_partition_count_scales_with_row_size_and_heavy_duplicates_are_preaggregated(
    spark,
):
    df = spark.range(3_000).selectExpr(
        "array(lpad(string(least(id, 1000)), 960, '0')) AS words"
    )
    counts_df = aggregate_duplicates(
        df, ["words"], count("*").alias("copies"), bytes_per_task=100_000
    )
    assert "partial_count" in get_executed_plan(counts_df).rpartition("Exchange")[2]
    assert counts_df.rdd.getNumPartitions() > 30
    assert_rows_equal(counts_df.groupBy("copies").count(), [(1, 1_000), (2_000, 1)])


def test_replay_deduplication_avoids_map_side_aggregation(events):
    deduplicated_df = without_replays(events.unionByName(events))
    assert get_shuffle_keys(get_executed_plan(deduplicated_df)) == [["_mark"]]
    assert (
        "Aggregate" not in get_executed_plan(deduplicated_df).partition("Exchange")[2]
    )
    assert_rows_equal(deduplicated_df.groupBy("copies").count(), [(2, events.count())])
