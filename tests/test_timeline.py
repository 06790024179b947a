"""Test the bucketed time-series operators against plain Python loops, on data with one hot key."""

import random
from datetime import timedelta
from itertools import groupby

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import inline, lit, spark_partition_id

from fairline.operators.timeline import (
    asof_join,
    find_first_band_exit,
    value_intervals,
    with_previous,
)
from tests.builders import at, make_df
from tests.comparing import assert_rows_equal

BUCKET_WIDTHS = [timedelta(seconds=1), timedelta(hours=1), timedelta(days=30)]


def make_random_timestamps(rng: random.Random, count: int) -> list:
    """Generate sorted, distinct timestamps in bursts, many on or next to an hour boundary."""
    offsets = (0, 0, 1e-6, 0.5, 1, 30, 61, 1800, 3600 - 1e-6)
    return sorted(
        {at(rng.randrange(60), seconds=rng.choice(offsets)) for _ in range(count)}
    )


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    return {
        key: [
            (time, rng.choice([1.0] * 6 + [2.0, 3.0]))
            for time in make_random_timestamps(rng, count)
        ]
        for key, count in {"hot": 400, "sparse": 5, "single": 1}.items()
    }


@pytest.fixture(scope="module")
def points(spark, series):
    rows = [(key, *point) for key, key_points in series.items() for point in key_points]
    random.Random(2).shuffle(rows)
    return make_df(spark, "key string, time timestamp_ntz, value double", rows)


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_previous_value_carries_across_buckets(points, series, width):
    expected = [
        (key, *point, key_points[index - 1][1] if index else None)
        for key, key_points in series.items()
        for index, point in enumerate(key_points)
    ]
    assert_rows_equal(with_previous(points, ["key"], "time", "value", width), expected)


@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_intervals_merge_across_buckets_and_can_be_rebuilt_from_segments(
    points, series, width
):
    expected = []
    for key, key_points in series.items():
        runs = [list(run) for _, run in groupby(key_points, key=lambda point: point[1])]
        end_times = [run[0][0] for run in runs[1:]] + [None]
        expected += [
            (key, run[0][0], end, run[0][1], len(run))
            for run, end in zip(runs, end_times)
        ]
    intervals_df = value_intervals(
        points.withColumn("weight", lit(1)), ["key"], "time", "value", width
    )
    assert_rows_equal(intervals_df.drop("pieces"), expected)
    segments_df = intervals_df.select("key", "value", inline("pieces"))
    assert_rows_equal(
        value_intervals(segments_df, ["key"], "time", "value", width).drop("pieces"),
        expected,
    )


@pytest.mark.parametrize("per_task", [2, 10_000])
@pytest.mark.parametrize("width", BUCKET_WIDTHS)
def test_asof_join_matches_latest_point_within_tolerance(
    spark, points, series, width, per_task
):
    tolerance = timedelta(hours=3)
    times = make_random_timestamps(random.Random(3), 150)
    probes = [(key, time) for key in [*series, "unknown"] for time in times]
    probes += [("single", series["single"][0][0] + tolerance)] * 2
    expected = []
    for key, time in probes:
        candidates = [
            point
            for point in series.get(key, [])
            if time - tolerance <= point[0] <= time
        ]
        expected.append((key, time, *max(candidates, default=(None, None))))
    probes_df = make_df(spark, "key string, asked timestamp_ntz", probes)
    result = asof_join(
        probes_df, points, ["key"], "asked", "time", tolerance, width, per_task
    )
    assert_rows_equal(result, expected)


def test_asof_join_spreads_skewed_key_and_hour_across_tasks(spark, points, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(6000).selectExpr(
        "id", "'hot' AS key", f"TIMESTAMP_NTZ '{at(30)}' AS asked"
    )
    result = asof_join(
        skewed_df, points, ["key"], "asked", "time", timedelta(1), probes_per_task=100
    )
    partition_sizes = dict(
        result.groupBy(spark_partition_id()).agg(F.count("value")).collect()
    ).values()
    assert sum(partition_sizes) == 6000 and max(partition_sizes) < 2000


@pytest.mark.parametrize("leaf_points", [1, 1000])
def test_first_band_exit_matches_brute_force_for_any_leaf_size(
    spark, points, series, leaf_points
):
    rng = random.Random(4)
    durations = [timedelta(hours=1), timedelta(hours=30)]
    bands = [
        (key, time, time + rng.choice(durations), rng.choice([1.0, 2.0]), radius)
        for key in series
        for time in make_random_timestamps(rng, 80)
        for radius in (0.5, 1.0)
    ]
    expected = []
    for key, after, until, centre, radius in bands:
        exit_times = [
            t for t, v in series[key] if after < t <= until and abs(v - centre) > radius
        ]
        expected += [
            (key, after, until, centre, radius, time) for time in exit_times[:1]
        ]
    schema = "key string, after timestamp_ntz, until timestamp_ntz, centre double, radius double"
    result = find_first_band_exit(
        make_df(spark, schema, bands), points, ["key"], "time", "value", leaf_points
    )
    assert_rows_equal(result, expected)
