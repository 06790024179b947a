"""Test the ranking, nesting, similarity and graph operators against brute-force results."""

import math
import random
from collections import Counter
from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, desc, sort_array, spark_partition_id

from fairline.jobs.exports import write_split_odds
from fairline.models.odds import silver_odds, silver_odds_from_tables
from fairline.operators import similarity
from fairline.operators.days import apply_to_latest_days
from fairline.operators.graph import connected_components
from fairline.operators.nesting import find_integrity_violations, with_row_ids
from fairline.operators.ranking import (
    greatest_per_key,
    with_global_row_number,
    with_rank,
)
from fairline.session import materialize
from tests.builders import at, make_df, make_odds_df, make_bookmaker, race
from tests.comparing import assert_rows_equal, collect_rows


def test_global_row_numbers_are_consecutive_when_ties_span_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    values = [7] * 300 + random.Random(1).choices(range(200), k=700)
    numbered_df = with_global_row_number(
        make_df(spark, "value int", [(v,) for v in values]), [desc("value")]
    )
    assert (
        numbered_df.groupBy(spark_partition_id())
        .count()
        .filter("count >= 300")
        .isEmpty()
    )
    assert collect_rows(numbered_df) == list(
        enumerate(sorted(values, reverse=True), start=1)
    )


def test_ties_share_a_rank(spark):
    df = make_df(
        spark, "race string, score int", [("a", 9), ("a", 9), ("a", 1), ("b", 1)]
    )
    expected = [("a", 9, 1), ("a", 9, 1), ("a", 1, 3), ("b", 1, 1)]
    assert_rows_equal(with_rank(df, ["race"], "score"), expected)


def test_greatest_per_key_takes_all_columns_from_one_row(spark):
    rows = [(1, "z", 1), (1, None, 2), (1, "y", None)]
    df = make_df(spark, "key int, note string, time int", rows)
    assert_rows_equal(greatest_per_key(df, ["key"], ["time"]), [(1, None, 2)])


def test_latest_days_lookback_stops_at_first_non_empty_result(spark):
    history_df = make_df(
        spark, "snapshot_ts timestamp_ntz", [(at(day=day),) for day in range(1, 31)]
    )

    def get_matching_days(condition: str) -> list[int]:
        result = apply_to_latest_days(lambda df: df.filter(condition), history_df)
        return sorted(time.day for (time,) in collect_rows(result))

    assert get_matching_days("true") == [30]
    assert get_matching_days("day(snapshot_ts) IN (1, 25)") == [25]
    assert get_matching_days("day(snapshot_ts) = 1") == [1]
    assert get_matching_days("false") == []


def test_row_ids_are_unique_and_independent_of_order_and_task_size(spark):
    rows = [("a", at())] * 25 + [("a", at(microseconds=1)), (None, at()), ("b", None)]
    schema = "name string, time timestamp_ntz"
    baseline_rows = collect_rows(with_row_ids(make_df(spark, schema, rows)))
    assert len({row[0] for row in baseline_rows}) == len(rows)
    assert Counter(row[1:] for row in baseline_rows) == Counter(rows)
    assert_rows_equal(
        with_row_ids(make_df(spark, schema, rows[::-1]).repartition(3), 4),
        baseline_rows,
    )


def test_normalized_tables_round_trip_to_the_same_quotes(spark, warehouse):
    duplicate_event = race(
        at(),
        make_bookmaker(outrights=[("Peru", 2.0)] * 2),
        make_bookmaker(None, h2h={None: 3.0}),
    )
    events = make_odds_df(
        spark,
        duplicate_event,
        duplicate_event,
        race(at(9), make_bookmaker(outrights={})),
    )
    tables = write_split_odds(warehouse, events)
    assert_rows_equal(silver_odds_from_tables(tables), silver_odds(events))
    assert_rows_equal(
        find_integrity_violations(tables).drop("row_id"),
        [("split_markets", "childless")],
    )


def make_random_sparse_vectors(count: int) -> dict[str, dict[int, float]]:
    """Generate sparse vectors over a small feature set, with one feature shared by nearly all items."""
    rng = random.Random(5)
    return {
        f"item {item_id}": {
            feature: rng.uniform(0.1, 2)
            for feature in [
                *rng.sample(range(1, 15), rng.randint(1, 7)),
                item_id % 9 // 8,
            ]
        }
        for item_id in range(count)
    }


def indexed(spark, vectors):
    rows = [
        (scope, name, *entry)
        for scope in "gh"
        for name, vector in vectors.items()
        for entry in vector.items()
    ]
    features_df = make_df(
        spark, "scope string, name string, feature int, weight double", rows
    )
    return similarity.index_features(features_df, ["scope"])


def test_jaccard_joins_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(similarity, "ITEMS_PER_PORTION", 7)
    vectors = make_random_sparse_vectors(80)
    scores = {
        (a, b): len(vectors[a].keys() & vectors[b])
        / len(vectors[a].keys() | vectors[b])
        for a, b in product(vectors, repeat=2)
    }
    index_df = indexed(spark, vectors)
    for threshold in (0.4, 0.6):
        expected = [
            (scope, *pair, score)
            for scope in "gh"
            for pair, score in scores.items()
            if score >= threshold
        ]
        result = similarity.jaccard_pairs(index_df, index_df, ["scope"], threshold)
        assert_rows_equal(result.distinct(), expected)

    best_matches = {}
    for (a, b), score in sorted(
        scores.items(), key=lambda entry: (-entry[1], entry[0])
    ):
        if a < "item 5" <= b and score >= 0.4:
            best_matches.setdefault(a, (a, b, score))
    join_sides = index_df.filter("name < 'item 5'"), index_df.filter("name >= 'item 5'")
    result = similarity.best_jaccard_matches(*join_sides, ["scope"], 0.4)
    assert_rows_equal(
        result, [(scope, *match) for scope in "gh" for match in best_matches.values()]
    )


def test_cosine_join_matches_brute_force(spark):
    vectors = make_random_sparse_vectors(60)
    feature_counts = Counter(
        feature for vector in vectors.values() for feature in vector
    )

    def weighted_dot(a: str, b: str) -> float:
        return sum(
            w * vectors[b].get(f, 0) / feature_counts[f] for f, w in vectors[a].items()
        )

    scores = {
        (a, b): weighted_dot(a, b) / math.sqrt(weighted_dot(a, a) * weighted_dot(b, b))
        for a in vectors
        for b in vectors
    }
    expected = [
        (scope, *pair, score)
        for scope in "gh"
        for pair, score in scores.items()
        if score >= 0.6
    ]
    index_df = indexed(spark, vectors)
    assert_rows_equal(
        similarity.cosine_pairs(index_df, index_df, ["scope"], 0.6), expected
    )


def test_connected_components_span_long_chains_and_stay_within_groups(spark):
    chain = [("a", node, node + 1) for node in range(100)]
    star = [("a", leaf, 500) for leaf in range(501, 520)]
    edges_df = make_df(
        spark, "scope string, node int, other int", [*chain, *star, ("b", 1, 500)]
    )
    by_component = connected_components(edges_df, ["scope"]).groupBy(
        "scope", "component"
    )
    assert_rows_equal(
        by_component.agg(F.min("node"), F.max("node"), F.count("*")).drop("component"),
        [("a", 0, 100, 101), ("a", 500, 519, 20), ("b", 1, 500, 2)],
    )


def test_connected_components_bound_plan_size_when_edges_exceed_task_limit(
    spark, configure, written_plans
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    chains = [("a", node, node + 1) for node in range(200) if node != 120]
    star = [("b", 7, leaf) for leaf in range(40)]
    pairs = [("c", node + 1, node) for node in range(0, 20, 2)]
    rows = [
        (scope, f"n{a}", f"n{b}") for scope, a, b in [*chains, *star, *pairs, *pairs]
    ]
    random.Random(1).shuffle(rows)
    edges_df = make_df(
        spark, "scope string, node string, other string", [*rows, ("a", "n0", None)]
    )
    labels_df = materialize(connected_components(edges_df, ["scope"], at_once=8))
    assert len(written_plans) > 10
    assert max(plan.count("Join") for plan in written_plans) == 2

    components_df = labels_df.groupBy("scope", "component").agg(
        sort_array(collect_list("node"))
    )
    node_ranges = [
        ("a", 0, 121),
        ("a", 121, 201),
        ("b", 0, 40),
        *(("c", b, a + 1) for _, a, b in pairs),
    ]
    expected = [
        (scope, sorted(f"n{node}" for node in range(a, b)))
        for scope, a, b in node_ranges
    ]
    result = components_df.collect()
    assert sorted((scope, nodes) for scope, _, nodes in result) == sorted(expected)
    assert all(component in nodes for _, component, nodes in result)
