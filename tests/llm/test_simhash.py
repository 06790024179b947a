import random
import re

import pytest
import xxhash

from fairline.llm import queries
from fairline.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    mark_near_duplicates,
)
from fairline.llm.tables import read_documents
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    make_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

UINT64_MASK = 2**64 - 1


def brute_force_fingerprint(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node |= dict.fromkeys(merged, merged)
    return set(component_by_node.values())


def brute_force_links(fingerprints, max_distance: int) -> set[tuple]:
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    }


def collect_links(spark, fingerprints, *options) -> list[tuple]:
    signed_rows = [(value - (value >> 63 << 64),) for value in fingerprints]
    edges_df = link_fingerprints(
        spark.createDataFrame(signed_rows, "fingerprint bigint"), *options
    )
    return [(src & UINT64_MASK, dst & UINT64_MASK) for src, dst in edges_df.collect()]


@pytest.mark.parametrize(
    "distance, crowded", [(3, 512), (3, 2), (3, 0), (1, 2), (4, 4), (0, 1)]
)
def test_connected_components_match_brute_force(spark, distance, crowded):
    rng = random.Random(distance)
    fingerprints = {0, UINT64_MASK}
    for centre in [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(18))]:
        bits = [1 << bit for bit in rng.sample(range(64), 14)]
        fingerprints |= {
            centre ^ sum(rng.sample(bits, rng.randint(1, 6))) for _ in range(15)
        }
    edges = collect_links(spark, fingerprints, distance, crowded)
    brute_force_edges = brute_force_links(fingerprints, distance)
    assert set(edges) <= brute_force_edges
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_edges
    )


def test_edge_case_rows(spark):
    long_text = generate_text(1, 70_000)
    rows = [
        (5, None),
        (3, " \n"),
        (4, ""),
        (6, "One  TWO\x0b"),
        (None, "one two"),
        (None, "É\xa0no id"),
        (7, "twice over"),
        (7, "twice over"),
        (7, "same id, other text"),
        (9, long_text),
        (8, f"{long_text} more"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "fingerprint")
    marked_rows = mark_near_duplicates(docs_df).collect()
    assert len(marked_rows) == len(rows)
    assert all(
        row.fingerprint & UINT64_MASK == brute_force_fingerprint(row.text)
        for row in marked_rows
    )
    component_id_by_text = {row.text: row.component_id for row in marked_rows}
    assert [component_id_by_text[text] for _, text in rows] == [
        3,
        3,
        3,
        6,
        6,
        None,
        7,
        7,
        7,
        8,
        8,
    ]
    assert_clashing_columns_preserved(marked_rows)
    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert sorted(rows.index(row[:2]) for row in deduplicated_rows) == [
        1,
        3,
        5,
        6,
        8,
        10,
    ]
    assert_clashing_columns_preserved(deduplicated_rows, "fingerprint")


def test_texts_of_unique_rows_are_shuffled_once_and_never_sorted(spark, small_tables):
    plan = get_executed_plan(drop_near_duplicates(read_documents(spark, small_tables)))
    assert len(re.findall(r"FileScan parquet \[[^]]*text#", plan)) == 1
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Sort" not in plan and "Broadcast" not in plan


def test_drop_near_duplicates_does_not_broadcast(spark, written_plans):
    long_text = generate_text(1, 400)
    docs_df = make_documents_df(
        spark, [(doc_id, f"{long_text} end{doc_id}") for doc_id in range(12)]
    )
    assert len({brute_force_fingerprint(row.text) for row in docs_df.collect()}) > 1
    assert [row.doc_id for row in drop_near_duplicates(docs_df).collect()] == [0]
    assert written_plans and not any("Broadcast" in plan for plan in written_plans)


def test_mark_near_duplicates_does_not_broadcast(spark, written_plans):
    long_text = generate_text(1, 400)
    docs_df = make_documents_df(
        spark, [(doc_id, f"{long_text} end{doc_id}") for doc_id in range(12)]
    )
    marked_df = mark_near_duplicates(docs_df)
    assert not any(
        "Broadcast" in plan for plan in [*written_plans, get_executed_plan(marked_df)]
    )
    assert {row.component_id for row in marked_df.collect()} == {0}


def test_long_near_duplicate_chain_needs_no_extra_passes(spark, written_plans):
    words = generate_text(1, 700).split()
    texts = [" ".join(words[start : start + 400]) for start in range(300)]
    mark_near_duplicates(make_documents_df(spark, [(0, texts[0]), (1, texts[0])]))
    baseline_passes = len(written_plans)
    written_plans.clear()
    marked_df = mark_near_duplicates(make_documents_df(spark, list(enumerate(texts))))
    assert len(written_plans) == baseline_passes

    fingerprints = [brute_force_fingerprint(text) for text in texts]
    components = find_connected_components(
        fingerprints, brute_force_links(fingerprints, 3)
    )
    assert max(map(len, components)) > 50
    min_doc_ids = {
        value: min(map(fingerprints.index, component))
        for component in components
        for value in component
    }
    actual = [row.component_id for row in sorted(marked_df.collect())]
    assert actual == [min_doc_ids[value] for value in fingerprints]


def test_empty_input(spark):
    assert mark_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_report_on_sample_documents(spark, small_tables, sample_documents):
    fingerprints = {
        doc_id: brute_force_fingerprint(row.text)
        for doc_id, row in sample_documents.items()
    }
    components = find_connected_components(
        fingerprints.values(), brute_force_links(fingerprints.values(), 3)
    )
    expected = []
    for component in components:
        member_ids = [
            doc_id for doc_id in fingerprints if fingerprints[doc_id] in component
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(member_ids))
            for doc_id in member_ids
        ]
    assert len(components) < len(fingerprints)
    assert sorted(
        queries.near_duplicate_groups(spark, small_tables).collect()
    ) == sorted(expected)
