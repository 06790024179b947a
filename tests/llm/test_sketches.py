import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, reverse

from fairline.llm.sketches import (
    containment,
    merge,
    union_sketches,
    compute_sketch,
    with_containment,
)
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    make_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)


def make_shingles(text: str) -> set[tuple]:
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def test_unsampled_sketches_match_exact_shingle_sets(spark):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("ab", k=rng.randint(1, 40))) for _ in range(80)]
    pairs_df = spark.createDataFrame(
        zip(texts, texts[1:]), "a string, b string"
    ).coalesce(2)
    left = compute_sketch("a", fraction=1)
    right = compute_sketch("b", fraction=1)
    metric_cols = F.size(left), F.size(merge(left, right)), containment(left, right)
    for a, b, size, merged_size, containment_score in pairs_df.select(
        "a", "b", *metric_cols
    ).collect():
        assert (size, merged_size) == (
            len(make_shingles(a)),
            len(make_shingles(a) | make_shingles(b)),
        )
        assert containment_score == len(make_shingles(a) & make_shingles(b)) / size


def test_sketch_keeps_exactly_the_hashes_below_the_threshold(spark):
    docs_df = make_documents_df(spark, [(1, generate_text(1, 4000))])
    all_hashes, sampled_hashes = docs_df.select(
        compute_sketch("text", fraction=1), compute_sketch("text", fraction=1 / 8)
    ).first()
    assert sampled_hashes == [value for value in sorted(all_hashes) if value < 2**60]
    assert len(sampled_hashes) == pytest.approx(500, rel=0.15)


def test_containment_between_short_and_long_texts(spark):
    long_text = generate_text(1, 300_000)
    short_text = " ".join(long_text.split()[-1500:]) + " " + generate_text(2, 1500)
    pair_df = spark.createDataFrame(
        [(short_text, long_text)], "note string, book string"
    )
    short_sketch = compute_sketch("note")
    long_sketch = compute_sketch("book")
    short_in_long, long_in_short = pair_df.select(
        containment(short_sketch, long_sketch), containment(long_sketch, short_sketch)
    ).first()
    assert short_in_long == pytest.approx(0.5, abs=0.08)
    assert long_in_short == pytest.approx(0.005, abs=0.002)


def test_edge_case_rows(spark):
    texts = [None, "", " ?! ", "One two", "one,\nTWO", "one", "one"]
    docs_df = make_documents_df(spark, [(None, text) for text in texts]).coalesce(1)
    text_sketch = compute_sketch("text", fraction=1)
    disjoint_sketch = array(lit(1).cast("bigint"))
    rows = docs_df.select(
        text_sketch,
        containment(text_sketch, text_sketch),
        containment(text_sketch, disjoint_sketch),
    ).collect()
    assert [len(row[0]) for row in rows] == [0, 0, 0, 1, 1, 1, 1]
    assert rows[3] == rows[4] != rows[5] == rows[6]
    assert {row[1:] for row in rows} == {(1.0, 0.0)}
    assert make_documents_df(spark, []).select(compute_sketch("text")).collect() == []


def test_multiple_sketches_use_single_arrow_eval_node(spark):
    sketches_df = make_documents_df(spark, [(1, "a")]).select(
        compute_sketch("text"), compute_sketch(reverse("text"))
    )
    assert get_executed_plan(sketches_df).count("ArrowEvalPython") == 1


def test_containment_in_merged_corpus(spark):
    def make_sketches_df(rows):
        return make_documents_df(spark, rows).withColumn(
            "sketch", compute_sketch("text", fraction=1)
        )

    corpus_sketch = union_sketches(
        make_sketches_df(
            [
                (1, generate_text(1, 52)),
                (2, generate_text(2, 52)),
                (2, generate_text(2, 52)),
            ]
        )
    )
    docs_df = make_sketches_df(
        [
            (1, f"{generate_text(1, 52)} {generate_text(2, 52)}"),
            (None, generate_text(3, 50)),
            (3, None),
        ]
    )
    rows = with_containment(
        with_conflicting_columns(docs_df, "containment"), corpus_sketch
    ).collect()
    assert {row.doc_id: row.containment for row in rows} == {1: 0.96, None: 0, 3: None}
    assert_clashing_columns_preserved(rows)
