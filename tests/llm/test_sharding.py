import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from fairline.llm import queries
from fairline.llm.sharding import (
    assign_shards,
    equal_weights,
    shard_for_key,
    write_shards,
)
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    make_documents_df,
    with_conflicting_columns,
)


def assert_contiguous_slots(rows) -> None:
    for shard, count in Counter(row.shard for row in rows).items():
        assert sorted(row.slot for row in rows if row.shard == shard) == list(
            range(count)
        )


def test_shard_sizes_are_proportional_to_weights(spark):
    weights = {0: 1, 1: 2, 7: 5}
    counts = dict(
        spark.range(40_000).groupBy(shard_for_key("id", weights)).count().collect()
    )
    assert counts == pytest.approx({0: 5000, 1: 10_000, 7: 25_000}, rel=0.04)


def test_rebalancing_only_moves_records_to_or_from_changed_shard(spark):
    base_weights = equal_weights(8)
    weight_configs = (
        base_weights,
        equal_weights(9),
        base_weights | {2: 3.0},
        {s: 1 for s in base_weights if s != 5},
    )
    rows = (
        spark.range(9000)
        .select(*(shard_for_key("id", weights) for weights in weight_configs))
        .collect()
    )
    assert all(
        after_add in (original, 8) and after_reweight in (original, 2)
        for original, after_add, after_reweight, _ in rows
    )
    assert all(
        (after_remove != original) == (original == 5)
        for original, _, _, after_remove in rows
    )
    assert sum(
        after_add != original for original, after_add, _, _ in rows
    ) == pytest.approx(1000, rel=0.1)


def test_assignment_is_independent_of_partitioning_and_integer_width(spark, configure):
    ids_df = spark.range(500).toDF("doc_id")
    expected = sorted(assign_shards(ids_df, equal_weights(3)).collect())
    configure({"spark.sql.shuffle.partitions": "23"})
    int_ids_df = ids_df.repartition(5).select(col("doc_id").cast("int"))
    assert sorted(assign_shards(int_ids_df, equal_weights(3)).collect()) == expected
    assert_contiguous_slots(expected)


def test_hot_key_maps_to_one_shard_across_multiple_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    skewed_df = spark.range(4000).select(
        col("id").alias("doc_id"), lit("hot").alias("source")
    )
    sharded = assign_shards(skewed_df, equal_weights(4), key="source")
    sharded = sharded.withColumn("task", spark_partition_id()).collect()
    assert len({row.shard for row in sharded}) == 1
    assert max(Counter(row.task for row in sharded).values()) < 1200
    assert_contiguous_slots(sharded)


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    rows = [(None, "a"), (None, None), (1, ""), (1, ""), (2, "x" * 2_000_000)]
    sharded_df = assign_shards(
        with_conflicting_columns(make_documents_df(spark, rows), "shard", "slot"),
        equal_weights(2),
    )
    written_rows = write_shards(sharded_df, str(tmp_path / "shards")).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert_contiguous_slots(written_rows)
    assert_clashing_columns_preserved(written_rows)


def test_empty_input(spark, tmp_path):
    sharded_df = assign_shards(make_documents_df(spark, []), equal_weights(2))
    assert write_shards(sharded_df, str(tmp_path / "shards")).count() == 0


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError):
        shard_for_key("doc_id", weights)


def test_report_matches_document_sizes_and_checksums(
    spark, small_tables, sample_documents
):
    rows = queries.document_shards(spark, small_tables).collect()
    encoded_texts = {
        doc_id: row.text.encode() for doc_id, row in sample_documents.items()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text))
        for doc_id, text in encoded_texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(row.grown_shard in (row.shard, 8) for row in rows)
    assert_contiguous_slots(rows)
