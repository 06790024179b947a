import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fairline.llm import queries
from fairline.llm.substrings import remove_repeats
from fairline.llm.suffix_sort import multikey_quicksort, record_type, sort_in_buckets
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def brute_force_deduplicate_substrings(texts: list[str | None], length: int) -> dict:
    """Return each text's removed spans and remaining bytes by counting all sliding windows."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        data[i : i + length]
        for data in encoded_texts
        for i in range(len(data) - length + 1)
    )
    results = {}
    for text, text_bytes in zip(texts, encoded_texts):
        duplicate_mask = np.zeros(len(text_bytes), bool)
        for i in range(len(text_bytes) - length + 1):
            if window_counts[text_bytes[i : i + length]] > 1:
                duplicate_mask[i : i + length] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        remaining_bytes = np.frombuffer(text_bytes, np.uint8)[~duplicate_mask].tobytes()
        results[text] = list(zip(boundaries[::2], boundaries[1::2])), remaining_bytes
    return results


def assert_matches_brute_force(docs_df, texts: list, length: int, **options) -> list:
    rows = remove_repeats(docs_df, length, **options).collect()
    expected = brute_force_deduplicate_substrings(texts, length)
    assert len(rows) == len(texts)
    for row in rows:
        assert (row.repeats, row.kept) == expected[row.text]
    return rows


@pytest.mark.parametrize("count", [0, 1, 2, 500])
def test_multikey_quicksort_sorts_rows(count):
    keys = np.random.default_rng(count).integers(
        0, 3, (count, 6), np.uint64
    ) << np.uint64(62)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


def test_multikey_quicksort_skips_only_common_prefix_columns():
    keys = (np.random.default_rng(0).random((3000, 26)) < 0.03).astype(np.uint64)
    assert keys[multikey_quicksort(keys)].tolist() == sorted(keys.tolist())


@pytest.mark.parametrize(
    "alphabet, length, bucket", [("ab", 16, 40), ("a\0é", 14, 9), ("ab", 8, 999)]
)
def test_dense_random_repeats_match_brute_force(spark, alphabet, length, bucket):
    rng = random.Random(length)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(0, length**2))) for _ in range(60)
    ]
    rows = assert_matches_brute_force(
        make_documents_df(spark, list(enumerate(texts))),
        texts,
        length,
        bucket_size=bucket,
    )
    assert any(row.repeats and row.kept for row in rows)


def test_frequent_passages_near_length_threshold_match_brute_force(spark):
    rng = random.Random(5)
    passages = [
        generate_text(size, 60)[:size] for size in (150, 190, 196, 199, 200, 201, 330)
    ]

    def generate_noise() -> str:
        return "".join(rng.choices("xy", k=rng.randint(0, 40)))

    texts = [
        generate_noise() + rng.choice(passages) + generate_noise() + generate_text(i, 9)
        for i in range(400)
    ]
    assert_matches_brute_force(
        make_documents_df(spark, list(enumerate(texts))), texts, 200, bucket_size=12
    )


def test_edge_case_rows(spark):
    long_text = generate_text(1, 140_000)
    duplicate_text = generate_text(2, 40)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, "a" * 201),
        (6, "b" * 200),
        (7, duplicate_text),
        (7, duplicate_text),
        (7, generate_text(3, 40)),
        (None, long_text),
        (None, f"{long_text[524_200:524_400]}|{long_text[-199:]}"),
        (-(2**63), "ab" * 40_000),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "kept", "repeats"
    )
    assert_clashing_columns_preserved(
        assert_matches_brute_force(docs_df, [text for _, text in rows], 200)
    )


def test_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_identical_suffixes_are_balanced_across_buckets(spark):
    dtype = record_type(8, ("serial", ">i8"))

    def extract_records(batches, sampler):
        for batch in batches:
            records = np.zeros(len(batch), dtype)
            records["serial"] = batch["id"]
            yield records[sampler.among(len(records))]

    def count_bucket_records(bucket, records, common_prefix):
        return pa.table({"size": [int((~records["guest"]).sum())]})

    small_partitions_df = spark.range(20_000, numPartitions=16)
    bucket_sizes_df = sort_in_buckets(
        small_partitions_df,
        extract_records,
        dtype,
        count_bucket_records,
        "size bigint",
        1000,
    )
    sizes = [row.size for row in bucket_sizes_df.collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 2000


def test_report_on_sample_documents(spark, small_tables, sample_documents):
    expected = brute_force_deduplicate_substrings(
        [row.text for row in sample_documents.values()], 200
    )
    rows = queries.repeated_substrings(spark, small_tables).collect()
    assert len(rows) == len(sample_documents)
    for row in rows:
        spans, remaining_bytes = expected[sample_documents[row.doc_id].text]
        digest = hashlib.sha256(remaining_bytes).hexdigest()
        assert (row.n_bytes - row.n_removed, *row[3:]) == (
            len(remaining_bytes),
            len(spans),
            digest,
        )
