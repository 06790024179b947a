import hashlib
import random
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql.functions import col

from fairline.llm import bpe, queries
from fairline.llm.arrays import from_byte_buffer, to_byte_buffer
from fairline.llm.pretokenizer import pretokenizer
from tests.llm.conftest import TOKENIZER_PATTERN
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    make_documents_df,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *"'stdS 1!é\n\t\x1c\x85\xa0²中😀́\0",
    "'re",
    "'ll",
    "'ve",
    "  ",
    "the",
    "<|endoftext|>",
]


def test_pretokenizer_matches_reference_regex():
    texts = [
        "".join(chars)
        for size in range(6)
        for chars in product("'lsé1! \n", repeat=size)
    ]
    data, offsets = to_byte_buffer(pa.array(texts))
    starts = pretokenizer().piece_starts(data, offsets)
    pieces = from_byte_buffer(data, np.append(starts, len(data))).to_pylist()
    assert pieces == [
        piece.encode()
        for text in texts
        for piece in regex.findall(TOKENIZER_PATTERN, text)
    ]


def test_merge_short_and_merge_long_match_tiktoken(vocabulary, tiktoken_ids):
    rng = random.Random(0)
    words = ["".join(rng.choices("aetnü", k=rng.randint(1, 40))) for _ in range(2000)]
    words += [char * count for char in "a=" for count in range(1, 140)]
    pieces = [word.encode() for word in words if word.encode() not in vocabulary.ranks]
    expected = [tiktoken_ids(piece.decode()) for piece in pieces]
    assert vocabulary.merge_short(pa.array(pieces)).to_pylist() == expected
    assert [vocabulary.merge_long(piece) for piece in pieces] == expected


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, tiktoken_ids):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 30))) for _ in range(1500)
    ]
    unicode_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x20000)]))
    texts += [
        None,
        "",
        "same",
        "same",
        generate_text(1, 150_000),
        "ab" * 30_000,
        " " * 5000,
        unicode_chars,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "token_ids"
    )
    encoded_df = bpe.encode(docs_df, vocabulary, round_trip=True)
    rows = encoded_df.withColumn(
        "decoded_later", bpe.decode("token_ids", vocabulary)
    ).collect()
    assert len(rows) == len(texts)
    assert_clashing_columns_preserved(rows)
    for row in rows:
        assert row.token_ids == tiktoken_ids(row.text or "")
        assert row.decoded == row.decoded_later == (row.text or "").encode()
        assert (
            row.token_offsets
            == [*accumulate(vocabulary.sizes[row.token_ids], initial=0)][:-1]
        )


def test_decode_handles_null_empty_and_invalid_ids(spark, vocabulary):
    letter_id = vocabulary.ranks[b"a"]
    id_lists = [
        None,
        [],
        [letter_id, None],
        [-1],
        [len(vocabulary)],
        [letter_id, vocabulary.ranks[b"\xff"]],
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded = [row[0] for row in ids_df.select(bpe.decode("ids", vocabulary)).collect()]
    assert decoded == [b"", b"", None, None, None, b"a\xff"]


def test_decode_span_handles_any_token_range(spark, vocabulary):
    spans = [
        (text, start, stop)
        for text in ("it's 😀 né", None)
        for start, stop in product(range(8), repeat=2)
    ]
    spans_df = spark.createDataFrame(
        spans, "text string, first int, stop int"
    ).coalesce(1)
    span_col = bpe.decode_span(col("first"), col("stop"))
    for row in bpe.encode(spans_df, vocabulary).withColumn("span", span_col).collect():
        tokens = (
            vocabulary.tokens[i].as_py() for i in row.token_ids[row.first : row.stop]
        )
        assert row.span == b"".join(tokens)


def test_round_trip_uses_single_arrow_eval_node(spark, vocabulary):
    report_df = queries.encode_and_decode(
        make_documents_df(spark, [(1, "a")]), vocabulary
    )
    assert get_executed_plan(report_df).count("ArrowEvalPython") == 1


def test_empty_input_and_null_text(spark, vocabulary):
    assert (
        queries.encode_and_decode(make_documents_df(spark, []), vocabulary).collect()
        == []
    )
    row = queries.encode_and_decode(
        make_documents_df(spark, [(1, None)]), vocabulary
    ).first()
    assert row[1:] == (
        0,
        hashlib.sha256().hexdigest(),
        hashlib.sha256().hexdigest(),
        [],
    )


def test_report_on_sample_documents(
    spark, small_tables, sample_documents, tiktoken_ids
):
    def compute_expected(text: str) -> tuple:
        ids = tiktoken_ids(text)
        digests = (
            hashlib.sha256(s.encode()).hexdigest()
            for s in (" ".join(map(str, ids)), text)
        )
        return len(ids), *digests

    rows = queries.token_round_trip(spark, small_tables).collect()
    assert {r[0]: r[1:] for r in rows} == {
        doc_id: compute_expected(r.text) for doc_id, r in sample_documents.items()
    }
