import hashlib

import corpus_pipeline
from fairline.session import materialize
from tests.llm.samples import (
    SYLLABLES,
    assert_clashing_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
BENCHMARK_TEXT = generate_text(999, 25)


def write_tables(spark, data_dir, rows) -> str:
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    benchmark_df = spark.createDataFrame(
        [(1, BENCHMARK_TEXT)], "item_id bigint, text string"
    )
    benchmark_df.coalesce(1).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_filters_expected_rows(spark, tmp_path, tiktoken_ids):
    languages = [*SYLLABLES] * 5
    clean_texts = {i: generate_text(i, 1500, lang) for i, lang in enumerate(languages)}
    rows = [
        (i, f"{clean_texts[i]}\nRead {i} times", lang, "web", 0)
        for i, lang in enumerate(languages)
    ]
    clean_texts[None] = generate_text(50, 80_000)
    rows += [
        rows[3],
        (None, clean_texts[None], None, None, None),
        (20, None, "aa", "web", None),
        (21, "", "aa", "web", 0),
        (22, "1234 !!", "aa", "web", 7),
        (23, f"{clean_texts[0]} kalo", "aa", "web", 0),
        (24, f"{generate_text(24, 50)} {BENCHMARK_TEXT}", "aa", "web", 0),
    ]
    data_dir = write_tables(spark, tmp_path, rows)
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "score", "dropped_lines"
    )
    input_dtypes = docs_df.dtypes
    extra_rows_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_rows = docs_df.collect()
        assert docs_df.dtypes == input_dtypes
        assert_clashing_columns_preserved(stage_rows, "score", "dropped_lines")
        extra_rows_by_stage.append(
            (
                len(stage_rows) - len(clean_texts),
                {row.doc_id for row in stage_rows} - set(clean_texts),
            )
        )
    assert extra_rows_by_stage == [(3, {23, 24}), (3, {23, 24}), (1, {24}), (0, set())]
    assert all(row.n_chars == len(clean_texts[row.doc_id]) for row in stage_rows)

    result = corpus_pipeline.run(spark, data_dir).collect()
    assert len(result) == len(clean_texts)
    for row in result:
        assert row.token_ids == tiktoken_ids(clean_texts[row.doc_id])
        assert (
            row.decoded_sha256
            == hashlib.sha256(clean_texts[row.doc_id].encode()).hexdigest()
        )


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []
