import zlib

import numpy as np
import pytest

from fairline.llm import language, queries
from tests.llm.samples import (
    SYLLABLES,
    assert_clashing_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [(generate_text(i, 40, lang), lang) for lang in SYLLABLES for i in range(30)]
    rows += [
        (None, "aa"),
        ("", "dd"),
        ("12 34", "dd"),
        (generate_text(1, 9), None),
        *[rows[0]] * 50,
    ]
    return spark.createDataFrame(rows, LABELLED_SCHEMA)


@pytest.fixture(scope="module")
def network(labelled):
    return language.train(labelled, steps=150)


def test_predicts_language_of_unseen_texts(spark, network):
    assert network.languages == ("aa", "bb", "cc")
    rows = [
        (generate_text(100 + i, 1 + i, lang), lang)
        for lang in SYLLABLES
        for i in range(40)
    ]
    predictions = language.predict_language(
        spark.createDataFrame(rows, LABELLED_SCHEMA), network
    ).collect()
    assert sum(row.lang == row.lang_pred for row in predictions) >= 0.98 * len(rows)
    assert all(1 / 3 <= row.score <= 1 for row in predictions)


def test_edge_case_rows(spark, network):
    mixed_text = f"{generate_text(1, 20_000, 'aa')} {generate_text(2, 100_000, 'bb')}"
    texts = [
        None,
        "",
        "12 ½ !?",
        generate_text(1, 9, "cc").upper(),
        mixed_text,
        mixed_text,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]), "score"
    )
    rows = language.predict_language(docs_df, network).collect()
    assert [row.lang_pred for row in rows] == ["und", "und", "und", "cc", "bb", "bb"]
    assert [row.score for row in rows] == pytest.approx(
        [0, 0, 0, 1, 0.86, 0.86], abs=0.02
    )
    assert_clashing_columns_preserved(rows)
    filtered_rows = language.filter_by_language_score(
        docs_df, network, min_score=0.9
    ).collect()
    assert [row.text for row in filtered_rows] == [texts[3]]
    assert_clashing_columns_preserved(filtered_rows, "score")


def test_training_is_independent_of_row_order_and_partitioning(labelled):
    training_dfs = labelled, labelled.repartition(3)
    first_model, second_model = (
        language.train(df, max_rows=20, steps=5) for df in training_dfs
    )
    assert np.array_equal(first_model.filters, second_model.filters)


def test_empty_inputs(spark, network):
    untrained_model = language.train(spark.createDataFrame([], LABELLED_SCHEMA))
    assert language.predict_language(
        make_documents_df(spark, [(1, "word")]), untrained_model
    ).first()[2:] == ("und", 0)
    assert (
        language.predict_language(make_documents_df(spark, []), network).collect() == []
    )


def test_held_out_accuracy_on_sample_documents(spark, small_tables, sample_documents):
    rows = queries.predicted_languages(spark, small_tables).collect()
    assert len(rows) == len(sample_documents)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    is_correct = [
        row.lang_pred == sample_documents[row.doc_id].lang
        for row in rows
        if row.held_out
    ]
    assert np.mean(is_correct) >= 0.95
