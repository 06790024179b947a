"""Documents with duplicate or null IDs must each get their own result, even if hashes collide."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    regexp_replace,
    sha2,
    size,
    sort_array,
)

from fairline.llm.decontamination import decontaminate
from fairline.llm.simhash import mark_near_duplicates
from fairline.llm.substrings import remove_repeats
from tests.llm.samples import make_documents_df


@pytest.fixture(scope="module")
def lookalikes(spark) -> list[str]:
    """Return two unrelated synthetic 16-word texts whose 32-bit hashes collide."""
    text_col = regexp_replace(sha2(col("id").cast("string"), 256), "(.{4})", "$1 ")
    texts_df = spark.range(200_000).select(text_col.alias("text"))
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        sort_array(collect_list("text")).alias("texts")
    )
    return hash_groups_df.filter(size("texts") == 2).agg(F.min("texts")).first()[0]


def test_decontaminate_keeps_clean_document_on_hash_collision(spark, lookalikes):
    contaminated_text, clean_text = lookalikes
    benchmark_df = spark.createDataFrame(
        [(1, contaminated_text)], "item_id bigint, text string"
    ).coalesce(1)
    clean_df = decontaminate(
        make_documents_df(spark, [(None, contaminated_text), (None, clean_text)]),
        benchmark_df,
    )
    assert [row.text for row in clean_df.collect()] == [clean_text]


def test_remove_repeats_keeps_unique_text_on_hash_collision(spark, lookalikes):
    duplicate_text, unique_text = lookalikes
    deduplicated_df = remove_repeats(
        make_documents_df(
            spark, [(None, duplicate_text), (None, unique_text), (1, duplicate_text)]
        ),
        length=20,
    )
    assert sorted(bytes(row.kept).decode() for row in deduplicated_df.collect()) == [
        "",
        "",
        unique_text,
    ]


def test_each_document_has_one_fingerprint(spark, lookalikes):
    marked_df = mark_near_duplicates(
        make_documents_df(spark, [(None, text) for text in lookalikes])
    )
    assert sorted(row.text for row in marked_df.collect()) == lookalikes
