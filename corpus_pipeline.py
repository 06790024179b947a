"""Five-stage pipeline that turns raw documents into token ids for training.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, and each returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct

from fairline.llm import decontamination, language, simhash, templates
from fairline.llm.frames import finish_pass
from fairline.llm.queries import encode_and_decode
from fairline.llm.tables import read_benchmark, read_documents, read_vocabulary


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on rows with ``lang`` and keep confidently classified documents.

    Texts that are null or contain no letters are dropped. The result is empty if no row is labelled.
    """
    return language.filter_by_language_score(docs, language.train(docs))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents, and recompute ``n_chars``.

    All rows are kept, even if their text ends up empty. A null text has null ``n_chars``.
    """
    packed = docs.select(
        "doc_id", "text", struct("*").withField("text", lit("")).alias("row")
    )
    row = col("row").withField("text", col("text"))
    row = row.withField("n_chars", length("text").cast("bigint"))
    return (
        templates.drop_recurring_lines(packed).select(row.alias("row")).select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates with SimHash, keeping the first document of each cluster.

    Documents are linked when the hashes of their 3-word shingles are within Hamming distance 3.
    Duplicate rows form one cluster, as do all texts that are null or contain no words.
    """
    return simhash.drop_near_duplicates(docs, shingle=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap a benchmark item. Null and short texts are kept."""
    return decontamination.decontaminate(docs, read_benchmark(spark, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text.

    Null text is treated as empty.
    """
    return encode_and_decode(docs, read_vocabulary())


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, writing each result as Parquet to the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = finish_pass(stage(spark, docs, sf_dir))
    return docs
