"""Queries that each apply one operator to a full table, reporting large outputs as digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    raise_error,
    sha2,
    split,
    substring_index,
)

from fairline.llm import bpe, language, sharding, simhash, substrings, templates, warc
from fairline.llm.decontamination import mark_contamination
from fairline.llm.frames import total_span_length, null_to_empty
from fairline.llm.tables import (
    read_benchmark,
    read_documents,
    read_pages,
    read_vocabulary,
)
from fairline.session import materialize, new_scratch_path

NUM_SHARDS = 8

# DuckDB equivalent of ``archived_pages``. Every five hex digits map to four base32 characters.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS digest,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(digest, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) & 31)
        ]
        FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads
"""


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write documents to eight shards; report each one's location and its shard with nine shards."""
    sharded_df = sharding.assign_shards(
        read_documents(spark, sf_dir), sharding.equal_weights(NUM_SHARDS)
    )
    text_bytes = null_to_empty("text").cast("binary")
    return sharding.write_shards(sharded_df, new_scratch_path(spark)).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key("doc_id", sharding.equal_weights(NUM_SHARDS + 1)).alias(
            "grown_shard"
        ),
    )


def benchmark_overlaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document overlaps a benchmark item, and by how many words."""
    marked_df = mark_contamination(
        read_documents(spark, sf_dir), read_benchmark(spark, sf_dir)
    )
    return marked_df.select(
        "doc_id",
        "contaminated",
        _array_size_or_zero("overlaps").alias("n_overlaps"),
        total_span_length("overlaps").alias("overlap_words"),
        "first_item",
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove every repeated 200-byte substring and summarize what remains of each document."""
    return substrings.remove_repeats(read_documents(spark, sf_dir)).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        total_span_length("repeats").alias("n_removed"),
        _array_size_or_zero("repeats").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def template_free_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template occurs in ten or more texts from each document."""
    docs_df = read_documents(spark, sf_dir).withColumn(
        "n_lines", _array_size_or_zero(split("text", "\n"))
    )
    return templates.drop_recurring_lines(docs_df).select(
        "doc_id",
        "text",
        "n_lines",
        _array_size_or_zero("dropped_lines").alias("n_dropped"),
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and report each record's metadata."""
    archive_dir = new_scratch_path(spark)
    warc.write_archives(read_pages(spark, sf_dir), archive_dir)
    headers = col("headers")
    corrupt_record_error = raise_error(concat_ws(": ", "file", "problem"))
    records_df = warc.read_archives(spark, archive_dir).select(
        headers[warc.PAGE_ID_HEADER.lower()].cast("bigint").alias("page_id"),
        "record_id",
        "refers_to",
        substring_index(headers["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        length("payload").cast("bigint").alias("stored_bytes"),
        coalesce("record_type", corrupt_record_error).alias("record_type"),
    )
    return warc.resolve_revisits(
        materialize(records_df), "page_id", "stored_bytes"
    ).select(
        "page_id",
        coalesce("original.stored_bytes", "stored_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode every document, and report digests of the token ids and decoded bytes."""
    return encode_and_decode(read_documents(spark, sf_dir), read_vocabulary()).drop(
        "token_ids"
    )


def encode_and_decode(docs_df: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Return each document's token ids, token count, and digests of the ids and decoded bytes."""
    return bpe.encode(docs_df, vocabulary, round_trip=True).select(
        "doc_id",
        _array_size_or_zero("token_ids").alias("n_tokens"),
        sha2(array_join("token_ids", " "), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of three.
    """
    marked_df = simhash.mark_near_duplicates(read_documents(spark, sf_dir))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return marked_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, holding a third of the documents out of training."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs_df = read_documents(spark, sf_dir).withColumn("held_out", is_held_out)
    model = language.train(docs_df.filter("NOT held_out"))
    return language.predict_language(docs_df, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _array_size_or_zero(array_col: Column | str) -> Column:
    return coalesce(array_size(array_col), lit(0)).cast("bigint")
