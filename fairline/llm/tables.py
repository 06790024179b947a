"""Readers for the input datasets of the text operators."""

import os

from pyspark.sql import DataFrame, SparkSession

from fairline.llm.bpe import Vocabulary

RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents.parquet`` (doc_id, text, lang, source, n_chars)."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """``pages.parquet``: page_id, url and html."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``benchmark.parquet`` (item_id, text), the test items to exclude from training data."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level BPE ranks from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {RANKS_FILE}")
    return Vocabulary.read(os.path.join(tokenizer_dir, RANKS_FILE))
