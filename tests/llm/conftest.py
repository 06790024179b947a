import pytest
import tiktoken

from fairline.llm.bpe import Vocabulary
from fairline.llm.tables import read_vocabulary

TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.fixture
def as_if_large(configure) -> None:
    """Simulate large tables by disabling auto-broadcast joins and lowering the AQE skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        }
    )


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return read_vocabulary()


@pytest.fixture(scope="session")
def tiktoken_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=TOKENIZER_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="session")
def sample_documents(spark, small_tables) -> dict:
    rows = spark.read.parquet(f"{small_tables}/documents.parquet").collect()
    return {row.doc_id: row for row in rows}
