"""Write pages to WARC 1.1 archives and read archives that may be corrupt.

Each task streams its files, keeping only one record and a few megabytes of buffer in memory.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, length, sha2, struct, unhex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairline.llm.frames import finish_pass, null_to_empty
from fairline.llm.salvage import CorruptRange, Record, recover_records
from fairline.llm.storage import list_files, new_file, create_output_dir, open_file
from fairline.operators.skew import skew_join

PAGE_ID_HEADER = "Fairline-Page-ID"
BATCH_BYTES = 1 << 22
ENTRY_SCHEMA = """
    file STRING, offset BIGINT, length BIGINT, record_type STRING, headers MAP<STRING, STRING>,
    http_head BINARY, payload BINARY, problem STRING
"""

_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# URI reserved characters, plus the percent sign used for escapes.
_URI_SAFE_CHARS = ":/?#[]@!$&'()*+,;=%"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to ``output_dir``.

    ``output_dir`` must be a new directory on shared storage. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the smallest id is written as a response and the others
    as revisit records. Rows that duplicate a response's id and payload are also responses. Null
    html is treated as empty, a null url becomes ``urn:page:<id>``, and null ids sort last.

    Each non-empty partition produces one file, with one gzip member per record. Returns each
    ``file`` and its number of ``records``.
    """
    create_output_dir(pages.sparkSession, output_dir)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id", "url", null_to_empty("html").cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    output_df = payloads.join(
        finish_pass(originals.drop("copies")), "content", "left"
    ).drop("content")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _serialize_record(warc_date, **row)
            for batch in batches
            for row in batch.to_pylist()
        )
        if first_record := next(records, None):
            filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
            count = 0
            with new_file(output_dir, filename) as archive:
                for record in chain([first_record], records):
                    archive.write(gzip.compress(record, compresslevel=4, mtime=0))
                    count += 1
            yield pa.record_batch(
                {"file": [f"{output_dir}/{filename}"], "records": [count]}
            )

    return finish_pass(
        output_df.mapInArrow(write_partition, "file string, records bigint")
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read valid records and corrupt ranges from plain or gzipped archives at or under ``path``.

    A record has ``record_type``, ``record_id``, an optional ``refers_to`` id, ``headers`` keyed by
    lowercase name, and its content block, which is split into ``http_head`` and ``payload`` for
    HTTP messages. A corrupt range has a ``problem`` naming the first check that failed. ``offset``
    and ``length`` locate each entry in its ``file``; entries inside a gzip member report those of
    the member. An empty file or directory produces no rows. See ``recover_records``.
    """
    schema = StructType.fromDDL(ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
            with open_file(file) as archive:
                for entry in recover_records(archive):
                    rows.append({"file": file} | _entry_to_row(entry))
                    buffered_bytes += 1024 + len(rows[-1].get("payload", b""))
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    headers = col("headers")
    id_columns = {
        "record_id": headers["warc-record-id"],
        "refers_to": headers["warc-refers-to"],
    }
    return (
        list_files(spark, path)
        .mapInArrow(read_partition, schema)
        .withColumns(id_columns)
    )


def salvage_archives(
    spark: SparkSession, path: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Read archives once into a new table at ``output_path``; return records and corrupt ranges."""
    entries = read_archives(spark, path).withColumn("quarantined", isnotnull("problem"))
    entries.write.parquet(output_path, partitionBy="quarantined")
    stored_df = spark.read.schema(entries.schema).parquet(output_path)
    corrupt_ranges = stored_df.where("quarantined").select(
        "file", "offset", "length", "problem"
    )
    return (
        stored_df.where("NOT quarantined").drop("quarantined", "problem"),
        corrupt_ranges,
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add ``original``, a struct of ``columns`` from the record referenced by ``refers_to``.

    The struct is null if there is no reference or the referenced record is missing. If several
    records share that ``record_id``, the smallest struct is used. ``records`` is scanned three
    times, so it should be materialized first.
    """
    join_key = col("record_id").alias("refers_to")
    originals = records.where("refers_to IS NULL").groupBy(join_key)
    originals = originals.agg(F.min(struct(*columns)).alias("original"))
    base_df = records.drop("original")
    revisits = skew_join(
        base_df.dropna(subset="refers_to"), originals, "refers_to", how="left"
    )
    return base_df.where("refers_to IS NULL").unionByName(
        revisits, allowMissingColumns=True
    )


def _serialize_record(
    warc_date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    digest = _digest(payload)
    is_revisit = original_id not in (None, page_id)
    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url or f"urn:page:{page_id}", safe=_URI_SAFE_CHARS),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
        PAGE_ID_HEADER: page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_lines.encode(), block)


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic id, so task retries and revisits in other files derive the same one."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'urn:page:{page_id}:{digest}').urn}>"


def _entry_to_row(entry: Record | CorruptRange) -> dict:
    location = {"offset": entry.offset, "length": entry.length}
    if isinstance(entry, CorruptRange):
        return location | {"problem": entry.problem}
    http_head, payload = None, entry.block
    if entry.headers.get("content-type", "").lower().startswith("application/http"):
        http_head, _, payload = entry.block.partition(b"\r\n\r\n")
    metadata = {"record_type": entry.headers["warc-type"], "headers": entry.headers}
    return location | metadata | {"http_head": http_head, "payload": payload}
