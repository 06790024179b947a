import gzip
import random
import tracemalloc
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from fairline.llm import queries
from fairline.llm.salvage import PIECE_BYTES, CorruptRange, Record, recover_records
from fairline.llm.warc import (
    read_archives,
    salvage_archives,
    resolve_revisits,
    write_archives,
)
from tests.comparing import assert_tables_equal, connect
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    with_task_failures,
    get_executed_plan,
    generate_text,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


# All archives in this module are synthetic, and the tests corrupt them intentionally.
def record(block: bytes, extra_headers: bytes = b"") -> bytes:
    headers = b"WARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Date: 2026-01-01T00:00Z\r\n"
    headers += extra_headers + b"Content-Length: %d\r\n" % len(block)
    return b"WARC/1.0\r\n%b\r\n%b\r\n\r\n" % (headers, block)


def read_entries(data: bytes) -> list:
    return list(recover_records(pa.BufferReader(data)))


def corrupt_byte(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 0x55]) + data[offset + 1 :]


@pytest.mark.parametrize(
    "damaged, problem",
    [
        (b"junk" * 9000, "no version line"),
        (record(b"two")[:-6], "record cut off or of another length"),
        (
            record(b"two").replace(b": 3", b": 99999"),
            "record cut off or of another length",
        ),
        (record(b"two").replace(b"Length: 3", b"Length: -3"), "malformed header"),
        (record(b"two")[:55], "malformed header"),
        (record(b"two", b"WARC-Block-Digest: sha1:AAAA\r\n"), "block digest differs"),
        (corrupt_byte(gzip.compress(record(b"two")), 40), "gzip member corrupt"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
@pytest.mark.parametrize("store", [bytes, gzip.compress])
def test_recovers_records_after_corrupt_range(damaged, problem, store):
    first = store(record(b"one"))
    last = store(record(b"three"))
    before, corrupt_range, after = read_entries(first + damaged + last)
    assert (before.block, after.block) == (b"one", b"three")
    assert corrupt_range == CorruptRange(len(first), len(damaged), problem)


def test_corrupt_byte_or_truncation_loses_at_most_one_gzip_member():
    blocks = [generate_text(i, 12).encode() for i in range(3)]
    members = [gzip.compress(record(block)) for block in blocks]
    archive = b"".join(members)
    corrupt_archives = [corrupt_byte(archive, offset) for offset in range(len(archive))]
    corrupt_archives += [
        members[0] + members[1][:offset] + members[2]
        for offset in range(len(members[1]))
    ]
    for data in corrupt_archives:
        entries = read_entries(data)
        recovered_blocks = [
            entry.block for entry in entries if isinstance(entry, Record)
        ]
        assert len(recovered_blocks) >= 2 and set(recovered_blocks) <= set(blocks)
        assert sum(entry.length for entry in entries) == len(data)


def test_valid_edge_cases_are_not_reported_as_corrupt():
    nested = record(
        record(b"inner") + gzip.compress(b"x"), b"Note: a\r\n\tb\r\nnote: c\r\n"
    )
    outer, empty = read_entries(gzip.compress(nested + record(b"")))
    assert (outer.headers["note"], empty.block) == ("a b, c", b"")
    assert read_entries(b"") == []


def test_single_member_gzip_archive_is_streamed():
    rng = random.Random(0)
    blocks = [rng.randbytes(5000) * rng.randint(1, 40) for _ in range(1200)]
    raw_records = [record(block) for block in blocks]
    raw_records[600] = record(b"two").replace(b": 3", b": 30000000")
    archive = pa.BufferReader(gzip.compress(b"".join(raw_records), compresslevel=1))
    tracemalloc.start()
    checksums = [
        zlib.crc32(e.block) if isinstance(e, Record) else None
        for e in recover_records(archive)
    ]
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert checksums == [
        None if i == 600 else zlib.crc32(block) for i, block in enumerate(blocks)
    ]
    assert peak_memory < sum(map(len, raw_records)) / 3


def test_record_can_span_multiple_chunks_of_gzip_member():
    blocks = [b"one", random.Random(0).randbytes(3 * PIECE_BYTES), b"three"]
    members = [
        gzip.compress(data, compresslevel=0) for data in (b"", *map(record, blocks))
    ]
    assert [entry.block for entry in read_entries(b"".join(members))] == blocks


def test_corrupt_ranges_are_reported_separately_from_records(spark, tmp_path):
    archive_dir = tmp_path / "crawl 1%"
    archive_dir.mkdir()
    member = gzip.compress(record(b"one"))
    (archive_dir / "a.warc.gz").write_bytes(member + member[:30])
    (archive_dir / "b.warc").write_bytes(b"??" + record(b"two"))
    (archive_dir / "empty.warc").touch()
    records_df, corrupt_ranges_df = salvage_archives(
        spark, str(archive_dir), str(tmp_path / "read")
    )
    assert sorted(row.payload for row in records_df.collect()) == [b"one", b"two"]
    expected = [(len(member), 30, "gzip member cut off"), (0, 2, "no version line")]
    assert [row[1:] for row in sorted(corrupt_ranges_df.collect())] == expected


def test_edge_case_pages_round_trip(spark, tmp_path):
    long_text = generate_text(1, 400_000, "cc")
    cases = [
        ((3, "http://example.org/ü b\r\nX: 1", "same\r\n\r\ntext"), "revisit", b""),
        ((2, None, "same\r\n\r\ntext"), "response", b"same\r\n\r\ntext"),
        ((None, "http://example.org", "same\r\n\r\ntext"), "revisit", b""),
        ((4, "", None), "response", b""),
        ((5, "", ""), "response", b""),
        ((6, "", long_text), "response", long_text.encode()),
        ((6, "", long_text), "response", long_text.encode()),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame([case[0] for case in cases], PAGE_SCHEMA), "payload"
    )
    archive_dir = str(tmp_path / "archives")
    assert sum(
        row.records for row in write_archives(pages_df, archive_dir, 1).collect()
    ) == len(cases)
    rows = read_archives(spark, archive_dir).collect()
    actual = [
        (str(r.headers.get("fairline-page-id")), r.record_type, r.payload) for r in rows
    ]
    assert Counter(actual) == Counter((str(page[0]), *rest) for page, *rest in cases)
    headers_by_page_id = {
        row.headers.get("fairline-page-id"): row.headers for row in rows
    }
    assert (
        headers_by_page_id["3"]["warc-refers-to"]
        == headers_by_page_id["2"]["warc-record-id"]
    )
    assert (
        headers_by_page_id["3"]["warc-target-uri"]
        == "http://example.org/%C3%BC%20b%0D%0AX:%201"
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, archive_dir)


def test_resolve_revisits_joins_originals_and_splits_skewed_key(spark, as_if_large):
    rows = [("a", None, 1), ("a", None, 2), ("b", "lost", 3), (None, None, 4)]
    rows += [(f"copy {i}", "a", 0) for i in range(3000)]
    records_df = spark.createDataFrame(
        rows, "record_id string, refers_to string, size int"
    )
    resolved_df = resolve_revisits(
        with_conflicting_columns(records_df, "original"), "size"
    )
    assert "skew=true" in get_executed_plan(resolved_df)
    actual = resolved_df.collect()
    assert_clashing_columns_preserved(actual)
    expected = {(None, None): 3, ("lost", None): 1, ("a", (1,)): 3000}
    assert Counter((row.refers_to, row.original) for row in actual) == expected


def test_task_retries_leave_no_partial_or_duplicate_archives(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(i, "", generate_text(i % 40, 9)) for i in range(50)], PAGE_SCHEMA
    ).coalesce(2)
    write_archives(with_task_failures(pages_df), str(tmp_path / "archives"))
    type_counts_df = (
        read_archives(spark, str(tmp_path / "archives")).groupBy("record_type").count()
    )
    assert dict(type_counts_df.collect()) == {"response": 40, "revisit": 10}


@pytest.mark.parametrize("htmls", [[], ["é", "b", "é", None, "", "é"]])
def test_report_matches_reference_sql(spark, tmp_path, htmls):
    rows = [(9 - i, "http://example.org", html) for i, html in enumerate(htmls)]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    with connect(str(tmp_path)) as connection:
        connection.read_parquet(f"{tmp_path}/pages.parquet/*.parquet").create_view(
            "pages"
        )
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert_tables_equal(queries.archived_pages(spark, str(tmp_path)), expected)
