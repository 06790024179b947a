"""DataFrame and Column helpers shared by several operators."""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    from_json,
    get,
    lit,
    make_valid_utf8,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from fairline.functions.columns import ColumnOrName
from fairline.session import materialize

SPANS_TYPE = "array<struct<start: int, end: int>>"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def document_key() -> Column:
    """Build the join key that identifies a document in intermediate tables.

    Both fields are non-null. The 64-bit ``check`` hash distinguishes texts with duplicate or null
    ids.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(-1))
    return struct(doc_id.alias("id"), xxhash64("doc_id", "text").alias("check"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_results(
    docs_df: DataFrame,
    results_df: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join per-document results and add the columns returned by ``build_columns``.

    ``build_columns`` receives the matching result as a struct, which is null for unmatched
    documents. ``results_df`` must have at most one row per ``document``, a ``document_key``. It is
    never broadcast, because it grows with the corpus and its file size understates its memory use.
    """
    key_col = unique_column_name(docs_df, "_document")
    result_col = unique_column_name(docs_df, "_found")
    value_cols = [name for name in results_df.columns if name != "document"]
    lookup_df = results_df.select(
        col("document").alias(key_col), struct(*value_cols).alias(result_col)
    )
    joined_df = docs_df.withColumn(key_col, document_key()).join(
        lookup_df.hint("shuffle_hash"), key_col, "left"
    )
    return joined_df.withColumns(build_columns(col(result_col))).drop(
        key_col, result_col
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of ``struct_col`` as a top-level column."""
    temp_col = unique_column_name(df, "_fields")
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once even if a per-element lambda uses it."""
    return transform(array(value), func)[0]


def long_array_literal(values: Iterable[int]) -> Column:
    """Build a constant bigint array that is a single query plan node regardless of its length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def merge_spans() -> Column:
    """Aggregate a document's ``start`` and ``end`` rows into sorted, merged intervals.

    Spans are deduplicated, so their count is bounded by the text length even when the document
    has many duplicate rows.
    """

    def sort_endpoints(spans: Column) -> Column:
        starts = transform(spans, lambda span: shiftright(span, 32))
        ends = transform(spans, lambda span: span.bitwiseAND(0xFFFFFFFF))
        return array(sort_array(starts), sort_array(ends))

    def merge_intervals(endpoints: Column) -> Column:
        starts, ends = endpoints[0], endpoints[1]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)

    packed_span = shiftleft(col("start").cast("bigint"), 32) + col("end")
    return bind_once(
        bind_once(collect_set(packed_span), sort_endpoints), merge_intervals
    )


def spans_or_empty(spans: Column) -> Column:
    """Replace a null span array with an empty array."""
    return coalesce(spans, array().cast(SPANS_TYPE))


def total_span_length(spans: ColumnOrName) -> Column:
    """Sum the lengths of non-overlapping spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )


def finish_pass(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and have Spark clean up its upstream shuffle files.

    A multi-pass job then needs only enough local disk for its largest pass, not for all passes.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
