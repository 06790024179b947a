"""Normalize nested rows into parent and child tables, and check their referential integrity."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    least,
    lit,
    posexplode,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
)
from pyspark.sql.types import ArrayType, StructType

from fairline.operators.copies import aggregate_duplicates
from fairline.operators.ranking import union_by_name
from fairline.session import materialize

DUPLICATES_PER_TASK = 10_000

MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def with_row_ids(
    df: DataFrame, duplicates_per_task: int = DUPLICATES_PER_TASK
) -> DataFrame:
    """Add a unique ``row_id`` made of a content hash and a sequence number among duplicates.

    IDs are independent of row order and partitioning. Each distinct row is materialized once with
    its duplicate count, then exploded back out. Heavily duplicated rows are split across tasks.
    """
    row_json = to_json(struct(*df.columns), MICROSECOND_TIMESTAMP_OPTIONS)
    counts_df = aggregate_duplicates(df, df.columns, count("*").alias("_copies"))
    distinct_df = materialize(
        counts_df.withColumn("_digest", substring(sha2(row_json, 256), 1, 32))
    )
    chunk_starts = explode(sequence(lit(1), "_copies", lit(duplicates_per_task)))
    chunks_df = distinct_df.filter(col("_copies") > duplicates_per_task).withColumn(
        "_from", chunk_starts
    )
    num_partitions = df.sparkSession.sparkContext.defaultParallelism
    overflow_df = chunks_df.filter("_from > 1").repartition(
        num_partitions, "_digest", "_from"
    )
    sequence_numbers = sequence(
        "_from", least("_copies", col("_from") + (duplicates_per_task - 1))
    )
    return (
        union_by_name([distinct_df.withColumn("_from", lit(1)), overflow_df])
        .withColumn("_number", explode(sequence_numbers))
        .select(concat_ws("-", "_digest", "_number").alias("row_id"), *df.columns)
    )


def normalize_nested(
    df: DataFrame, table_name: str, carry: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Split every array of structs, at any depth, into a table named ``parent__field``.

    Each table has a ``row_id`` and the remaining fields of its level. Child tables also have
    ``parent_id``, a zero-based ``list_idx`` and the top-level columns listed in ``carry``. Parent
    tables precede their children in the result.
    """
    return _split_level(with_row_ids(df), table_name, carry)


def _split_level(
    df: DataFrame, table_name: str, carry: Sequence[str]
) -> dict[str, DataFrame]:
    nested_fields = [
        field.name
        for field in df.schema
        if isinstance(field.dataType, ArrayType)
        and isinstance(field.dataType.elementType, StructType)
    ]
    tables = {table_name: df.drop(*nested_fields)}
    for field in nested_fields:
        exploded_df = df.select(
            "row_id", *carry, posexplode(field).alias("list_idx", "_entry")
        )
        child_df = exploded_df.select(
            concat_ws(".", "row_id", "list_idx").alias("row_id"),
            col("row_id").alias("parent_id"),
            "list_idx",
            *carry,
            "_entry.*",
        )
        tables |= _split_level(child_df, f"{table_name}__{field}", carry)
    return tables


def find_integrity_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find rows that inner joins would drop from a chain of tables ordered from parent to child.

    A row is an ``orphan`` if its ``parent_id`` matches no ``row_id`` in the parent table, and
    ``childless`` if no row in the child table references it. Only adjacent tables are compared.
    """

    def build_report(df: DataFrame, table_name: str, problem: str) -> DataFrame:
        table_name_col = lit(table_name).alias("table_name")
        return df.select(table_name_col, "row_id", lit(problem).alias("problem"))

    violations = []
    for (parent_name, parent_df), (child_name, child_df) in pairwise(tables.items()):
        parent_ids = parent_df.selectExpr("row_id AS parent_id")
        referenced_ids = child_df.selectExpr("parent_id AS row_id").distinct()
        violations += [
            build_report(
                child_df.join(parent_ids, "parent_id", "left_anti"),
                child_name,
                "orphan",
            ),
            build_report(
                parent_df.join(referenced_ids, "row_id", "left_anti"),
                parent_name,
                "childless",
            ),
        ]
    return union_by_name(violations)
