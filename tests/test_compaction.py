"""Tests that bronze compaction preserves every row across interruptions and later jobs."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import current_date, lit, to_date

from fairline.jobs import compaction, ingest
from fairline.jobs.build import mart_table, read_bronze
from fairline.models.mart import mart_from_bronze
from fairline.plans import ingestion
from fairline.sources.feeds import MARKETS, ODDS
from fairline.streaming.divergence import update_mart
from tests.builders import (
    at,
    make_market,
    make_markets_df,
    make_odds_df,
    make_bookmaker,
    race,
    stop_at_rename,
)
from tests.comparing import assert_rows_equal, collect_rows, run_sql


def append(table, days: list[int], **extra_columns) -> None:
    df = make_markets_df(
        table.spark, *(make_market(at(day=day), "Peru", 0.4) for day in days)
    )
    literals = {name: lit(value) for name, value in extra_columns.items()}
    table.append(
        df.withColumns({"snapshot_date": to_date("snapshot_ts"), **literals}).coalesce(
            1
        )
    )


def test_only_partitions_with_multiple_small_files_are_rewritten(warehouse):
    table = ingest.bronze(warehouse, MARKETS)
    append(table, [1, 1, 2])
    append(table, [1], undeclared="kept")
    rows_before = collect_rows(table.read_all_columns().drop("load_id"))
    files_before = set(table.read().inputFiles())
    assert compaction.compact_bronze(warehouse) == {
        "bookmaker_odds": [],
        "prediction_markets": [at(day=1).date()],
    }
    assert_rows_equal(
        table.read_all_columns().drop("load_id", "origin_load_id"), rows_before
    )
    files_after = set(table.read().inputFiles())
    assert len(files_after) == 2 and len(files_after & files_before) == 1
    assert compaction.compact(table) == []

    append(table, [1])
    assert compaction.compact(table) == [at(day=1).date()]
    assert table.read().count() == 5 and len(table.read().inputFiles()) == 2


def test_large_partition_compacts_to_multiple_files_idempotently(spark, warehouse):
    table = warehouse.log("bronze", "ids", "id bigint", "snapshot_date")
    table.append(
        spark.range(12_000, numPartitions=12).withColumn(
            "snapshot_date", current_date()
        )
    )
    target_bytes = (
        compaction.list_data_files(table).agg(F.sum("length")).first()[0] // 3
    )
    assert (
        len(compaction.compact(table, target_bytes)) == 1
        and len(table.read().inputFiles()) == 3
    )
    assert compaction.compact(table, target_bytes) == []
    assert_rows_equal(table.read().select("id"), spark.range(12_000))


def test_compaction_does_not_shuffle_or_sort(warehouse, written_plans):
    table = ingest.bronze(warehouse, MARKETS)
    append(table, [1, 2])
    append(table, [1, 2])
    assert len(compaction.compact(table)) == len(table.read().inputFiles()) == 2
    assert written_plans and not any(
        "Exchange" in p or "Sort" in p for p in written_plans
    )


@pytest.mark.parametrize("renames", range(5))
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(warehouse, renames):
    table = ingest.bronze(warehouse, MARKETS)
    append(table, [1, 2])
    append(table, [1])
    with stop_at_rename(renames):
        compaction.compact(table)
    assert table.read().count() == 3
    compaction.compact(table)
    assert table.read().count() == 3 and len(table.read().inputFiles()) == 2


def test_compaction_rejects_output_that_differs_from_source_rows(
    warehouse, monkeypatch
):
    table = ingest.bronze(warehouse, MARKETS)
    append(table, [1])
    append(table, [1])
    overrides = {"slug": lit("changed")}
    monkeypatch.setattr(
        compaction, "_one_task_per_file", lambda df, *_: df.withColumns(overrides)
    )
    with pytest.raises(RuntimeError, match="other rows"):
        compaction.compact(table)
    assert_rows_equal(table.read().select("slug"), [(None,), (None,)])


def test_stream_counts_compacted_rows_once(spark, warehouse):
    def load_price(price: float) -> None:
        ingest.append_bronze(
            warehouse, MARKETS, make_markets_df(spark, make_market(at(), "Peru", price))
        )

    event = race(at(), make_bookmaker(outrights={"Peru": 2.0}))
    ingest.append_bronze(warehouse, ODDS, make_odds_df(spark, event))
    load_price(0.2)
    update_mart(warehouse)
    load_price(0.8)
    compaction.compact_bronze(warehouse)
    update_mart(warehouse)
    assert mart_table(warehouse).read().first().polymarket_prob == 0.5
    assert_rows_equal(
        mart_table(warehouse).read(), mart_from_bronze(*read_bronze(warehouse))
    )


def test_compaction_report_matches_sample_table_counts(spark, small_tables):
    sql_template = """
        SELECT '{0}', snapshot_ts::DATE, count(*), count(DISTINCT snapshot_ts), count(DISTINCT {1}),
            count(DISTINCT time_bucket(INTERVAL 12 HOUR, loaded_at)), 1
        FROM {0} GROUP BY 2
    """
    sql = " UNION ALL ".join(
        sql_template.format(f.bronze_table, f.id_column) for f in (ODDS, MARKETS)
    )
    report = ingestion.bronze_compaction(spark, small_tables).filter(
        "files_before >= loads"
    )
    assert_rows_equal(report.drop("files_before"), run_sql(small_tables, sql))
