"""Tests for warehouse tables, the shared directory and views."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lit

from fairline.operators.ranking import with_global_row_number
from fairline.session import get_shared_dir
from fairline.sources.replay import split_by_arrival
from fairline.sources.views import view_name
from tests.builders import at, make_df, stop_at_rename
from tests.comparing import assert_rows_equal, collect_rows

SCHEMA = "amount bigint, day date"
MONDAY = date(2026, 7, 6)
TUESDAY = date(2026, 7, 7)


def add_up(df):
    return df.groupBy("day").agg(F.sum("amount").alias("amount"))


def test_log_keeps_history_and_ignores_duplicate_load_id(spark, warehouse):
    log = warehouse.log("bronze", "amounts", "amount bigint", "day")
    assert log.read().count() == 0
    for load_id in ("01", "1", "01"):
        log.append(make_df(spark, SCHEMA, [(1, MONDAY), (2, None)]), load_id)
    assert log.read().count() == 4
    assert_rows_equal(log.read_days([None]), [(2, "01", None), (2, "1", None)])


def test_failed_append_leaves_no_rows(spark, warehouse):
    log = warehouse.log("bronze", "amounts", "amount bigint")
    failing_df = spark.range(8).selectExpr(
        "IF(id = 7, raise_error('lost'), id) AS amount"
    )
    with pytest.raises(Exception, match="lost"):
        log.append(failing_df, "first")
    assert log.read().count() == 0
    log.append(spark.range(8).toDF("amount"), "first")
    assert log.read().count() == 8


def test_task_retries_during_write_do_not_drop_or_duplicate_rows(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost")

    flaky_df = spark.range(100, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    log = warehouse.log("bronze", "ids", "id bigint")
    log.append(flaky_df)
    assert_rows_equal(log.read().select("id"), spark.range(100))
    assert_rows_equal(
        with_global_row_number(flaky_df, ["id"]), list(enumerate(range(100), start=1))
    )


def test_table_supports_full_and_partition_overwrite(spark, warehouse):
    table = warehouse.table("gold", "amounts", SCHEMA, "day")
    table.replace(make_df(spark, SCHEMA, [(1, MONDAY), (2, TUESDAY)]))
    table.replace_partitions(make_df(spark, SCHEMA, [(3, TUESDAY)]))
    assert_rows_equal(table.read(), [(1, MONDAY), (3, TUESDAY)])
    table.replace(make_df(spark, SCHEMA, [(4, TUESDAY)]))
    assert_rows_equal(table.read(), [(4, TUESDAY)])


@pytest.mark.parametrize("partition_by", ["day", None])
def test_failed_overwrite_leaves_existing_table_readable(
    spark, warehouse, partition_by
):
    table = warehouse.table("gold", "amounts", SCHEMA, partition_by)
    table.replace(make_df(spark, SCHEMA, [(1, MONDAY)]))
    failing_df = spark.range(8).selectExpr(
        "IF(id = 7, raise_error('lost'), id) AS amount"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df.withColumn("day", lit(MONDAY)))
    assert_rows_equal(table.read(), [(1, MONDAY)])
    table.replace(make_df(spark, SCHEMA, [(2, TUESDAY)]))
    assert_rows_equal(table.read(), [(2, TUESDAY)])


@pytest.mark.parametrize("renames", range(6))
def test_interrupted_upsert_is_atomic_and_retries_are_idempotent(
    spark, warehouse, renames
):
    table = warehouse.table("gold", "amounts", SCHEMA, "day")
    before = [(1, MONDAY), (2, TUESDAY)]
    after = [(2, MONDAY), (4, TUESDAY)]
    batch_df = make_df(spark, SCHEMA, before)
    table.upsert(add_up, batch_df, "first")
    with stop_at_rename(renames):
        table.upsert(add_up, batch_df, "second")
    assert_rows_equal(table.read(), after if renames else before)
    for _ in range(2):
        table.upsert(add_up, batch_df, "second")
    assert_rows_equal(table.read(), after)


def test_indexed_log_lists_only_requested_partitions(spark, warehouse):
    unindexed_log = warehouse.log("silver", "amounts", "amount bigint", "day")
    unindexed_log.append(make_df(spark, SCHEMA, [(1, MONDAY)]))
    log = warehouse.log("silver", "amounts", "amount bigint", "day", indexed=True)
    log.append(make_df(spark, SCHEMA, [(2, MONDAY), (3, TUESDAY), (4, None)]))
    with stop_at_rename(0):
        log.append(make_df(spark, SCHEMA, [(5, MONDAY)]))
    assert_rows_equal(
        log.read_days([MONDAY, None]).select("amount"), [(1,), (2,), (4,)]
    )
    (input_file,) = log.read_days_from(TUESDAY).inputFiles()
    assert f"day={TUESDAY}" in input_file


def test_merge_clears_covered_partition_with_no_new_rows(spark, warehouse):
    table = warehouse.table("gold", "amounts", SCHEMA, "day")
    table.replace(make_df(spark, SCHEMA, [(1, TUESDAY)]))
    table.merge(table.read().withColumn("day", date_sub("day", 1)), covers=[TUESDAY])
    assert_rows_equal(table.read(), [(1, MONDAY)])


@pytest.mark.parametrize("name", ["", "..", "a/b", "_hidden"])
def test_path_rejects_unsafe_table_names(warehouse, name):
    with pytest.raises(ValueError):
        warehouse.path("gold", name)


def test_shared_dir_must_be_configured_on_a_cluster():
    def make_fake_session(conf: dict):
        context = SimpleNamespace(
            master="yarn", getCheckpointDir=str, setCheckpointDir=str
        )
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_dir(make_fake_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session({}))


def test_view_names():
    assert view_name("odds", " silver ") == "silver_odds"
    assert view_name("odds") == "main_odds"


def test_split_by_arrival_returns_each_row_once_in_arrival_order(spark):
    history_df = make_df(
        spark, "time timestamp_ntz", [(at(hour),) for hour in (9, 0, 3, 3, 6)]
    )
    hours = [
        sorted(t.hour for (t,) in collect_rows(batch))
        for batch in split_by_arrival(history_df, "time")
    ]
    assert hours == [[0], [3, 3], [6, 9]]
