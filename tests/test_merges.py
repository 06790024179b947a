"""Test that incrementally merged tables match a full rebuild, regardless of batch boundaries."""

import random

from fairline.analytics.lines import price_intervals
from fairline.jobs import merges
from fairline.jobs.build import mart_table
from fairline.jobs.exports import without_replays
from fairline.models.mart import mart_from_bronze
from tests.builders import (
    at,
    make_df,
    make_market,
    make_markets_df,
    make_odds_df,
    make_bookmaker,
    race,
)
from tests.comparing import assert_rows_equal


def test_mart_merge_rewrites_only_partitions_with_late_rows(spark, warehouse):
    bookmaker = make_bookmaker(outrights={"Peru": 2.0, "Chile": 2.0})
    events = make_odds_df(spark, race(at(day=1), bookmaker), race(at(day=2), bookmaker))
    on_time_rows = [make_market(at(day=day), "Peru", 0.4) for day in (1, 2)]
    table = mart_table(warehouse)
    table.replace(mart_from_bronze(events, make_markets_df(spark, *on_time_rows)))
    files_before = set(table.read().inputFiles())

    markets = make_markets_df(
        spark, *on_time_rows, make_market(at(day=1), "Peru", 0.2, loaded_at=at(day=9))
    )
    for _ in range(2):
        assert merges.merge_mart(warehouse, events, markets, at(day=5)) == [
            at(day=1).date()
        ]
        assert_rows_equal(table.read(), mart_from_bronze(events, markets))
    (unchanged_file,) = files_before & set(table.read().inputFiles())
    assert "2026-07-02" in unchanged_file


def test_catalog_upsert_keeps_latest_values_and_all_markets(spark, warehouse):
    single_snapshot_market = make_market(at(), "Oman", 0.1, market_id=2)
    initial_df = make_markets_df(
        spark, make_market(at(day=5), "Peru", 0.5), single_snapshot_market
    )
    late_df = make_markets_df(
        spark, make_market(at(day=2), "Peru", 0.2, volume_num=7.0, loaded_at=at(day=9))
    )
    for batch_df in (initial_df, late_df, late_df):
        merges.merge_market_catalog(warehouse, batch_df)
    catalog = merges.market_catalog(warehouse).read()
    assert_rows_equal(
        catalog.select("market_id", "first_seen", "last_seen", "volume_num"),
        [(1, at(day=2), at(day=5), None), (2, at(), at(), None)],
    )


def test_catalog_upsert_does_not_rewrite_files_of_other_markets(spark, warehouse):
    def merge_and_list_files(*snapshots: tuple) -> set[str]:
        rows = (
            make_market(at(day=day), "Peru", 0.4, market_id=market_id)
            for market_id, day in snapshots
        )
        merges.merge_market_catalog(warehouse, make_markets_df(spark, *rows))
        return set(merges.market_catalog(warehouse).read().inputFiles())

    files_before = merge_and_list_files((1, 1), (2, 2), (3, 3))
    files_after = merge_and_list_files((3, 4))
    assert (
        len(files_before) == len(files_after) == 3
        and len(files_before & files_after) == 2
    )


def make_odds_response(time, price, event_id="race"):
    return race(time, make_bookmaker(outrights={"Peru": price}), event_id=event_id)


def merge_loads(warehouse, *batches):
    history = []
    for batch in batches:
        history += batch
        dfs = (make_odds_df(warehouse.spark, *rows) for rows in (batch, history))
        merges.merge_price_intervals(warehouse, *dfs)
    return merges.interval_table(warehouse).read().drop("pieces", "shelf")


def test_late_quote_splits_an_interval_and_moves_a_boundary(warehouse):
    initial_batch = [make_odds_response(at(day=day), 2.0) for day in (1, 2, 4)] + [
        make_odds_response(at(day=8), 5.0)
    ]
    late_batch = [
        make_odds_response(at(day=3), 3.0),
        make_odds_response(at(day=6), 5.0),
    ]
    expected = [
        (at(day=1), at(day=3), 2.0, 2),
        (at(day=3), at(day=4), 3.0, 1),
        (at(day=4), at(day=6), 2.0, 1),
        (at(day=6), None, 5.0, 2),
    ]
    merged_df = merge_loads(warehouse, initial_batch, late_batch, late_batch)
    assert_rows_equal(
        merged_df.select("valid_from", "valid_to", "decimal_odds", "snapshots"),
        expected,
    )
    assert_rows_equal(
        merges.prices_at(warehouse, [at(day=3)] * 2).select("decimal_odds"), [(3.0,)]
    )


def test_late_quote_rewrites_only_the_partition_of_its_interval(spark, warehouse):
    history = [make_odds_response(at(day=day), 1.0 + day) for day in range(1, 7)] + [
        make_odds_response(at(), 2.0, "over")
    ]
    late_row = make_odds_response(at(9, day=2), 3.0)
    files_before = set(merge_loads(warehouse, history).inputFiles())
    dfs = make_odds_df(spark, late_row), make_odds_df(spark, late_row, *history)
    merges.merge_price_intervals(warehouse, *dfs)
    (rewritten_file,) = files_before - set(
        merges.interval_table(warehouse).read().inputFiles()
    )
    assert len(files_before) == 7 and "closed-2026-07-03" in rewritten_file


def test_intervals_are_independent_of_batch_boundaries(spark, warehouse):
    rng = random.Random(1)
    rows = [
        make_odds_response(
            at(rng.randrange(200) / 4), rng.choice([2.0] * 5 + [3.0, 1.0]), event_id
        )
        for event_id in "a" * 150 + "b" * 10 + "c"
    ]
    rows.sort(key=lambda row: row["snapshot_ts"].timestamp() + rng.uniform(0, 30_000))
    merged_df = merge_loads(warehouse, rows[:50], rows[50:100], rows[100:])
    assert_rows_equal(
        merged_df, price_intervals(make_odds_df(spark, *rows)).drop("pieces")
    )


def test_record_alerts_is_idempotent(spark, warehouse):
    alerts = [
        ("Cup", "book", "peru", at(day=day).date(), day, 0.1, 0.05) for day in (1, 2)
    ]
    for batch in (alerts[:1], alerts, alerts):
        merges.record_alerts(warehouse, make_df(spark, merges.ALERT_SCHEMA, batch))
    assert_rows_equal(merges.alert_history_table(warehouse).read(), alerts)
    assert_rows_equal(
        merges.alert_notification_log(warehouse).read().drop("load_id"), alerts
    )


def test_late_data_replaces_alert_in_history_but_not_in_notification_log(
    spark, warehouse
):
    original_alert, backdated_alert = (
        ("Cup", "book", "peru", at(day=day).date(), 1, 0.1, 0.05) for day in (5, 4)
    )
    for alert in (original_alert, backdated_alert):
        merges.record_alerts(warehouse, make_df(spark, merges.ALERT_SCHEMA, [alert]))
    assert_rows_equal(merges.alert_history_table(warehouse).read(), [backdated_alert])
    assert_rows_equal(
        merges.alert_notification_log(warehouse).read().drop("load_id"),
        [original_alert, backdated_alert],
    )


def test_deduplication_ignores_only_load_metadata(spark):
    rows = [race(at()), race(at(), loaded_at=at(day=3)), race(at(), bookmakers=None)]
    deduplicated_df = without_replays(make_odds_df(spark, *rows)).select(
        "bookmakers", "loaded_at", "copies"
    )
    assert_rows_equal(deduplicated_df, [([], at(), 2), (None, at(), 1)])
