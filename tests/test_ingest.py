"""Tests for the ingest, build and refresh jobs. All responses, valid or malformed, are synthetic."""

import json
from datetime import datetime

from pyspark.sql.functions import to_json

from fairline.analytics import monitoring
from fairline.jobs import build, ingest
from fairline.jobs.refresh import refresh
from fairline.sources import evolution
from fairline.sources.bodies import read_body_files
from fairline.sources.feeds import MARKETS, ODDS, with_snapshot_metadata
from tests.builders import (
    WINNER_SPORT_KEY,
    at,
    make_df,
    make_market_element,
    make_bookmaker,
    make_response,
)
from tests.comparing import assert_rows_equal, collect_rows

EVENT = {
    "id": "race",
    "bookmakers": [make_bookmaker(outrights={"Perú": 2, "Chile": 2.0})],
}


def land_responses(warehouse, feed, *responses):
    ingest.land(
        warehouse, feed, make_df(warehouse.spark, feed.response_table, list(responses))
    )


def test_each_run_loads_atomically(warehouse):
    error_cases = [
        ("gone", 404),
        ("closed", 422),
        ("[]", 429),
        (None, None),
        ('[{"id":', 200),
    ]
    for hour, (body, status) in enumerate(error_cases):
        snapshot_ts = at(hour, microseconds=1)
        responses = make_response(hour, snapshot_ts, [EVENT]), make_response(
            10 + hour, snapshot_ts, body, status
        )
        land_responses(warehouse, ODDS, *responses)
    expected_issues = [
        (10, "skip", "http_status"),
        (11, "skip", "http_status"),
        (12, "fail", "http_status"),
        (13, "fail", "timeout"),
        (14, "fail", "malformed_body"),
    ]
    issues = ingest.load_runs(warehouse, ODDS)
    assert_rows_equal(issues.select("response_id", "action", "reason"), expected_issues)
    bronze_df = ingest.bronze(warehouse, ODDS).read()
    assert_rows_equal(
        bronze_df.selectExpr(
            "snapshot_ts", "sport_key_requested", "bookmakers[0].markets"
        ),
        [
            (
                at(hour, microseconds=1),
                WINNER_SPORT_KEY,
                EVENT["bookmakers"][0]["markets"],
            )
            for hour in (0, 1)
        ],
    )


def test_market_feed_has_no_skippable_status(warehouse):
    pages = [
        make_response(1, at(), [make_market_element("Peru", 0.4)]),
        make_response(2, at(), "gone", 404),
    ]
    land_responses(warehouse, MARKETS, *pages)
    assert ingest.load_runs(warehouse, MARKETS).first().action == "fail"
    assert ingest.bronze(warehouse, MARKETS).read().count() == 0


def test_load_run_appends_only_requested_run_without_deduplicating(warehouse):
    land_responses(
        warehouse,
        ODDS,
        make_response(1, at(8), [EVENT]),
        make_response(2, at(20), [EVENT]),
    )
    ingest.load_run(warehouse, ODDS, at(8))
    ingest.load_run(warehouse, ODDS, at(8))
    assert_rows_equal(
        ingest.bronze(warehouse, ODDS).read().select("snapshot_ts"), [(at(8),)] * 2
    )


def test_body_files_load_with_request_metadata_from_partition_path(
    spark, warehouse, tmp_path
):
    request_path = f"sport={WINNER_SPORT_KEY}/market=outrights"
    bodies = {
        f"odds/snapshot=1782892800000001/{request_path}/0.json": json.dumps(
            [EVENT], indent=1
        ),
        f"odds/snapshot=1782892800000002/{request_path}/0.json": "[",
        "markets/snapshot=1782892800000000/0.json": '[{"id": "4"}, {"id": "5"}]',
        "markets/snapshot=1782892800000000/1.json": "[]",
    }
    for path, body in bodies.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text(body)
    for feed in (ODDS, MARKETS):
        ingest.land(
            warehouse, feed, read_body_files(spark, feed, str(tmp_path / feed.name))
        )
        ingest.load_runs(warehouse, feed)
    events, markets = build.read_bronze(warehouse)
    assert_rows_equal(
        events.select("snapshot_ts", "sport_key_requested"),
        [(at(microseconds=1), WINNER_SPORT_KEY)],
    )
    assert_rows_equal(
        markets.select("snapshot_ts", "market_id"), [(at(), 4), (at(), 5)]
    )


def test_unparseable_fields_become_null_without_affecting_other_fields(spark):
    invalid = {
        "id": "x",
        "volumeNum": {"a": 1},
        "endDate": "soon",
        "active": [1],
        "slug": "kept",
    }
    valid = {
        "id": 7,
        "volumeNum": 12,
        "endDate": "2026-07-19T20:00:00-04:00",
        "active": True,
    }
    parsed = MARKETS.parse(
        make_df(
            spark, "market_responses", [make_response(1, at(), [invalid, valid, {}])]
        )
    )
    expected = [
        (None, None, None, None, "kept"),
        (7, 12.0, datetime(2026, 7, 20), True, None),
        (None, None, None, None, None),
    ]
    assert_rows_equal(
        parsed.select("market_id", "volume_num", "end_date", "active", "slug"), expected
    )


def test_with_snapshot_metadata_adds_timestamp_and_literal_columns(spark):
    assert collect_rows(with_snapshot_metadata(spark.range(1), at(), sport="golf")) == [
        (0, at(), "golf")
    ]


def test_schema_evolution_handles_added_retyped_and_dropped_fields(spark, warehouse):
    fields_per_load = [
        {"legacyFee": "0.02"},
        {
            "legacyFee": 3,
            "topicTags": ["a"],
            "snapshotTs": 5,
            "ID": 9,
            "odd.name": True,
        },
        {"legacy_fee": 0.5, "legacyFee": None},
    ]
    for i, fields in enumerate(fields_per_load):
        pages = [make_response(i, at(i), [{"id": str(i), **fields}])]
        ingest.load_all_market_fields(
            warehouse, make_df(spark, "market_responses", pages)
        )
    history = ingest.evolving_markets_log(warehouse).read_all_columns()
    extra_columns = [
        "legacy_fee",
        "topic_tags",
        "feed_snapshot_ts",
        "feed_id",
        "odd_name",
    ]
    expected = [
        (0, at(0), '"0.02"', None, None, None, None),
        (1, at(1), "3", '["a"]', "5", "9", "true"),
        (2, at(2), "0.5", None, None, None, None),
    ]
    assert_rows_equal(
        history.select("market_id", "snapshot_ts", *map(to_json, extra_columns)),
        expected,
    )


def test_schema_evolution_handles_very_wide_records(spark, warehouse):
    fields = {f"extraField{i}": i for i in range(1500)}
    pages = make_df(spark, "market_responses", [make_response(1, at(), [fields])])
    ingest.load_all_market_fields(warehouse, pages)
    history = ingest.evolving_markets_log(warehouse).read_all_columns()
    row = history.selectExpr(*(f"int(extra_field{i})" for i in range(1500))).first()
    assert list(row) == list(range(1500))


def test_bronze_preserves_nested_undeclared_fields(warehouse):
    event = EVENT | {"venue": {"city": "Lima", "seats": [80_093]}}
    land_responses(warehouse, ODDS, make_response(1, at(), [event]))
    ingest.load_runs(warehouse, ODDS)
    sql = "SELECT element, try_parse_json(element):venue.seats[0]::INT FROM bronze_bookmaker_odds"
    raw_json, seats = build.run_sql(warehouse, sql).first()
    assert (json.loads(raw_json), seats) == (event, 80_093)


def test_schema_drift_distinguishes_all_json_types(spark):
    values = ["[1]", 1, -1.5e3, True, False, [], {}, None]
    pages = [make_response(1, at(), [{"x": value} for value in values] + [{}])]
    fields = evolution.explode_element_fields(make_df(spark, "market_responses", pages))
    expected_counts = {
        "string": 1,
        "number": 2,
        "boolean": 2,
        "array": 1,
        "object": 1,
        "null": 1,
    }
    assert (
        dict(monitoring.schema_drift(fields).select("json_type", "elements").collect())
        == expected_counts
    )


def test_failed_silver_check_leaves_gold_unchanged(warehouse):
    land_responses(
        warehouse,
        ODDS,
        make_response(1, at(8), [EVENT]),
        make_response(2, at(9), "busy", 503),
    )
    valid = make_market_element("PERÚ", 0.4)
    invalid = make_market_element("Chile", 1.2)
    land_responses(
        warehouse,
        MARKETS,
        make_response(1, at(8), [valid]),
        make_response(2, at(20), [invalid]),
    )
    expected_gold = [(at().date(), "Perú", 0.5, 0.4, 0.1, 0.1, 0.0)]

    for _ in range(2):
        result = refresh(warehouse, [at(8), at(9)], [at(8)], load_id="morning")
    assert result.build.passed() and [
        row.response_id for row in result.issues.collect()
    ] == [2]
    assert build.run_sql(warehouse, "SELECT * FROM bronze_bookmaker_odds").count() == 1
    assert_rows_equal(
        build.run_sql(warehouse, "SELECT * FROM gold_divergence_mart"), expected_gold
    )

    failed_build = refresh(warehouse, [], [at(20)]).build
    assert not failed_build.gold_written and not failed_build.passed()
    expected_status_counts = {"success": 2, "pass": 8, "fail": 1, "skipped": 5}
    assert (
        dict(failed_build.log.groupBy("status").count().collect())
        == expected_status_counts
    )
    assert_rows_equal(build.mart_table(warehouse).read(), expected_gold)
