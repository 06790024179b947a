"""End-to-end tests for the CLI, from landing raw data to serving queries."""

import pyarrow.parquet as pq

from fairline.cli import STREAMS, main
from fairline.plans.catalog import get_queries
from tests.builders import (
    make_arrow_table,
    at,
    make_market_element,
    make_bookmaker,
    make_response,
    make_tick,
)


def test_list_prints_every_query(capsys):
    assert main(["list"]) == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == list(get_queries())


def test_commands_run_end_to_end_on_shared_warehouse(
    spark, warehouse, tmp_path, capsys
):
    event = {
        "id": "race",
        "sport_title": "2026 FIFA World Cup",
        "bookmakers": [make_bookmaker(outrights={"Peru": 2.0, "Chile": 2.0})],
    }
    tables = {
        "odds_responses": [
            make_response(1, at(), [event]),
            make_response(2, at(20), "busy", 503),
        ],
        "market_responses": [
            make_response(1, at(), [make_market_element("Peru", 0.25)])
        ],
        "market_ticks": [make_tick(1, at(9), 0.3), make_tick(2, at(10), 0.4)],
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")

    def run_cli(*args: str) -> int:
        return main([*args, "--warehouse", warehouse.root], spark)

    for feed in ("odds", "markets", "ticks"):
        assert run_cli("land", feed, "--data", str(tmp_path)) == 0
    assert run_cli("load", "odds", at(20).isoformat()) == 1
    assert run_cli("stream", *STREAMS) == 0
    for command in ("compact", "build", "merge --since 2000-01-01", "alert", "extract"):
        assert run_cli(*command.split()) == 0

    expected_counts = {
        "gold/hourly_candles": 2,
        "gold/latest_prices": 1,
        "gold/live_divergence": 2,
        "gold/divergence_alerts": 1,
        "silver/market_catalog": 1,
        "silver/odds_price_intervals": 2,
        "extract/source_comparison": 2,
    }
    assert {
        t: spark.read.parquet(f"{warehouse.root}/{t}").count() for t in expected_counts
    } == expected_counts
    capsys.readouterr()
    run_cli("sql", "SELECT team, divergence FROM gold_divergence_mart")
    main(["query", "headline_kpis", "--data", f"{warehouse.root}/bronze"], spark)
    run_cli("prices", "--at", at(12).isoformat())
    run_cli("panel", "divergence_ranking")
    run_cli("brief")
    output = capsys.readouterr().out
    assert "|Peru|0.25" in output and "25.0 pts" in output and "|Chile " in output
    assert "+25.00%" in output and "Peru lead the" in output
