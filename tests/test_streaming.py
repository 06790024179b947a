"""Test streaming jobs with late data, redeliveries, restarts and failures between write and commit."""

import random
from contextlib import contextmanager
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from fairline.analytics import moves
from fairline.analytics.moves import extend_anchors
from fairline.jobs import ingest
from fairline.jobs.build import mart_table, read_bronze
from fairline.models.mart import mart_from_bronze
from fairline.models.trades import filter_accepted_ticks
from fairline.sources.feeds import MARKETS, ODDS
from fairline.sources.warehouse import AppendOnlyTable, Table
from fairline.streaming import alerts, divergence, feeds, ticks
from tests import builders
from tests.builders import (
    WORLD_CUP,
    at,
    make_df,
    make_market,
    make_bookmaker,
    race,
    make_response,
    make_tick,
)
from tests.comparing import assert_rows_equal


@contextmanager
def stopped_after(target: type, method_name: str):
    """Fail the micro-batch after the given write method completes but before Spark commits the batch."""
    original_write = getattr(target, method_name)

    def write_then_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target, method_name, write_then_fail)
        with pytest.raises(StreamingQueryException, match="stopped"):
            yield


def append_ticks(warehouse, *messages):
    ticks.tick_landing(warehouse).append(
        make_df(warehouse.spark, "market_ticks", list(messages))
    )


def load_odds(warehouse, time, **prices):
    events = builders.make_odds_df(
        warehouse.spark, race(time, make_bookmaker(outrights=prices))
    )
    ingest.append_bronze(warehouse, ODDS, events)


def test_feed_streams_ingest_each_delivery_exactly_once(spark, warehouse):
    def land_response(time):
        responses = [make_response(1, time, [{"id": "1"}, {"id": "1"}])]
        ingest.land(warehouse, MARKETS, make_df(spark, "market_responses", responses))

    feeds.ingest_feeds(warehouse)
    land_response(at(day=5))
    with stopped_after(ingest, "append_bronze"):
        feeds.ingest_feeds(warehouse)
    land_response(at(day=1))
    for _ in range(2):
        feeds.ingest_feeds(warehouse)
    snapshot_counts = (
        ingest.bronze(warehouse, MARKETS).read().groupBy("snapshot_ts").count()
    )
    assert_rows_equal(snapshot_counts, [(at(day=1), 2), (at(day=5), 2)])


def test_ticks_are_deduplicated_regardless_of_redelivery_delay(warehouse):
    initial_ticks = [
        make_tick(1, at(), 0.0),
        make_tick(2, None, 0.5),
        make_tick(3, at(), 1.5, shares=0.0),
    ]
    append_ticks(warehouse, *initial_ticks, *initial_ticks)
    with stopped_after(AppendOnlyTable, "append"):
        ticks.ingest_ticks(warehouse)
    append_ticks(
        warehouse,
        make_tick(4, at(day=90), 1.0, side=None),
        make_tick(5, at(), 0.5, shares=float("inf")),
    )
    ticks.ingest_ticks(warehouse)
    append_ticks(warehouse, *initial_ticks)
    ticks.ingest_ticks(warehouse)
    assert_rows_equal(
        ticks.trade_table(warehouse).read().select("tick_id"), [(1,), (4,)]
    )
    assert_rows_equal(
        ticks.tick_quarantine(warehouse).read().select("tick_id", "status"),
        [(2, "missing_field"), (3, "bad_price"), (5, "bad_shares")],
    )


def test_late_trade_updates_its_candle_without_double_counting(warehouse):
    append_ticks(
        warehouse,
        make_tick(5, at(8.5), 0.5),
        make_tick(4, at(8.5), 0.6),
        make_tick(9, at(day=9), 0.9),
    )
    ticks.ingest_ticks(warehouse)
    with stopped_after(Table, "merge"):
        ticks.update_candles(warehouse)
    append_ticks(
        warehouse, make_tick(7, at(8), 0.2, shares=2.0), make_tick(5, at(8.5), 0.5)
    )
    ticks.ingest_ticks(warehouse)
    ticks.update_candles(warehouse)
    candles = (
        ticks.candle_table(warehouse)
        .read()
        .drop("first_trade", "last_trade", "tick_date")
    )
    expected = [
        (1, at(8), 0.2, 0.6, 0.2, 0.5, 3, 4.0, 0.375),
        (1, at(day=9), 0.9, 0.9, 0.9, 0.9, 1, 1.0, 0.9),
    ]
    assert_rows_equal(candles, expected)


def test_late_trade_does_not_overwrite_a_newer_price(warehouse):
    for message in (
        make_tick(2, at(9), 0.6, side=None),
        make_tick(3, at(8), 0.1),
        make_tick(1, at(9), 0.9),
    ):
        append_ticks(warehouse, message)
        ticks.update_latest_prices(warehouse)
    latest_df = ticks.latest_price_table(warehouse).read().drop("tick_date")
    assert_rows_equal(latest_df, [(1, 2, at(9), None, 0.6)])


def test_new_trade_does_not_rewrite_price_files_of_idle_markets(warehouse):
    def update_and_list_files(*messages) -> set[str]:
        append_ticks(warehouse, *messages)
        ticks.update_latest_prices(warehouse)
        return set(ticks.latest_price_table(warehouse).read().inputFiles())

    files_before = update_and_list_files(
        make_tick(1, at(day=1), 0.5, market_id=2), make_tick(2, at(day=2), 0.5)
    )
    files_after = update_and_list_files(make_tick(3, at(day=3), 0.6))
    assert len(files_after) == 2 and len(files_before & files_after) == 1


def make_random_trades(count: int) -> list[dict]:
    rng = random.Random(1)
    return [
        make_tick(
            tick_id,
            at(rng.randrange(40)),
            rng.randrange(40, 53) / 100,
            market_id=market_id,
        )
        for tick_id, market_id in enumerate(rng.choices([1, 1, 1, 1, 2, 3], k=count))
    ]


def brute_force_alerts(trades: list[dict]) -> list[tuple]:
    anchors, expected_alerts = {}, []
    for trade in sorted(trades, key=lambda trade: (trade["tick_ts"], trade["tick_id"])):
        market_id = trade["market_id"]
        time = trade["tick_ts"]
        price = trade["price"]
        reference_price, cooldown_end = anchors.setdefault(market_id, (price, time))
        if abs(price - reference_price) >= 0.05 - 1e-9 and time >= cooldown_end:
            expected_alerts.append(
                (trade["tick_id"], market_id, time, price, reference_price)
            )
            anchors[market_id] = (price, time + timedelta(hours=6))
    return expected_alerts


@pytest.mark.parametrize("trades_per_fold", [1, 40, 1000])
def test_alerts_are_independent_of_trades_per_fold(spark, trades_per_fold):
    trades = make_random_trades(150)
    anchors = extend_anchors(
        make_df(spark, alerts.ANCHOR_SCHEMA, []),
        filter_accepted_ticks(make_df(spark, "market_ticks", trades)),
        trades_per_fold=trades_per_fold,
    ).select("tick_id", "market_id", "tick_ts", "price", "reference_price")
    assert_rows_equal(anchors.dropna(), brute_force_alerts(trades))


def test_hot_market_adds_no_iterations_for_other_markets(spark, monkeypatch):
    markets_per_call = []

    def spy_on(find_alerts):
        def wrapper(current, trades, rule):
            markets_per_call.append(
                {row.market_id for df in (current, trades) for row in df.collect()}
            )
            return find_alerts(current, trades, rule)

        return wrapper

    for name in ("_fold_alerts", "_first_alerts"):
        monkeypatch.setattr(moves, name, spy_on(getattr(moves, name)))
    trades = filter_accepted_ticks(
        make_df(spark, "market_ticks", make_random_trades(150))
    )
    extend_anchors(make_df(spark, alerts.ANCHOR_SCHEMA, []), trades, trades_per_fold=50)
    assert (
        markets_per_call[0] == {2, 3}
        and len(markets_per_call) > 2
        and all(ids == {1} for ids in markets_per_call[1:])
    )


def test_late_trades_recompute_subsequent_alerts(warehouse):
    trades = make_random_trades(90)
    for count in (30, 60, 90):
        append_ticks(warehouse, *trades[max(count - 40, 0) : count])
        ticks.ingest_ticks(warehouse)
        if count == 60:
            with stopped_after(Table, "merge"):
                alerts.update_price_alerts(warehouse)
        else:
            alerts.update_price_alerts(warehouse)
            assert_rows_equal(
                alerts.price_alerts(warehouse), brute_force_alerts(trades[:count])
            )


def test_streaming_mart_combines_a_snapshot_split_across_batches(spark, warehouse):
    load_odds(warehouse, at(), Peru=2.0)
    with stopped_after(Table, "replace_partitions"):
        divergence.update_mart(warehouse)
    markets = builders.make_markets_df(spark, make_market(at(), "Peru", 0.4))
    ingest.append_bronze(warehouse, MARKETS, markets)
    divergence.update_mart(warehouse)
    load_odds(warehouse, at(), Chile=4.0)
    divergence.update_mart(warehouse)
    assert mart_table(warehouse).read().first().draftkings_prob == 0.6667
    assert_rows_equal(
        mart_table(warehouse).read(), mart_from_bronze(*read_bronze(warehouse))
    )


def make_lookup_df(spark, *teams: str):
    rows = [(market_id, WORLD_CUP, team) for market_id, team in enumerate(teams, 1)]
    return make_df(spark, divergence.LOOKUP_SCHEMA, rows)


def test_on_time_batches_need_no_corrections_and_new_lookup_entries_backfill_trades(
    spark, warehouse
):
    for hour in (8, 10):
        load_odds(warehouse, at(hour), Peru=2.0, Chile=2.0)
        append_ticks(
            warehouse,
            make_tick(hour, at(hour + 1), 0.4),
            make_tick(1, at(9), 0.3, market_id=2),
        )
        divergence.update_live_divergence(warehouse, make_lookup_df(spark, "peru"))
    tables = divergence.LiveTables.of(warehouse)
    assert tables.compared.read().count() == 2 and tables.corrected.read().isEmpty()

    append_ticks(warehouse, make_tick(2, at(12), 0.2, market_id=2))
    for _ in range(2):
        divergence.update_live_divergence(
            warehouse, make_lookup_df(spark, "peru", "chile")
        )
    assert_rows_equal(
        divergence.live_divergence(warehouse).select(
            "tick_id", "bookmaker_ts", "divergence"
        ),
        [(8, at(8), 0.1), (10, at(10), 0.1), (1, at(8), 0.2), (2, at(10), 0.3)],
    )


def test_late_odds_correct_divergence_of_next_day_trades(spark, warehouse):
    lookup_df = make_lookup_df(spark, "peru")
    trades = [make_tick(1, at(1, day=2), 0.4), make_tick(2, at(23.5, day=2), 0.4)]
    append_ticks(warehouse, *trades, make_tick(3, at(), 0.4, market_id=2))
    divergence.update_live_divergence(warehouse, lookup_df)
    load_odds(warehouse, at(23), Peru=2.0, Chile=2.0)
    with stopped_after(divergence.LiveTables, "correct_for_odds"):
        divergence.update_live_divergence(warehouse, lookup_df)
    append_ticks(warehouse, *trades)
    divergence.update_live_divergence(warehouse, lookup_df)
    divergence_df = divergence.live_divergence(warehouse)
    assert_rows_equal(
        divergence_df.select("tick_id", "bookmaker_ts", "divergence"),
        [(1, at(23), 0.1), (2, None, None)],
    )
