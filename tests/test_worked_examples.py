"""Test named queries on small inputs against hand-computed results, covering ties, nulls and boundaries."""

from datetime import date

import pytest

from tests.builders import (
    WINNER_SPORT_KEY,
    WORLD_CUP,
    at,
    make_market,
    make_market_element,
    match,
    make_bookmaker,
    race,
    make_response,
    make_tick,
)
from tests.comparing import assert_rows_equal

BOOK = "DraftKings (vig-normalized)"
MARKET = "Polymarket"
EVEN_ODDS_OFFER = make_bookmaker(outrights={"Peru": 2.0, "Chile": 2.0})


def day(day_of_month: int) -> date:
    return at(day=day_of_month).date()


def test_check_not_null(run_query):
    null_key_row = race(
        at(),
        make_bookmaker(None, outrights=[("Peru", 2.0), (None, 3.0), ("Oman", 1.0)]),
    )
    empty_key_row = race(
        at(9), make_bookmaker("", outrights={"Peru": 2.0}), EVEN_ODDS_OFFER
    )
    result = run_query(
        "check_not_null",
        bookmaker_odds=[null_key_row, null_key_row, empty_key_row],
        prediction_markets=[
            make_market(at(), "Peru", 0.4),
            make_market(at(10), "Peru", 0.4, question=None, slug="lost"),
            make_market(at(11), "Peru", 0.4, question=""),
            make_market(at(12), "Peru", 0.4, question=None, closed=True),
        ],
    )
    violations = [
        ("silver_odds", "bookmaker", at(), subject) for subject in ("Peru", None)
    ]
    assert_rows_equal(
        result,
        [*violations, *violations, ("silver_markets", "question", at(10), "lost")],
    )


def test_response_triage(run_query):
    quota_headers = [
        {"name": "X-Requests-Used", "value": value} for value in ("7", "8")
    ]
    result = run_query(
        "response_triage",
        odds_responses=[
            make_response(1, at(), "[", 399) | {"headers": quota_headers},
            make_response(2, at(), "é" * 121, 404),
            make_response(3, at(), None, 422),
            make_response(4, at(), "[]", 400) | {"headers": quota_headers},
            make_response(5, at(), None, None),
        ],
        market_responses=[
            make_response(1, at(), "gone", 404),
            make_response(2, at(), "[]"),
        ],
    )
    expected = [
        ("odds", 1, "load", None, "7", "?"),
        ("odds", 2, "skip", "é" * 120, None, None),
        ("odds", 3, "skip", None, None, None),
        ("odds", 4, "fail", None, None, None),
        ("odds", 5, "fail", None, None, None),
        ("markets", 1, "fail", None, None, None),
        ("markets", 2, "load", None, None, None),
    ]
    assert_rows_equal(result, expected)


def test_odds_ingest_totals(run_query):
    bookmakers = [
        make_bookmaker(h2h={"A": 2, "B": None, "C": -0.5}),
        {"key": "b"},
        {"markets": [{"key": "h2h"}]},
    ]
    events = [
        {"id": "mixed", "bookmakers": bookmakers},
        {"id": "blank", "bookmakers": [make_bookmaker(h2h={"A": None})]},
        {"id": "empty", "bookmakers": []},
        {"id": "bare"},
    ]
    result = run_query("odds_ingest", odds_responses=[make_response(1, at(), events)])
    assert_rows_equal(
        result.select("event_id", "bookmaker_count", "quote_count", "price_sum"),
        [
            ("mixed", 3, 3, 1.5),
            ("blank", 1, 1, None),
            ("empty", 0, 0, None),
            ("bare", 0, 0, None),
        ],
    )


@pytest.mark.parametrize("feed", ["odds", "market"])
def test_trailing_text_in_response_body_fails_ingest_run(run_query, feed):
    # All bodies except the first are intentionally malformed.
    suffixes = ["", "}]", "}] junk", ', "x": 1', ",[]", ',[{"seal":""}]]']
    responses = [
        make_response(hour, at(hour), '[{"id":"1"}]' + suffix)
        for hour, suffix in enumerate(suffixes)
    ]
    result = run_query(f"{feed}_ingest", **{f"{feed}_responses": responses})
    assert_rows_equal(result.select("snapshot_ts"), [(at(0),)])


@pytest.mark.parametrize("name", ["silver_markets", "priced_markets"])
def test_outcome_prices_with_trailing_text_are_rejected(run_query, name):
    # All price pairs except the first are intentionally malformed.
    raw_prices = [
        '["0.4", "0.6"]' + suffix for suffix in (" ", "}]", ', "x": 1', ", 1", "]")
    ]
    rows = [
        make_market(at(hour), "Peru", 0, outcome_prices=text)
        for hour, text in enumerate(raw_prices)
    ]
    result = run_query(name, prediction_markets=rows)
    assert_rows_equal(result.select("snapshot_ts", "yes_price"), [(at(0), 0.4)])


def test_feed_health(run_query):
    result = run_query(
        "feed_health",
        bookmaker_odds=[race(at(9)), *[race(at(), EVEN_ODDS_OFFER)] * 1233],
    )
    expected = [
        ("bookmaker_odds", 1234, at(9), "1,234 rows"),
        ("polymarket_markets", 0, None, "0 rows"),
    ]
    assert_rows_equal(result, expected)


TWO_DAY_RESPONSES = {
    "bookmaker_odds": [
        race(at(day=1), EVEN_ODDS_OFFER),
        race(at(day=2), EVEN_ODDS_OFFER),
    ],
    "prediction_markets": [
        make_market(at(day=2), "peru", 0.3),
        make_market(at(day=2), "Peru", 0.5),
        make_market(at(day=2), "Chile", 0.6),
        make_market(at(day=1), "Peru", 0.9),
        make_market(at(day=1), "Peru", 0.7),
        make_market(at(day=3), "Peru", 1.5),
        make_market(at(day=3), "Peru", 1.5),
        make_market(at(day=3), "Peru", 0.1, question="Will it rain?"),
    ],
}


def test_source_comparison(run_query):
    expected = [
        (1, "Chile", MARKET, 0.6),
        (2, "Chile", BOOK, 0.5),
        (3, "Peru", BOOK, 0.5),
        (4, "Peru", BOOK, 0.5),
        (5, "Peru", MARKET, 0.5),
        (6, "Peru", MARKET, 0.3),
    ]
    assert_rows_equal(run_query("source_comparison", **TWO_DAY_RESPONSES), expected)


def test_divergence_history(run_query):
    expected = [
        (1, day(1), "Peru", 0.5, 0.8, -0.3, 0.3, 0.0),
        (2, day(2), "Chile", 0.5, 0.6, -0.1, 0.1, 0.0),
        (3, day(2), "Peru", 0.5, 0.3, 0.2, 0.2, 0.0),
        (4, day(2), "Peru", 0.5, 0.5, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(run_query("divergence_history", **TWO_DAY_RESPONSES), expected)


def test_price_history(run_query):
    expected = [
        (1, at(day=1), "Peru", 0.7),
        (2, at(day=1), "Peru", 0.9),
        (3, at(day=2), "Chile", 0.6),
        (4, at(day=2), "Peru", 0.5),
        (5, at(day=2), "peru", 0.3),
        (6, at(day=3), "Peru", 1.5),
        (7, at(day=3), "Peru", 1.5),
    ]
    assert_rows_equal(run_query("price_history", **TWO_DAY_RESPONSES), expected)


def test_top_markets_by_volume(run_query):
    def make_volume_row(market_id, volume, slug=None, time=at(), **overrides):
        return make_market(
            time,
            "Peru",
            0.4,
            market_id=market_id,
            volume_num=volume,
            slug=slug,
            **overrides,
        )

    rows = [
        *[make_volume_row(9, 50.0)] * 296,
        make_volume_row(8, 99.0, active=None),
        make_volume_row(1, 5.0),
        make_volume_row(3, 5.0, "a"),
        make_volume_row(2, 5.0, "a"),
        make_volume_row(4, 5.0, "Z"),
        make_volume_row(5, None, "A"),
        make_volume_row(5, None, "A", at(9)),
    ]
    expected = [
        (at(), 297, 4, "Z", 5.0),
        (at(), 298, 2, "a", 5.0),
        (at(), 299, 3, "a", 5.0),
        (at(), 300, 1, None, 5.0),
        (at(9), 1, 5, "A", None),
    ]
    result = run_query("top_markets_by_volume", prediction_markets=rows)
    assert_rows_equal(result.filter("market_id != 9"), expected)


def test_market_movers(run_query):
    def make_mover_row(market_id, hour, price, change, **overrides):
        columns = {"market_id": market_id, "one_day_price_change": change, **overrides}
        return make_market(at(hour), "Peru", price, **columns)

    rows = [
        make_mover_row(2, 8, 0.1, 0.9),
        make_mover_row(2, 9, 0.2, -0.5),
        make_mover_row(2, 9, 0.3, 0.2),
        make_mover_row(2, 9, 0.4, 0.2),
        make_mover_row(2, 10, 0.5, None, one_week_price_change=0.1),
        make_mover_row(1, 8, 0.6, -0.2),
        *(make_mover_row(market_id, 8, 0.7, 0.0) for market_id in range(3, 13)),
    ]
    expected = [
        ("day", 1, 1, 0.6, -0.2),
        ("day", 2, 2, 0.4, 0.2),
        ("week", 1, 2, 0.5, 0.1),
    ]
    expected += [("day", rank, rank, 0.7, 0.0) for rank in range(3, 11)]
    assert_rows_equal(
        run_query("market_movers", prediction_markets=rows).drop("snapshot_date"),
        expected,
    )


def test_relative_divergence(run_query):
    odds = dict.fromkeys("ABCDE", 5.0)
    prices = {"A": 0.25, "B": 0.1, "C": 0.4, "D": 1 / 6, "E": 0.0}
    result = run_query(
        "relative_divergence",
        bookmaker_odds=[
            race(
                at(),
                make_bookmaker(outrights=odds),
                make_bookmaker("other", outrights={"A": 2.0}),
            )
        ],
        prediction_markets=[
            make_market(at(), team, price) for team, price in prices.items()
        ],
    )
    expected = [
        (1, "b", 0.2, 0.1, 1.0),
        (2, "c", 0.2, 0.4, -0.5),
        (3, "a", 0.2, 0.25, -0.2),
    ]
    assert_rows_equal(result.drop("snapshot_date", "competition"), expected)


def test_race_deltas(run_query):
    prices = [(1, "A", 0.1), (7, "A", 0.5), (8, "A", 0.2), (8, "A", 0.4)]
    prices += [(6, "B", 0.9), (8, "B", 0.30004), (8, "C", 0.1)]
    rows = [
        make_market(at(day=day_of_month), team, price)
        for day_of_month, team, price in prices
    ]
    expected = [
        (day(1), "a", 0.1, 1, None, None),
        (day(6), "b", 0.9, 1, None, None),
        (day(7), "a", 0.5, 1, None, None),
        (day(8), "a", 0.3, 1, -0.2, 0.2),
        (day(8), "b", 0.3, 1, None, None),
        (day(8), "c", 0.1, 3, None, None),
    ]
    assert_rows_equal(
        run_query("race_deltas", prediction_markets=rows).drop("competition"), expected
    )


EVENT_PRICES = [
    make_market(time, "Peru", price, market_id=market_id, event_slug=slug)
    for slug, time, market_id, price in [
        ("cup", at(8), 2, 0.5),
        ("cup", at(8), 1, 0.5),
        ("cup", at(9), 1, 0.2),
        ("cup", at(9), 1, 0.6),
        ("cup", at(9), 3, 0.1),
        ("cup", at(day=20), 2, 1.5),
        (None, at(8), 4, 0.9),
    ]
]


def test_race_lead_changes(run_query):
    expected = [("cup", at(8), 1, 0.5, None), ("cup", at(day=20), 2, 1.5, 1)]
    assert_rows_equal(
        run_query("race_lead_changes", prediction_markets=EVENT_PRICES), expected
    )


def test_event_price_totals(run_query):
    expected = [
        (day(1), "cup", 2, 3, 0.75, 0.5, 1.0),
        (day(20), "cup", 1, 1, 1.5, 1.5, 1.5),
    ]
    assert_rows_equal(
        run_query("event_price_totals", prediction_markets=EVENT_PRICES), expected
    )


def test_line_movement(run_query):
    quotes = {
        at(8): [("A", 2.0), ("A", 1.5), ("B", 3.0), (None, 3.0)],
        at(9): [("A", 2.5), ("B", 1.0)],
        at(day=2): [("A", 2.5)],
        at(day=9): [("A", 10.0)],
        at(9, day=9): [("A", 5.0)],
    }
    rows = [
        race(time, make_bookmaker(outrights=outcomes))
        for time, outcomes in quotes.items()
    ]
    expected = [("A", 5, 2.0, 5.0, 3, -0.3, 0.3), ("B", 1, 3.0, 3.0, 0, 0.0, 0.0)]
    result = run_query("line_movement", bookmaker_odds=rows * 2)
    assert_rows_equal(result.drop("event_id", "bookmaker", "market_type"), expected)


def test_matchup_cards(run_query):
    two_way = make_bookmaker("a", h2h={"Brazil": 2.0, "France": 2.0})
    three_way = make_bookmaker("b", h2h={"Brazil": 4.0, "Draw": 4.0, "France": 2.0})
    rows = [
        match(at(8), make_bookmaker(h2h={"Brazil": 1.1, "France": 9.0})),
        match(at(9), two_way),
        match(at(9), two_way, three_way, home_team="brazil"),
        match(at(10), make_bookmaker(h2h={"Brazil": 1.1})),
        match(at(), two_way, event_id="level"),
    ]
    expected = [
        ("match", at(9), "brazil", "France", 2, 0.375, 0.125, 0.5, "away"),
        ("level", at(), "Brazil", "France", 1, 0.5, 0.0, 0.5, "even"),
    ]
    assert_rows_equal(run_query("matchup_cards", bookmaker_odds=rows), expected)


def test_bookmaker_margins(run_query):
    high_margin = race(
        at(),
        make_bookmaker(
            "a", outrights=[("A", 2.0), ("A", 2.0), (None, 4.0), ("B", 1.0)]
        ),
    )
    zero_margin = race(at(9), make_bookmaker("a", outrights={"A": 2.0, "B": 2.0}))
    invalid = race(
        at(),
        make_bookmaker("a", outrights={"A": 2.0, "B": None}),
        EVEN_ODDS_OFFER | {"key": None},
    )
    result = run_query(
        "bookmaker_margins",
        bookmaker_odds=[high_margin, high_margin, high_margin, zero_margin, invalid],
    )
    assert_rows_equal(
        result, [(day(1), WINNER_SPORT_KEY, "a", "outrights", 4, 1.1875, 1.0, 1.25)]
    )


def test_divergence_asof(run_query):
    times = [at(microseconds=-1), at(), at(day=2), at(day=2, microseconds=1)]
    result = run_query(
        "divergence_asof",
        bookmaker_odds=[race(time, EVEN_ODDS_OFFER) for time in times],
        prediction_markets=[
            make_market(at(), "Peru", 0.2),
            make_market(at(), "PERU", 0.4),
        ],
    )
    expected = [
        (times[0], 0.5, None, None, None),
        (times[1], 0.5, at(), 0.3, 0.2),
        (times[2], 0.5, at(), 0.3, 0.2),
        (times[3], 0.5, None, None, None),
    ]
    assert_rows_equal(
        result.filter("team_key = 'peru'").drop("competition", "team_key"), expected
    )


FORECASTS = {
    "prediction_markets": [
        make_market(time, "Peru", price, market_id=market_id)
        for market_id, time, price in [
            (1, at(day=9), 1.0),
            (1, at(day=3), 0.5),
            (1, at(day=3, microseconds=-1), 0.0),
            (1, at(day=10), 0.9),
            (1, at(day=9), 1.1),
            (2, at(day=9), 0.9),
            (3, at(day=9), 0.5),
        ]
    ],
    "market_resolutions": [
        (1, at(day=10), "Yes"),
        (1, at(day=10), None),
        (2, at(day=10), "Yes"),
        (2, at(day=10), "No"),
        (3, at(day=10), "Yes"),
        (3, at(day=11), "Void"),
    ],
}


def test_market_brier_scores(run_query):
    expected = [(1, at(day=10), 1, 3, 0.5, 1.25 / 3), (2, at(day=10), 0, 1, 0.9, 0.81)]
    assert_rows_equal(run_query("market_brier_scores", **FORECASTS), expected)


def test_calibration_curve(run_query):
    expected = [
        ("day", 9, 2, 2, 0.95, 0.5, 0.405),
        ("week", 5, 1, 1, 0.5, 1.0, 0.25),
        ("longer", 0, 1, 1, 0.0, 1.0, 1.0),
    ]
    assert_rows_equal(run_query("calibration_curve", **FORECASTS), expected)


def test_bookmaker_brier_scores(run_query):
    two_way = make_bookmaker("a", h2h={"Brazil": 2.0, "France": 2.0})
    three_way = make_bookmaker("a", h2h={"Brazil": 2.0, "Draw": 4.0, "France": 4.0})
    lines = {"drawn": two_way, "won": three_way, "void": two_way}
    match_results = [
        ("drawn", 1, "home"),
        ("drawn", 1, "draw"),
        ("won", 1, "home"),
        ("won", 1, None),
    ]
    match_results += [("void", 1, "home"), ("void", 2, "void")]
    result = run_query(
        "bookmaker_brier_scores",
        bookmaker_odds=[
            match(at(), line, event_id=event_id) for event_id, line in lines.items()
        ],
        match_results=[
            (event_id, at(hour, day=31), winner)
            for event_id, hour, winner in match_results
        ],
    )
    assert_rows_equal(
        result, [("soccer_fifa_world_cup", "a", 2, (1.5 + 0.375) / 2, 0.25)]
    )


def test_source_accuracy(run_query):
    bookmaker = make_bookmaker(outrights={"Peru": 2.0, "Chile": 4.0, "Oman": 4.0})
    prices = [(1, "Peru", 0.8), (2, "Chile", 0.1), (3, "Oman", 0.1), (4, "Oman", 0.1)]
    result = run_query(
        "source_accuracy",
        bookmaker_odds=[
            race(at(day=day_of_month), bookmaker) for day_of_month in (1, 2)
        ],
        prediction_markets=[
            make_market(at(day=day_of_month), team, price, market_id=market_id)
            for day_of_month in (1, 2)
            for market_id, team, price in prices
        ],
        market_resolutions=[
            (2, at(23, day=2), "No"),
            (3, at(day=9), "No"),
            (1, at(day=8), "No"),
        ],
        title_resolutions=[(1, at(day=9), "Yes"), (4, at(day=9), "Yes")],
    )
    assert_rows_equal(
        result, [(WORLD_CUP, "draftkings", 3, (0.25 + 0.25 + 0.0625) / 3, 0.03)]
    )


def test_busiest_markets(run_query):
    trades = [
        make_tick(tick_id, at(), 0.5, market_id=m)
        for tick_id, m in enumerate([1] * 992 + [2] * 6)
    ]
    duplicates = [
        make_tick(tick_id, at(), 0.5, market_id=3) for tick_id in (998, 999)
    ] * 9
    invalid = [make_tick(1000 + i, at(), 1.5, market_id=4) for i in range(9)]
    result = run_query(
        "busiest_markets_approx", market_ticks=trades + duplicates + invalid
    )
    assert_rows_equal(result, [(1, 992, 1000), (2, 6, 1000)])


def test_load_lateness(run_query):
    loads = [(at(8), at(9)), (at(8), at(day=4)), (at(20), at(21, seconds=1))] * 2
    result = run_query(
        "load_lateness",
        bookmaker_odds=[race(time, loaded_at=loaded_at) for time, loaded_at in loads],
        prediction_markets=[make_market(at(), "Peru", 0.4)],
    )
    expected = [
        ("odds", day(1), 2, 1, 1, 3601, at(day=4)),
        ("markets", day(1), 1, 0, 0, 0, at()),
    ]
    assert_rows_equal(result, expected)


def test_quote_staleness(run_query):
    offers = [
        EVEN_ODDS_OFFER | {"last_update": time} for time in (at(8), at(7), at(6), None)
    ]
    null_key_offer = EVEN_ODDS_OFFER | {"key": None, "last_update": at(0)}
    result = run_query(
        "quote_staleness", bookmaker_odds=[race(at(8), *offers, null_key_offer)]
    )
    assert_rows_equal(result, [(day(1), "draftkings", 3, 1, 3600.0, 7200)])


def test_prices_at(run_query):
    prices = {at(7, microseconds=1): 2.0, at(19): 3.0, at(7, day=3): 4.0}
    rows = [
        race(time, make_bookmaker(outrights={"Peru": price}))
        for time, price in prices.items()
    ]
    expected = [
        (at(19), 3.0, at(19)),
        (at(7, day=3), 4.0, at(7, day=3)),
        (at(19, day=3), 4.0, at(7, day=3)),
    ]
    result = run_query("prices_at", bookmaker_odds=rows * 2)
    assert_rows_equal(result.select("as_of_ts", "decimal_odds", "valid_from"), expected)


def test_trade_reconciliation(run_query):
    snapshots = [
        (at(7), 0.9),
        (at(8), 0.1),
        (at(8), 0.5),
        (at(9), 0.5),
        (at(10, day=2), 0.9),
    ]
    snapshots.append((at(10, day=2, microseconds=1), 0.9))
    trades = [
        make_tick(2, at(8), 0.4),
        make_tick(1, at(8), 0.0),
        make_tick(3, at(8.5), 0.2),
        make_tick(4, at(10), 0.7),
    ]
    result = run_query(
        "trade_reconciliation",
        prediction_markets=[
            make_market(time, "Peru", price) for time, price in snapshots
        ],
        market_ticks=[
            *trades,
            *trades,
            make_tick(5, at(9), 1.5),
            make_tick(6, at(), 0.5, market_id=2),
        ],
    )
    expected = [
        (1, day(1), 3, 4, "both", 2, 0.2, 0.3),
        (1, day(2), 2, 0, "snapshots_only", 1, 0.2, 0.2),
        (2, day(1), 0, 1, "trades_only", 0, None, None),
    ]
    assert_rows_equal(result, expected)


def test_lossless_refresh(run_query):
    nested = 5
    for _ in range(9):
        nested = {"d": [nested]}
    first = {
        "id": "1",
        "fee": "9",
        "tags": ["a", None, [2.5, -1]],
        "none": {},
        "x": nested,
    }
    second = {"fee": 3, "Fee": True, "text": '{"a": 1}'}
    result = run_query(
        "lossless_refresh",
        odds_responses=[
            make_response(1, at(), [{"bookmakers": [{"link": "u"}, {"link": "v"}]}])
        ],
        market_responses=[
            make_response(1, at(), [first, second, second]),
            make_response(2, at(9), [first]),
            make_response(3, at(9), "busy", 503),
        ],
    )
    expected = [
        ("odds", "bookmakers.link", 1, 2, None, None),
        ("markets", "id", 1, 1, None, None),
        ("markets", "fee", 3, 3, 3.0, 3.0),
        ("markets", "Fee", 2, 2, None, None),
        ("markets", "tags", 1, 3, -1.0, 2.5),
        ("markets", "text", 2, 2, None, None),
        ("markets", "x" + ".d" * 9, 1, 1, 5.0, 5.0),
    ]
    assert_rows_equal(result.drop("snapshot_ts"), expected)


def test_dashboard_last_good(run_query):
    result = run_query(
        "dashboard_last_good",
        odds_responses=[
            make_response(1, at(), [{"id": "race", "bookmakers": [EVEN_ODDS_OFFER]}])
        ],
        market_responses=[make_response(1, at(), [make_market_element("Peru", 0.4)])],
        bookmaker_odds=[
            race(at(day=2), make_bookmaker(outrights={"Peru": 4.0, "Chile": 2.0}))
        ],
        prediction_markets=[make_market(at(day=2), "Peru", 1.2)],
    )
    expected = [
        ("headline_kpis", None, None, "Peru", "01 Jul 2026", 0.1),
        ("source_comparison", 1, None, "Peru", BOOK, 0.5),
        ("source_comparison", 2, None, "Peru", MARKET, 0.4),
        ("divergence_ranking", 1, None, "Peru", "+10.00%", 0.1),
        ("price_movement", None, at(), "Peru", None, 0.4),
        ("price_movement", None, at(day=2), "Peru", None, 1.2),
        ("favourite_quotes", None, None, "Peru", "draftkings", 0.25),
        ("feed_health", None, at(day=2), "bookmaker_odds", "2 rows", 2.0),
        ("feed_health", None, at(day=2), "polymarket_markets", "2 rows", 2.0),
    ]
    assert_rows_equal(result, expected)
