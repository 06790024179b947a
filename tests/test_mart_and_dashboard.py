"""End-to-end tests from bronze to every dashboard panel, using one day of hand-computed prices."""

from datetime import date

import pytest

from fairline.analytics import dashboard, monitoring
from fairline.models import quality
from fairline.models.markets import rejected_markets, silver_markets
from fairline.models.mart import MartConfig, mart_from_bronze
from fairline.models.odds import flatten_odds, silver_odds, with_implied_probability
from fairline.session import materialize
from tests.builders import (
    at,
    make_market,
    make_markets_df,
    match,
    make_odds_df,
    make_bookmaker,
    race,
)
from tests.comparing import assert_rows_equal

DAY = date(2026, 7, 1)


@pytest.fixture(scope="module")
def events(spark):
    morning_odds = {
        "Brazil": 2.0,
        "France": 2.5,
        "Spain": 4.0,
        "USA": 10.0,
        "Ghost": 1.0,
    }
    evening_odds = {"Brazil": 1.25, "France": 2.5, "Spain": 5.0, "USA": 5.0}
    return make_odds_df(
        spark,
        race(at(8), make_bookmaker(outrights=morning_odds)),
        race(
            at(20),
            make_bookmaker(outrights=evening_odds, outrights_lay={"Brazil": 2.2}),
            make_bookmaker("book_b", outrights={"Brazil": 2.0, "USA": 8.0}),
        ),
        match(at(20), make_bookmaker(h2h={"Brazil": 2.0, "Draw": 4.0, "France": 4.0})),
        match(at(20), sport_key_requested="tennis"),
    )


@pytest.fixture(scope="module")
def markets(spark):
    morning_ts = at(8, seconds=5)
    evening_ts = at(20, seconds=5)
    return make_markets_df(
        spark,
        make_market(morning_ts, "Brazil", 0.40),
        make_market(evening_ts, "Brazil", 0.44),
        make_market(morning_ts, "FRANCE", 0.30),
        make_market(evening_ts, "FRANCE", 0.34),
        make_market(morning_ts, "Spain", 0.15),
        make_market(evening_ts, "the USA", 0.10),
        make_market(evening_ts, "", 0.5, question="Will it rain?"),
        make_market(evening_ts, "Spain", 0.9, closed=True),
        make_market(evening_ts, "Spain", 0.9, active=None),
        make_market(evening_ts, "Spain", 0.9, outcomes='["Yes","No"]'),
        make_market(evening_ts, "Spain", 0.9, outcome_prices='["n/a", "0.10"]'),
    )


@pytest.fixture(scope="module")
def mart(events, markets):
    return materialize(mart_from_bronze(events, markets))


def test_margin_is_removed_per_snapshot_before_averaging(mart):
    expected = [
        (DAY, "Brazil", 0.45, 0.42, 0.03, 0.03, 0.2),
        (DAY, "France", 0.285, 0.32, -0.035, 0.035, 0.115),
        (DAY, "Spain", 0.1625, 0.15, 0.0125, 0.0125, 0.0625),
    ]
    assert_rows_equal(mart, expected)


def test_mart_uses_configured_bookmaker_and_question_pattern(events, markets):
    custom_mart = mart_from_bronze(
        events, markets, MartConfig(bookmaker="book_b", pattern="Will the (.+) win")
    )
    assert_rows_equal(custom_mart, [(DAY, "USA", 0.2, 0.1, 0.1, 0.1, -0.075)])


def test_name_variants_yield_separate_rows_and_null_outcomes_count_in_normalization(
    spark,
):
    events = make_odds_df(
        spark, race(at(), make_bookmaker(outrights={"Peru": 2.0, None: 2.0}))
    )
    markets = make_markets_df(
        spark, make_market(at(), "Peru", 0.4), make_market(at(), "PERU\u00a0", 0.6)
    )
    assert_rows_equal(
        mart_from_bronze(events, markets).select(
            "team", "draftkings_prob", "divergence"
        ),
        [("Peru", 0.5, 0.1), ("Peru", 0.5, -0.1)],
    )


def test_silver_and_rejected_row_counts_reconcile(events, markets):
    assert silver_odds(events).count() == 14
    assert silver_markets(markets).count() == 7
    reason_counts = rejected_markets(markets).groupBy("reason").count()
    assert_rows_equal(
        reason_counts, [("not_open", 2), ("not_binary", 1), ("no_yes_price", 1)]
    )


def test_null_and_empty_arrays_yield_no_quotes(spark):
    empty_bookmakers = [
        None,
        {"key": "a"},
        {"key": "b", "markets": [None, {"key": "h2h"}]},
        make_bookmaker(h2h={}),
    ]
    events = make_odds_df(
        spark, race(at(), *empty_bookmakers), race(at(), bookmakers=None), race(at())
    )
    assert flatten_odds(events).count() == 0


def test_headline_kpis(mart):
    expected = (
        DAY,
        3,
        "France",
        0.035,
        0.3775 / 3,
        "01 Jul 2026",
        "3.5 pts",
        "12.6 pts",
    )
    assert_rows_equal(dashboard.headline_kpis(mart), [expected])


def test_rankings(mart, markets):
    def collect_teams(ranked_df):
        return [row.team for row in ranked_df.orderBy("position").collect()]

    assert collect_teams(dashboard.divergence_ranking(mart)) == [
        "France",
        "Brazil",
        "Spain",
    ]
    assert collect_teams(dashboard.top_favourites(mart, k=2)) == ["Brazil", "France"]
    team_names = collect_teams(dashboard.team_list(silver_markets(markets)))
    assert team_names == ["Brazil", "FRANCE", "Spain", "the USA"]


def test_price_movement_matches_names_exactly(mart, markets):
    silver_df = silver_markets(markets)
    favourites_df = dashboard.price_movement(silver_df, mart).select(
        "team", "yes_price"
    )
    assert_rows_equal(
        favourites_df, [("Brazil", 0.40), ("Brazil", 0.44), ("Spain", 0.15)]
    )
    assert dashboard.price_movement(silver_df, mart, ["FRANCE", "FRANCE"]).count() == 2
    assert dashboard.price_movement(silver_df, mart, []).count() == 0


def test_latest_quotes(spark, events, mart):
    quotes = dashboard.latest_quotes(silver_odds(events))
    assert (quotes.count(), dashboard.favourite_quotes(quotes, mart).count()) == (6, 4)
    lay_only_df = make_odds_df(
        spark, race(at(21), make_bookmaker(outrights_lay={"Brazil": 2.0}))
    )
    assert dashboard.latest_quotes(silver_odds(events.union(lay_only_df))).count() == 0


def test_unmatched_teams_distinguishes_missing_snapshot_from_name_mismatch(
    spark, events, markets
):
    two_day_markets = markets.union(
        make_markets_df(spark, make_market(at(day=2), "Brazil", 0.4))
    )
    unmatched_df = monitoring.unmatched_teams(
        silver_odds(events), silver_markets(two_day_markets)
    )
    expected = [
        (DAY, "bookmaker", "USA", 2, "no_name_match"),
        (DAY, "market", "the USA", 1, "no_name_match"),
        (date(2026, 7, 2), "market", "Brazil", 1, "no_snapshot"),
    ]
    assert_rows_equal(unmatched_df, expected)


def test_valid_models_pass_all_quality_checks(events, markets, mart):
    models = {
        "silver_odds": silver_odds(events),
        "silver_markets": silver_markets(markets),
        "divergence_mart": mart,
    }
    assert [row.passed for row in quality.quality_report(models).collect()] == [
        True
    ] * 13


def test_range_checks_detect_invalid_rows(spark):
    prices = [(str(price), price) for price in (0.0, 1.0, 0.5, -2.0, 2.0, None)]
    quotes = flatten_odds(
        make_odds_df(spark, race(at(), make_bookmaker(outrights=prices)))
    )
    violations_df = quality.probability_violations(with_implied_probability(quotes))
    assert {row.decimal_odds for row in violations_df.collect()} == {
        0.0,
        1.0,
        0.5,
        -2.0,
    }

    valid_prices = ["[0, 1]", "[1, 0]", "[0.4]", "[0.5, 0.55]"]
    invalid_prices = ["[0.5, 0.4]", "[0.6, 0.5]", "[1.2, -0.2]", "[1.2]"]
    rows = (
        make_market(at(), "Peru", 0, slug=pair, outcome_prices=pair)
        for pair in valid_prices + invalid_prices
    )
    violations_df = quality.price_violations(
        silver_markets(make_markets_df(spark, *rows))
    )
    assert {row.slug for row in violations_df.collect()} == set(invalid_prices)
