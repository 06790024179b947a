"""Tests for the analytics transformations, using small inputs with known results."""

from datetime import date, datetime

import pytest

from fairline.analytics import (
    activity,
    lines,
    margins,
    monitoring,
    news,
    scoring,
    signals,
    spellings,
    value,
)
from fairline.jobs import races
from fairline.models import competitions
from fairline.models.matches import closing_lines, match_odds
from fairline.models.odds import remove_vig
from fairline.plans.catalog import load_sql
from fairline.sources.tables import read_odds
from tests.builders import (
    WORLD_CUP,
    at,
    make_df,
    make_market,
    make_markets_df,
    match,
    make_odds_df,
    make_bookmaker,
    race,
)
from tests.comparing import assert_rows_equal, collect_rows, run_sql


def make_divergence_series(spark, divergence_by_day: dict[int, float]):
    schema = """snapshot_date date, competition string, bookmaker string, team_key string,
        bookmaker_prob double, market_prob double, divergence double"""
    rows = [
        (at(day=day).date(), "Cup", "book", "peru", 0.5 + d, 0.5, d)
        for day, d in divergence_by_day.items()
    ]
    return make_df(spark, schema, rows)


def test_remove_vig_normalizes_each_book_with_duplicate_rows(spark):
    prices = [("A", 2.0), ("A", 2.0), ("B", 4.0), ("C", 1.0)]
    row = race(at(), make_bookmaker(outrights=prices, h2h={"A": 9.0}))
    fair_probs = remove_vig(make_odds_df(spark, row, row)).select("fair_probability")
    assert_rows_equal(fair_probs, [(0.4,), (0.4,), (0.2,), (1.0,)] * 2)


def test_match_odds_maps_sides_by_name_and_closing_lines_exclude_in_play(spark):
    dirty_prices = [(" BRAZIL", 1.5), ("Brazil", 2.0), ("France", 2.0), ("Peru", 9.0)]
    events = make_odds_df(
        spark,
        match(at(8), make_bookmaker(h2h=dirty_prices)),
        match(at(9), make_bookmaker(h2h={"Brazil": 2.0, "Draw": 3.0})),
        match(
            at(day=30), make_bookmaker(h2h={"Brazil": 2.0, "draw": 4.0, "France": 4.0})
        ),
    )
    columns = ["snapshot_ts", "home_prob", "draw_prob", "away_prob"]
    pre_match = (at(8), 0.5, 0.0, 0.5)
    in_play = (at(day=30), 0.5, 0.25, 0.25)
    assert_rows_equal(match_odds(events).select(columns), [pre_match, in_play])
    assert_rows_equal(closing_lines(match_odds(events)).select(columns), [pre_match])


def test_outlier_price_is_flagged_as_arbitrage_and_value_bet(spark):
    even_books = [
        make_bookmaker(name, h2h={"Brazil": 1.9, "France": 1.9}) for name in "cba"
    ]
    matches = match_odds(
        make_odds_df(
            spark,
            match(
                at(),
                *even_books,
                make_bookmaker("z", h2h={"Brazil": 2.5, "France": 1.5}),
            ),
        )
    )
    expected_arbitrage = (
        "match",
        at(),
        2.5,
        "z",
        None,
        None,
        1.9,
        "a",
        0.4 + 1 / 1.9,
        True,
    )
    assert_rows_equal(lines.arbitrage_scan(matches), [expected_arbitrage])
    bets = value.value_bets(matches)
    stakes = bets.select("bookmaker", "side", "edge", "kelly_stake")
    assert_rows_equal(stakes, [("z", "home", 0.25, 1 / 6)])
    results = make_df(
        spark, "match_results", [("match", at(1), "away"), ("match", at(2), "home")]
    )
    assert_rows_equal(value.value_bet_returns(bets, results), [("z", 1, 1, 0.25, 1.5)])


def test_consensus_counts_each_bookmaker_once(spark):
    prices = {"a": 2.0, "b": 3.0, "c": 6.0, "d": 8.0}
    bookmakers = [
        make_bookmaker(name, outrights={"Peru": p, "Chile": 2.0})
        for name, p in prices.items()
    ]
    events = make_odds_df(spark, race(at(), *bookmakers), race(at(), bookmakers[0]))
    peru_consensus = lines.bookmaker_consensus(events).filter("outcome_key = 'peru'")
    assert_rows_equal(
        peru_consensus, [("race", at(), "outrights", "peru", 4, 0.325, 0.2, 0.5)]
    )


def test_spread_pairs_the_highest_back_with_the_lowest_lay(spark):
    back = [("Peru", 2.0), ("Peru", 1.5), ("Chile", 3.0)]
    lay = [("Peru", 2.5), ("Peru", 4.0)]
    events = make_odds_df(
        spark,
        match(
            at(), make_bookmaker("x", h2h=back, h2h_lay=lay), make_bookmaker(h2h=back)
        ),
    )
    expected = ("match", at(), "x", "h2h", "Peru", 2.0, 2.5, 0.5, 0.1)
    assert_rows_equal(margins.back_lay_spread(events), [expected])


def test_daily_bars_break_timestamp_ties_by_max_price_and_handle_date_gaps(spark):
    prices = [
        (at(8), 0.2, 5.0),
        (at(8), 0.4, None),
        (at(20), 0.3, 7.0),
        (at(day=9), 0.5, 4.0),
    ]
    markets = make_markets_df(
        spark, *(make_market(t, "Peru", p, volume_num=v) for t, p, v in prices)
    )
    expected = [
        (2, 0.4, 0.4, 0.2, 0.3, 0.3, 7.0, None),
        (1, 0.5, 0.5, 0.5, 0.5, 0.5, 4.0, -3.0),
    ]
    assert_rows_equal(
        activity.daily_bars(markets).drop("market_id", "snapshot_date"), expected
    )


def test_suppressed_threshold_crossing_does_not_alert_or_reset_cooldown(spark):
    divergence_by_day = {
        1: 0.2,
        2: 0.0,
        3: 0.2,
        4: 0.1,
        5: 0.2,
        6: -0.2,
        20: 0.2,
        21: 0.0,
        22: -0.2,
    }
    alerts = signals.divergence_alerts(make_divergence_series(spark, divergence_by_day))
    assert_rows_equal(
        alerts.selectExpr("day(snapshot_date)", "alert_number"),
        [(1, 1), (5, 2), (22, 3)],
    )


def test_outliers_require_four_recent_baseline_days_with_nonzero_variance(spark):
    varying = {1: 0.01, 2: -0.01, 3: 0.01, 4: -0.01, 8: 0.3}
    flat = {20: 0.0, 21: 0.0, 22: 0.0, 23: 0.0, 24: 0.3}
    outliers = signals.divergence_outliers(
        make_divergence_series(spark, varying | flat)
    )
    assert_rows_equal(
        outliers.selectExpr("day(snapshot_date)", "baseline_days"), [(8, 4)]
    )


def test_lead_lag_correlation_detects_one_day_bookmaker_lag(spark):
    series = make_divergence_series(spark, dict.fromkeys(range(1, 15), 0.0)).selectExpr(
        "* EXCEPT (market_prob, bookmaker_prob)",
        "sin(pow(day(snapshot_date), 2)) AS market_prob",
        "sin(pow(day(snapshot_date) - 1, 2)) AS bookmaker_prob",
    )
    corr_by_lag = dict(
        signals.lead_lag_correlation(series).select("lag_days", "correlation").collect()
    )
    assert corr_by_lag.pop(1) == 1.0 and max(corr_by_lag.values()) < 0.9


def test_market_results_do_not_fall_back_to_superseded_resolution(spark):
    tied_rows = [(2, at(2), outcome) for outcome in ("Yes", "No", None)]
    resolutions = make_df(
        spark, "market_resolutions", [(1, at(1), "Yes"), (1, at(2), None), *tied_rows]
    )
    assert_rows_equal(scoring.market_results(resolutions), [(2, at(2), 0)])


def test_schedule_gaps_account_for_london_dst(spark):
    poll_times = [
        datetime(2026, 3, 28, 8, 59),
        datetime(2026, 3, 29, 7),
        datetime(2026, 3, 29, 20),
    ]
    markets = make_markets_df(
        spark, *(make_market(ts, "Peru", 0.4) for ts in poll_times * 2)
    )
    slots = monitoring.schedule_gaps(make_odds_df(spark), markets)
    assert_rows_equal(
        slots.selectExpr("day(slot_ts)", "hour(slot_ts)", "runs", "missed"),
        [(28, 8, 1, False), (28, 20, 0, True), (29, 7, 1, False), (29, 19, 0, True)],
    )


def test_quota_usage_resets_monthly_and_ignores_invalid_headers(spark):
    def make_quota_response(response_id, day, status, remaining):
        headers = [{"name": "X-Requests-Remaining", "value": remaining}]
        return (response_id, at(day=day), "golf", "h2h", status, headers, "[]")

    july_rows = [
        make_quota_response(1, 30, 200, "12"),
        make_quota_response(2, 31, 200, "-3"),
        make_quota_response(3, 31, 404, "1"),
    ]
    august_row = make_quota_response(4, 32, 200, None)
    usage = monitoring.quota_usage(
        make_df(spark, "odds_responses", [*july_rows, august_row])
    )
    assert_rows_equal(
        usage.select("snapshot_date", "month_credits", "min_remaining"),
        [
            (date(2026, 7, 30), 2, 12),
            (date(2026, 7, 31), 4, None),
            (date(2026, 8, 1), 2, None),
        ],
    )


def test_news_price_impact_and_first_mover(spark):
    redelivered = (1, at(10), None, "PERU ")
    too_early = (2, at(1), None, "Peru")
    articles = make_df(spark, "news_articles", [redelivered, redelivered, too_early])
    prices_by_hour = {9: 0.40, 11: 0.42, 12: 0.30, 34: 0.25, 35: 0.9}
    markets = make_markets_df(
        spark, *(make_market(at(h), "Peru", p) for h, p in prices_by_hour.items())
    )
    odds_by_hour = {10: 2.0, 14: 4.0}
    events = make_odds_df(
        spark,
        *(
            race(at(h), make_bookmaker(outrights={"Peru": p, "Chile": 2.0}))
            for h, p in odds_by_hour.items()
        ),
    )
    bookmaker_points = competitions.bookmaker_points(events)
    market_points = competitions.market_points(markets)
    expected_impact = (1, WORLD_CUP, "peru", at(10), None, 0.40, 0.25, -0.15)
    assert_rows_equal(
        news.news_price_impact(articles, market_points), [expected_impact]
    )
    expected_first_mover = (1, WORLD_CUP, "peru", at(14), at(12), "market")
    assert_rows_equal(
        news.news_first_mover(articles, bookmaker_points, market_points),
        [expected_first_mover],
    )


def test_team_aliases_join_previously_unmatched_team(spark):
    events = make_odds_df(
        spark, race(at(), make_bookmaker(outrights={"Netherlands": 2.0, "Chile": 2.0}))
    )
    markets = make_markets_df(
        spark, make_market(at(), "the Netherlands", 0.4), make_market(at(), "Oman", 0.1)
    )
    assert_rows_equal(
        spellings.team_name_matches(events, markets).drop("competition"),
        [("the netherlands", "netherlands", 11 / 14), ("oman", None, None)],
    )
    assert competitions.competition_divergence(events, markets).count() == 0
    aliases = spellings.team_name_clusters(events, markets)
    divergence = competitions.competition_divergence(events, markets, aliases)
    assert_rows_equal(
        divergence.select("team_key", "divergence"), [("netherlands", 0.1)]
    )


def test_briefing_summarizes_each_day_and_omits_missing_metrics(spark, warehouse):
    prices = [
        (1, "USA", 0.5),
        (1, "Rio FC", 0.3),
        (2, "USA ", 0.48),
        (2, "Rio FC", 0.4),
    ]
    prices.append((2, "Usa", 0.48))
    markets = make_markets_df(
        spark, *(make_market(at(day=d), team, p) for d, team, p in prices)
    )
    events = make_odds_df(
        spark, race(at(day=2), make_bookmaker(outrights={"usa": 1.6, "RIO FC": 1.6}))
    )
    races.publish_race_tables(warehouse, events, markets)
    briefings = races.load_briefing(warehouse)
    assert {"/gold/" in file for file in briefings.inputFiles()} == {True}
    first_day, second_day = briefings.orderBy("snapshot_date").collect()
    assert first_day.headline == f"USA lead the {WORLD_CUP} race at 50.0%"
    assert first_day.briefing.endswith("favourites at 50.0% in a field of 2.")
    assert second_day.headline == f"Rio FC surge 10.0 pts in the {WORLD_CUP} race"
    for phrase in (
        "USA lost the most, 2.0 pts",
        "Rio FC 10.0 pts above",
        "margin averaged 25.0%",
    ):
        assert phrase in second_day.briefing


def test_margin_quantiles_are_within_one_percent_rank_error(spark, medium_tables):
    overrounds = {}
    for *_, bookmaker, market_type, overround in collect_rows(
        run_sql(medium_tables, load_sql("complete_books"))
    ):
        overrounds.setdefault((bookmaker, market_type), []).append(overround)
    estimates = collect_rows(
        margins.margin_quantiles(read_odds(spark, medium_tables).repartition(5))
    )
    assert len(estimates) == len(overrounds)
    for bookmaker, market_type, book_count, *quantiles in estimates:
        exact = sorted(overrounds[bookmaker, market_type])
        assert book_count == len(exact)
        for percentile, estimate in zip((5, 50, 95), quantiles):
            low, high = (
                exact[-(-(percentile + offset) * book_count // 100) - 1]
                for offset in (-1, 1)
            )
            assert low - 1e-9 <= estimate <= high + 1e-9


def test_active_market_estimates_are_accurate_above_sketch_size_and_ignore_duplicates(
    spark,
):
    markets = spark.range(400_000).selectExpr(
        "id % 40000 + id div 40000 * 5000 AS market_id",
        "timestampadd(DAY, id div 40000, TIMESTAMP_NTZ '2026-07-01') AS snapshot_ts",
        "true AS active",
        "false AS closed",
    )
    estimates = sorted(collect_rows(activity.active_markets(markets).drop("row_count")))
    for day, (_, *counts) in enumerate(estimates):
        exact = [40_000, 40_000 + 5000 * min(day, 6), 40_000 + 5000 * day]
        assert counts == pytest.approx(exact, rel=0.05)
    duplicated = markets.union(markets).repartition(3)
    assert_rows_equal(activity.active_markets(duplicated).drop("row_count"), estimates)
