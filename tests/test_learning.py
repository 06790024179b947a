"""Tests for fitted models, using exact solutions where available and holdout accuracy otherwise.

The articles, and the people and teams they mention, are synthetic.
"""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, max_by

from fairline.learning.articles import classify_articles, fit_event_model
from fairline.learning.embeddings import match_by_price, price_candidates, resolve_names
from fairline.learning.extraction import extract_events
from fairline.learning.forecasts import calibrate_prices, forecast_matches
from fairline.learning.players import resolve_players
from fairline.learning.ratings import team_ratings
from fairline.plans import fitted
from fairline.plans.catalog import load_sql
from tests.builders import (
    WORLD_CUP,
    at,
    make_df,
    make_market,
    make_markets_df,
    make_odds_df,
    make_bookmaker,
    race,
)
from tests.comparing import assert_rows_equal, collect_rows, run_sql

CUTOFF = at(day=10)
OUTCOMES = ["home", "draw", "away"]
PROBABILITY_COLUMNS = [f"{side}_prob" for side in OUTCOMES]


def make_forecasts_df(spark, train: list[tuple], test: list[tuple]):
    """Build a DataFrame with one forecast per market from (price, result) pairs."""
    rows = [(at(day=2), *pair) for pair in train] + [(CUTOFF, *pair) for pair in test]
    schema = """market_id bigint, snapshot_ts timestamp_ntz, resolved_at timestamp_ntz,
        yes_price double, result int"""
    return make_df(
        spark, schema, [(market_id, at(), *row) for market_id, row in enumerate(rows)]
    )


def test_calibration_is_monotonic_unbiased_and_generalizes_to_holdout(
    spark, medium_tables
):
    scored = fitted.price_calibration_model(spark, medium_tables).toArrow().to_pandas()
    assert (
        len(scored) == run_sql(medium_tables, load_sql("market_brier_scores")).num_rows
    )
    assert scored.sort_values("last_price").calibrated_prob.is_monotonic_increasing
    train = scored[scored.fold == "train"]
    test = scored[scored.fold == "test"]
    assert train.calibrated_prob.mean() == pytest.approx(train.result.mean(), abs=0.001)
    brier_scores = (
        test[["calibrated_prob", "last_price"]].sub(test.result, axis=0).pow(2).mean()
    )
    assert brier_scores.calibrated_prob <= brier_scores.last_price + 0.02


def test_calibration_corrects_bias_without_leaking_test_labels(spark):
    train = [(0.3, int(n < 10)) for n in range(100)] + [
        (0.7, int(n < 40)) for n in range(100)
    ]
    calibrated_probs = [
        calibrate_prices(make_forecasts_df(spark, train, [(0.7, result)]), CUTOFF)
        .where("fold = 'test'")
        .first()["calibrated_prob"]
        for result in (0, 1)
    ]
    assert calibrated_probs[0] == calibrated_probs[1] == pytest.approx(0.4, abs=0.01)


def test_calibration_handles_degenerate_training_data(spark):
    def fit_calibration_map(train):
        scored = calibrate_prices(make_forecasts_df(spark, train, []), CUTOFF)
        return dict(scored.select("last_price", "calibrated_prob").collect())

    assert fit_calibration_map([(0.2, 1), (0.9, 1)]) == {0.2: 0.2, 0.9: 0.9}
    assert fit_calibration_map([(0.0, 1), (1.0, 0)] * 50) == pytest.approx(
        {0.0: 0.5, 1.0: 0.5}
    )


def test_match_forecasts_are_unbiased_and_generalize_to_holdout(spark, medium_tables):
    scored = fitted.match_outcome_model(spark, medium_tables).toArrow().to_pandas()
    lines_by_event = (
        run_sql(medium_tables, load_sql("closing_lines"))
        .to_pandas()
        .groupby("event_id")
    )
    assert (
        dict(zip(scored.event_id, scored.bookmakers)) == lines_by_event.size().to_dict()
    )
    baseline = (
        lines_by_event[PROBABILITY_COLUMNS].mean().loc[scored.event_id].to_numpy()
    )
    probs = scored[PROBABILITY_COLUMNS].to_numpy()
    labels = np.column_stack([scored.winner == side for side in OUTCOMES])
    train_mask = scored.fold == "train"
    test_mask = scored.fold == "test"
    assert probs.min() >= 0 and probs.sum(axis=1) == pytest.approx(1)
    assert probs[train_mask].mean(axis=0) == pytest.approx(
        labels[train_mask].mean(axis=0), abs=0.001
    )
    brier_scores = [
        ((pred - labels) ** 2).sum(axis=1)[test_mask].mean()
        for pred in (probs, baseline)
    ]
    assert brier_scores[0] <= brier_scores[1] + 0.04


def test_match_forecast_falls_back_to_mean_line_with_single_training_class(spark):
    schema = "event_id string, home_prob double, draw_prob double, away_prob double"
    lines = [("a", 0.5, 0.0, 0.5), ("a", 0.7, 0.2, 0.1), ("b", 0.1, 0.0, 0.9)]
    closing_lines = make_df(spark, schema, lines)
    results = make_df(
        spark, "match_results", [("a", at(), "home"), ("b", at(), "void")]
    )
    expected = [
        ("a", "train", 2, "home", 0.6, 0.1, 0.3),
        ("b", "open", 1, None, 0.1, 0.0, 0.9),
    ]
    assert_rows_equal(forecast_matches(closing_lines, results, CUTOFF), expected)


@pytest.mark.parametrize("pairings_per_task", [10, 1000])
def test_ratings_match_ridge_solution_regardless_of_task_size(spark, pairings_per_task):
    rng = random.Random(1)
    lines = [("self", "small", "0", " 0", 0.9, 0.1)]
    expected = []
    for sport, num_teams, num_matches in (("large", 7, 40), ("small", 2, 3)):
        design, log_odds = np.zeros((num_matches, num_teams)), np.zeros(num_matches)
        for i in range(num_matches):
            home, away = rng.sample(range(num_teams), 2)
            design[i, [home, away]] = 1, -1
            for home_prob in (rng.uniform(0.1, 0.7), rng.uniform(0.1, 0.7)):
                lines.append((str(i), sport, str(home), str(away), home_prob, 0.2))
                log_odds[i] += math.log(home_prob / 0.2) / 2
        ratings = np.linalg.solve(
            design.T @ design + np.eye(num_teams), design.T @ log_odds
        )
        strengths = np.exp(ratings).tolist()
        expected += [
            (sport, str(t), int(abs(design[:, t]).sum()), strengths[t])
            for t in range(num_teams)
        ]
    schema = """event_id string, sport_key string, home_team string, away_team string,
        home_prob double, away_prob double"""
    assert_rows_equal(
        team_ratings(make_df(spark, schema, lines), pairings_per_task), expected
    )


def make_articles_df(spark, *articles: tuple):
    """Build an articles DataFrame from (timestamp, tag, headline, body, label) tuples."""
    rows = [
        (article_id, ts, None, *rest) for article_id, (ts, *rest) in enumerate(articles)
    ]
    return make_df(spark, "news_articles", rows)


def test_classifier_meets_minimum_holdout_accuracy(spark, medium_tables):
    test_df = fitted.news_event_classifier(spark, medium_tables).where("fold = 'test'")
    assert (
        test_df.agg(expr("avg(int(predicted_label = event_label))")).first()[0] >= 0.7
    )


def test_classifier_ignores_case_duplicates_and_test_labels(spark):
    articles = make_articles_df(
        spark,
        (at(), None, "Torn calf", None, "injury"),
        (at(), None, None, "Red card", "suspension"),
        (None, None, "RED CARD", None, "preview"),
        (at(), None, "torn calf", "", None),
    )
    expected = [
        (0, "train", "injury", "injury"),
        (1, "train", "suspension", "suspension"),
        (2, "test", "preview", "suspension"),
        (3, "unlabelled", None, "injury"),
    ]
    assert_rows_equal(classify_articles(articles.union(articles), CUTOFF), expected)
    for predicate, expected_label in (
        ("article_id > 1", None),
        ("article_id != 1", "injury"),
    ):
        predictions = classify_articles(articles.where(predicate), CUTOFF)
        assert {row.predicted_label for row in predictions.collect()} == {
            expected_label
        }


def test_extracts_person_and_absence_from_supporting_sentences(spark):
    labelled = make_articles_df(
        spark,
        (
            at(),
            "Elm City",
            "Torn calf",
            "The injured striker will miss weeks.",
            "injury",
        ),
        (
            at(),
            "Oak City",
            "Red card",
            "The defender is banned for games.",
            "suspension",
        ),
        (at(), "Ash Rovers", "Tickets", "Fans expect a tight contest.", "preview"),
    )
    body = (
        "Ivo Marsh is banned for 2 games. Fir City and Ash Rovers lose Zoë Brandt to a torn calf. "
        "The injured striker will miss three weeks."
    )
    unlabelled = make_articles_df(spark, (at(9), "Ash Rov.", "TORN CALF", body, None))
    articles = labelled.union(unlabelled.withColumn("article_id", lit(9)))
    events = collect_rows(extract_events(articles, fit_event_model(labelled)))
    assert {row[0]: row[2:7] for row in events} == {
        0: ("elm city", None, "injury", None, None),
        1: ("oak city", None, "suspension", None, None),
        9: ("ash rovers", "Zoë Brandt", "injury", 3, "weeks"),
    }


def test_injury_absence_is_not_extracted_from_suspension_sentence(spark):
    labelled = make_articles_df(
        spark,
        (
            at(),
            "Elm City",
            "A heavy fall",
            "After a heavy fall he is expected to miss.",
            "injury",
        ),
        (
            at(),
            "Oak City",
            "Red card",
            "The defender is banned for games.",
            "suspension",
        ),
    )
    headline = "Bonirubesh City will be without Nivemb Jeveneld after a heavy fall"
    ban_sentence = "Nivemb Jeveneld of Bonirubesh City banned for 4 games."
    bodies = [
        f"{ban_sentence} Nivemb Jeveneld is expected to miss 4 weeks.",
        ban_sentence,
    ]
    articles = make_articles_df(
        spark, *((at(), "Bonirubeshh City", headline, body, None) for body in bodies)
    )
    events = extract_events(articles, fit_event_model(labelled))
    assert_rows_equal(
        events.select("article_id", "kind", "absence_length", "absence_unit"),
        [(0, "injury", 4, "weeks"), (1, "injury", None, None)],
    )


def test_player_name_variants_resolve_to_canonical_name(spark):
    articles = make_articles_df(
        spark,
        (
            at(),
            "Elm City",
            "Zoë Brandt is fit",
            "Elm City need Zoë Brandt. Brandt agrees.",
            None,
        ),
        (
            at(),
            "Elm Cityy",
            "ZOE BRANDT IS FIT",
            "Elm City miss Zoë Brant; Z. Brant knows.",
            None,
        ),
        (at(), "Elm City", None, "Ivo Marsh passed to Ada Marsh. Marsh scored.", None),
        (at(), "Oak City", "Zoë Brant is another", None, None),
        (None, None, None, None, None),
    )
    resolved = resolve_players(articles.union(articles))
    expected = [
        (0, "elm city", "Zoë Brandt", "Zoë Brandt", "exact", 2, True),
        (0, "elm city", "Brandt", "Zoë Brandt", "surname", 1, False),
        (1, "elm city", "Zoe Brandt", "Zoë Brandt", "spelling", 1, True),
        (1, "elm city", "Zoë Brant", "Zoë Brandt", "spelling", 1, False),
        (1, "elm city", "Z. Brant", "Zoë Brandt", "surname", 1, False),
        (2, "elm city", "Ivo Marsh", "Ivo Marsh", "exact", 1, False),
        (2, "elm city", "Ada Marsh", "Ada Marsh", "exact", 1, False),
        (3, "oak city", "Zoë Brant", "Zoë Brant", "exact", 1, True),
    ]
    assert_rows_equal(resolved, expected)


def make_price_random_walks(spark, num_teams: int):
    """Generate 30 days of log prices for each canonical team name and a noisy alias of it."""
    rng = np.random.default_rng(num_teams)
    walks = rng.uniform(-7, -1, (num_teams, 1)) + rng.normal(
        0, 0.15, (num_teams, 30)
    ).cumsum(axis=1)
    alias_walks = walks + rng.normal(0, 0.08, walks.shape)
    rows = [
        ("Cup", f"{prefix} {team}", at(day=day + 1).date(), log_price)
        for prefix, log_prices in (("team", walks), ("alias", alias_walks))
        for (team, day), log_price in np.ndenumerate(log_prices)
    ]
    name_schema = "competition string, name string"
    log_prices = make_df(
        spark, f"{name_schema}, snapshot_date date, level double", rows
    )
    canonical_names = make_df(
        spark, name_schema, [("Cup", f"team {team}") for team in range(num_teams)]
    )
    nearest = ((alias_walks[:, None] - walks) ** 2).sum(axis=2).argmin(axis=1)
    return (
        log_prices,
        canonical_names,
        {f"alias {i}": f"team {team}" for i, team in enumerate(nearest)},
    )


def test_price_matching_scales_linearly_and_finds_nearest_neighbours(spark):
    small, (log_prices, canonical_names, nearest) = make_price_random_walks(
        spark, 200
    ), make_price_random_walks(spark, 400)
    assert (
        price_candidates(log_prices, canonical_names).count()
        < 2.1 * price_candidates(*small[:2]).count()
    )
    pairs = match_by_price(log_prices, canonical_names, threshold=0.55)
    best_matches = dict(
        pairs.groupBy("name").agg(max_by("other_name", "similarity")).collect()
    )
    assert sum(
        best_matches.get(alias) == team for alias, team in nearest.items()
    ) >= 0.95 * len(nearest)


def test_resolves_names_by_spelling_price_and_mentions(spark):
    events, markets = [], []
    for day in range(1, 8):
        probs = {
            "Netherlands": 0.1 * day,
            "Perú": 0.8 - 0.1 * day,
            "Chile": 0.1,
            "Oman": 0.1,
        }
        odds = {team: 1 / prob for team, prob in probs.items()}
        alias_odds = {
            team.replace("Oman", "Oman FC"): price for team, price in odds.items()
        }
        bookmakers = [make_bookmaker(name, outrights=odds) for name in "ab"] + [
            make_bookmaker(outrights=alias_odds)
        ]
        events.append(race(at(day=day), *bookmakers))
        prices = {
            "Holland": 0.095 * day,
            "Peru": 0.002,
            "Chile": 0.1,
            "Oman": 0.1,
            "Fiji": 0.1,
        }
        markets += [
            make_market(at(day=day), team, price) for team, price in prices.items()
        ]
    articles = make_articles_df(
        spark,
        (at(), "La Roja", "Chile name their squad", None, None),
        (
            at(),
            "Atlantis",
            "Ivo Marsh is fit",
            "Ivo Marsh, or Ivo Marssh to some.",
            None,
        ),
        (at(), "Tonga", "Tonga prepare", "Tonga will face Chile.", None),
    )
    resolved = resolve_names(
        make_odds_df(spark, *events), make_markets_df(spark, *markets), articles
    )
    assert_rows_equal(
        resolved.where("matched_by IS DISTINCT FROM 'exact'").drop("similarity"),
        [
            ("odds", WORLD_CUP, "oman fc", "oman", "spelling"),
            ("markets", WORLD_CUP, "peru", "perú", "spelling"),
            ("markets", WORLD_CUP, "holland", "netherlands", "prices"),
            ("markets", WORLD_CUP, "fiji", None, None),
            ("news", None, "la roja", "chile", "mentions"),
            ("news", None, "atlantis", None, None),
            ("news", None, "tonga", None, None),
            ("news_text", None, "ivo marssh", "ivo marsh", "spelling"),
        ],
    )
