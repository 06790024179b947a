"""Tests for column functions on typical and edge-case values. Malformed inputs are synthetic."""

from datetime import date, datetime

import pytest

from fairline.functions import display, jsontext, names, numbers, power, text, times
from fairline.functions.power import power_exponent
from fairline.sources.feeds import snake_case
from tests.builders import make_df


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, data_type: str, values) -> list:
        df = make_df(spark, f"value {data_type}", [(value,) for value in values])
        return df.select(column_fn("value")).toArrow().column(0).to_pylist()

    return evaluate


@pytest.fixture
def check(apply):
    def assert_cases(column_fn, data_type: str, cases: dict) -> None:
        assert dict(zip(cases, apply(column_fn, data_type, cases))) == cases

    return assert_cases


def test_safe_double_parses_only_finite_decimal_numbers(check):
    valid = {" 0.5 ": 0.5, "4.1e-2": 0.041, "-3": -3.0, ".5": 0.5, "+1.": 1.0}
    invalid = [
        "",
        "n/a",
        "NaN",
        "Infinity",
        "1e999",
        "0.5d",
        "0x1p3",
        "1_0",
        "0.5\n",
        None,
    ]
    check(numbers.safe_double, "string", valid | dict.fromkeys(invalid))


def test_parse_outcome_price_accepts_only_well_formed_arrays(check):
    valid = [
        '["0.4", "0.6"]',
        "[0.4, 0.6]",
        '["0.4"]',
        ' [" 4e-1",null] ',
        '["0.4", {"a": 1}]',
    ]
    invalid = [
        "[]",
        '[null, "1"]',
        '["0.4", "0',
        "['0.4']",
        '["0.4"] x',
        '["0.4"]]',
        "0.4",
    ]
    cases = dict.fromkeys(valid, 0.4) | dict.fromkeys(
        [*invalid, "[true]", "[[1]]", "", None]
    )
    check(lambda value: jsontext.parse_outcome_price(value, 0), "string", cases)
    has_price_cases = {
        key: price is not None for key, price in cases.items() if key is not None
    }
    check(lambda value: jsontext.has_outcome_price(value, 0), "string", has_price_cases)
    second_price_cases = {'["0.4", "0.6"]': 0.6, '["0.4"]': None, '["x", 1]': 1.0}
    check(
        lambda value: jsontext.parse_outcome_price(value, 1),
        "string",
        second_price_cases,
    )


def test_is_object_array_accepts_only_strict_json_arrays_of_objects(check):
    valid = ["[]", "[{}]", ' [\n{"a": [1]},\n{"a": 1, "a": 2}\n]\n']
    invalid = [
        "[",
        "[{}",
        "[{}]]",
        "[{}] x",
        "{}",
        "[null]",
        "[1]",
        "[[]]",
        "[{},]",
        "null",
        "",
    ]
    nonstandard = ["[{'a': 1}]", '[{"a": NaN}]', "[{a: 1}]"]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(
        [*invalid, *nonstandard, None], False
    )
    check(jsontext.is_object_array, "string", cases)


def test_round_probability_rounds_near_ties_away_from_zero(check, apply):
    cases = {
        0.00015: 0.0002,
        -0.00015: -0.0002,
        0.12345 - 5e-13: 0.1235,
        0.12345 - 5e-12: 0.1234,
    }
    check(numbers.round_probability, "double", cases | {1e20: 1e20, None: None})
    assert str(apply(numbers.round_probability, "double", [-1e-9])) == "[0.0]"


def test_parse_utc_converts_iso_timestamps_to_utc(check):
    cases = {
        "2026-07-20T00:00:00Z": datetime(2026, 7, 20),
        "2026-07-19T20:00:00.25-04:00": datetime(2026, 7, 20, 0, 0, 0, 250_000),
        "2026-03-08T02:30:00": datetime(2026, 3, 8, 2, 30),
        "2026-11-01T06:30:00Z": datetime(2026, 11, 1, 6, 30),
        "2026-07-20": datetime(2026, 7, 20),
    }
    check(
        times.parse_utc,
        "string",
        cases | dict.fromkeys(["soon", "2026", "2026-13-01", None]),
    )


def test_hour_bucketing_ignores_session_timezone_dst_gap(check):
    dst_gap_ts = datetime(2026, 3, 8, 2, 30)
    check(times.hour_start, "timestamp_ntz", {dst_gap_ts: datetime(2026, 3, 8, 2)})
    expected_bucket = (dst_gap_ts - datetime.min) // times.HOUR
    check(
        lambda value: times.time_bucket(value, times.HOUR),
        "timestamp_ntz",
        {dst_gap_ts: expected_bucket},
    )


def test_team_key_trims_spaces_but_keeps_accents_and_tabs(check):
    check(
        names.team_key,
        "string",
        {" PERÚ\u00a0": "perú", "\tPeru": "\tperu", None: None},
    )
    check(names.plain_spelling, "string", {"são tomé f.c.": "sao tome f c"})


def test_team_extraction_is_greedy_unanchored_and_case_sensitive(check):
    cases = {
        "Relisted: Will Peru  win the 2026 FIFA World Cup final?": "Peru ",
        "Will Chile or Will Peru win the 2026 FIFA World Cup?": "Chile or Will Peru",
        "will Peru win the 2026 FIFA World Cup?": None,
    }
    check(names.extract_team, "string", cases)


def test_trigrams_are_distinct_and_count_code_points(check):
    check(names.trigrams, "string", {"aaaa": [" aa", "aaa", "aa "], "🏆": [" 🏆 "]})


def test_display_formatting(check):
    check(display.percent_text, "double", {0.1625: "16.3%", 0.45: "45.0%", None: None})
    check(display.signed_percent_text, "double", {0.0: "+0.00%", -0.0035: "-0.35%"})
    check(display.points_text, "double", {0.035: "3.5 pts", -0.0001: "0.0 pts"})
    check(display.rows_text, "bigint", {1234: "1,234 rows", 0: "0 rows"})
    check(display.date_text, "date", {date(2026, 7, 4): "04 Jul 2026"})
    check(
        display.source_label, "string", {"polymarket_prob": "Polymarket", "other": None}
    )


def test_proper_names_skip_all_caps_words(check):
    cases = {"The Reds lose Seán O'Dare. BIG BLOW": ["Reds", "Seán O'Dare"]}
    check(text.proper_names, "string", cases)


def test_power_exponent_normalizes_probabilities_including_extreme_odds(apply):
    extreme_books = [[1.000001, 1e6], [1.001] * 50, [1e9, 1e9]]
    books = [[1.9, 1.9], [3.0, 4.0], [2.0, None, 0.5, 3.0], *extreme_books]
    for prices, exponent in zip(books, apply(power_exponent, "array<double>", books)):
        total = sum(price**-exponent for price in prices if price and price > 1)
        assert total == pytest.approx(1, abs=1e-12)
    assert apply(power_exponent, "array<double>", [[2.0, 1.0], [], None]) == [None] * 3


def test_power_exponent_raises_on_non_convergence(apply, monkeypatch):
    monkeypatch.setattr(power, "MAX_STEPS", 1)
    with pytest.raises(Exception, match="did not settle"):
        apply(power_exponent, "array<double>", [[3.0, 4.0]])


def test_snake_case():
    cases = {
        "oneDayPriceChange": "one_day_price_change",
        "imageURLPath": "image_url_path",
        "volume24hUSD": "volume24h_usd",
        "volumeNum": "volume_num",
        "a.b c": "a_b_c",
        "id": "id",
    }
    assert {field: snake_case(field) for field in cases} == cases
