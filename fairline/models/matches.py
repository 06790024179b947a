"""Head-to-head match odds, pivoted into home, draw and away columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fairline.functions.names import team_key
from fairline.models.odds import flatten_odds, filter_valid_odds
from fairline.operators.ranking import greatest_per_key

SIDES = ("home", "draw", "away")
SIDE_PROBABILITY_COLUMNS = tuple(f"{side}_prob" for side in SIDES)
FIXTURE_KEYS = ("sport_key", "commence_time", "home_team", "away_team")


def match_odds(events: DataFrame) -> DataFrame:
    """Return vig-free probabilities per match, snapshot and bookmaker that prices both teams.

    Quotes are assigned to a side by comparing team keys. Each side takes its highest price, so
    duplicate quotes have no effect. The draw probability is 0 when there is no draw quote.
    """
    keyed_events = events.withColumns(
        {"home": team_key("home_team"), "away": team_key("away_team")}
    )
    quotes = (
        filter_valid_odds(flatten_odds(keyed_events))
        .filter("market_type = 'h2h' AND bookmaker IS NOT NULL")
        .withColumn("name", team_key("outcome_name"))
        .filter("name IN (home, away, 'draw')")
        .selectExpr(
            "*",
            "CASE name WHEN home THEN 'home' WHEN away THEN 'away' ELSE name END side",
        )
    )
    best_odds = quotes.groupBy("event_id", "snapshot_ts", "bookmaker").agg(
        *(F.max(name).alias(name) for name in FIXTURE_KEYS),
        *(
            expr(f"max(IF(side = '{s}', decimal_odds, NULL)) AS {s}_odds")
            for s in SIDES
        ),
    )
    overround = "1 / home_odds + coalesce(1 / draw_odds, 0) + 1 / away_odds"
    return best_odds.filter(
        "home_odds IS NOT NULL AND away_odds IS NOT NULL"
    ).selectExpr(
        "*", *(f"coalesce(1 / {s}_odds, 0) / ({overround}) AS {s}_prob" for s in SIDES)
    )


def closing_lines(matches: DataFrame) -> DataFrame:
    """Return the latest pre-match ``match_odds`` row for each match and bookmaker."""
    pre_match_odds = matches.filter("snapshot_ts < commence_time").select(
        "event_id", "bookmaker", "snapshot_ts", *FIXTURE_KEYS, *SIDE_PROBABILITY_COLUMNS
    )
    return greatest_per_key(pre_match_odds, ["event_id", "bookmaker"], ["snapshot_ts"])
