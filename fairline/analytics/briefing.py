"""Daily text briefing for each title race. Every metric in the text is also output as a column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, expr, greatest, lit, when

from fairline.analytics.margins import complete_books
from fairline.functions.display import date_text, percent_text, points_text
from fairline.functions.times import snapshot_date
from fairline.models.competitions import CONTENDER_KEYS

RACE_DAY_KEYS = ["snapshot_date", "competition"]

# Minimum probability change to be mentioned in the briefing and in the headline, respectively.
NOTABLE_MOVE_THRESHOLD = 0.001
HEADLINE_MOVE_THRESHOLD = 0.03


def race_margins(events: DataFrame) -> DataFrame:
    """Compute the mean bookmaker margin per title race and day, as ``house_edge``."""
    outrights = complete_books(events).filter("market_type = 'outrights'")
    house_edge = expr("avg(overround) - 1 AS house_edge")
    return outrights.groupBy(snapshot_date(), "competition").agg(house_edge)


def daily_briefing(
    standings: DataFrame,
    divergence: DataFrame,
    margins: DataFrame,
    spellings: DataFrame,
) -> DataFrame:
    """Build a ``headline`` and a ``briefing`` covering leader, movers, divergence and house edge.

    The inputs are ``race_deltas``, ``competition_divergence``, ``race_margins`` and the teams'
    ``most_common_spellings``. A sentence is omitted if its data is missing for that day.
    """
    standings, divergence = (
        df.join(spellings, list(CONTENDER_KEYS)) for df in (standings, divergence)
    )
    rise_filter = f"FILTER (WHERE day_change >= {NOTABLE_MOVE_THRESHOLD})"
    fall_filter = f"FILTER (WHERE day_change <= -{NOTABLE_MOVE_THRESHOLD})"
    race_stats = standings.groupBy(RACE_DAY_KEYS).agg(
        expr("count(*) AS teams"),
        expr("min_by(team, struct(standing, team_key)) AS leader"),
        expr("max(market_prob) AS leader_prob"),
        expr(f"min_by(team, struct(-day_change, team_key)) {rise_filter} AS riser"),
        expr(f"max(day_change) {rise_filter} AS rise"),
        expr(f"min_by(team, struct(day_change, team_key)) {fall_filter} AS faller"),
        expr(f"max(-day_change) {fall_filter} AS fall"),
    )
    sort_key = "struct(-abs(divergence), team_key, bookmaker)"
    top_divergence = divergence.groupBy(RACE_DAY_KEYS).agg(
        expr(f"min_by(team, {sort_key}) AS disputed_team"),
        expr(f"min_by(bookmaker, {sort_key}) AS disputing_bookmaker"),
        expr(f"min_by(divergence, {sort_key}) AS divergence"),
    )
    metrics = race_stats.join(top_divergence, RACE_DAY_KEYS, "left").join(
        margins, RACE_DAY_KEYS, "left"
    )
    metric_cols = [name for name in metrics.columns if name not in RACE_DAY_KEYS]
    text_cols = (_build_headline().alias("headline"), _build_body().alias("briefing"))
    return metrics.select(*RACE_DAY_KEYS, *text_cols, *metric_cols)


def _concat_text(*parts: str | Column) -> Column:
    """Concatenate string literals and columns. The result is null if any part is null."""
    return concat(*map(lit, parts))


def _build_headline() -> Column:
    race_text = _concat_text(" the ", col("competition"), " race")
    rise_text = _concat_text(
        col("riser"), " surge ", points_text("rise"), " in", race_text
    )
    fall_text = _concat_text(
        col("faller"), " slide ", points_text("fall"), " in", race_text
    )
    leader_text = _concat_text(
        col("leader"), " lead", race_text, " at ", percent_text("leader_prob")
    )
    max_move = greatest("rise", "fall", lit(HEADLINE_MOVE_THRESHOLD))
    return (
        when(col("rise") == max_move, rise_text)
        .when(col("fall") == max_move, fall_text)
        .otherwise(leader_text)
    )


def _build_body() -> Column:
    prefix = _concat_text(date_text("snapshot_date"), ", ", col("competition"), ": ")
    team_count_text = _concat_text(" in a field of ", col("teams"), ".")
    leader_text = _concat_text(col("leader"), " are the market's favourites at ")
    gap_text = _concat_text(
        points_text(F.abs("divergence")), expr("IF(divergence < 0, ' below', ' above')")
    )
    divergence_text = _concat_text(
        col("disputing_bookmaker"), " rates ", col("disputed_team"), " ", gap_text
    )
    return concat_ws(
        " ",
        _concat_text(prefix, leader_text, percent_text("leader_prob"), team_count_text),
        _concat_text(
            col("riser"), " gained the most since yesterday, ", points_text("rise"), "."
        ),
        _concat_text(col("faller"), " lost the most, ", points_text("fall"), "."),
        _concat_text("In the widest disagreement, ", divergence_text, " the market."),
        _concat_text(
            "The bookmakers' margin averaged ", percent_text("house_edge"), "."
        ),
    )
