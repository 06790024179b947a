"""Dashboard tables. Team names are matched exactly here, unlike in the mart's join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, desc, expr, lit

from fairline.functions import display
from fairline.models.mart import (
    MART_METRICS,
    WORLD_CUP,
    MartConfig,
    select_team_markets,
)
from fairline.operators.ranking import union_by_name, with_global_row_number

NUM_FAVOURITES = 6
NUM_CHARTED_FAVOURITES = 4


def latest_snapshot_date(mart: DataFrame) -> DataFrame:
    """Return one row with the latest snapshot date as ``latest_date``, null for an empty mart."""
    return mart.agg(F.max("snapshot_date").alias("latest_date"))


def filter_latest_day(mart: DataFrame) -> DataFrame:
    """Filter to the latest snapshot date. The mart is scanned twice, so pass a materialized one."""
    return mart.filter(col("snapshot_date") == latest_snapshot_date(mart).scalar())


def headline_kpis(mart: DataFrame) -> DataFrame:
    """Summarize the latest day in one row: teams tracked, largest divergence and mean vig share."""
    kpis = filter_latest_day(mart).agg(
        F.max("snapshot_date").alias("latest_date"),
        count_distinct("team").alias("teams_tracked"),
        expr("min_by(team, struct(-abs_divergence, team)) AS top_team"),
        F.max("abs_divergence").alias("top_abs_divergence"),
        avg("vig_share").alias("avg_vig_share"),
    )
    return kpis.withColumns(
        {
            "date_text": display.date_text("latest_date"),
            "divergence_text": display.points_text("top_abs_divergence"),
            "vig_text": display.points_text("avg_vig_share"),
        }
    )


def unpivot_sources(mart: DataFrame) -> DataFrame:
    """Unpivot each mart row into two rows of ``team``, ``source`` column name and ``probability``."""
    return mart.unpivot("team", list(display.SOURCE_LABELS), "source", "probability")


def source_comparison(mart: DataFrame) -> DataFrame:
    """Rank both sources' probabilities on the latest day, highest first, with source labels."""
    unpivoted = unpivot_sources(filter_latest_day(mart)).withColumn(
        "source", display.source_label("source")
    )
    return with_global_row_number(unpivoted, [desc("probability"), "team", "source"])


def divergence_ranking(mart: DataFrame) -> DataFrame:
    """Rank the latest day's teams by descending absolute divergence, and add display text."""
    output_cols = ["team", "draftkings_prob", "polymarket_prob", "divergence"]
    return with_global_row_number(
        filter_latest_day(mart), [desc("abs_divergence"), *output_cols]
    ).select(
        "position",
        *output_cols,
        display.percent_text("draftkings_prob").alias("draftkings_text"),
        display.percent_text("polymarket_prob").alias("polymarket_text"),
        display.signed_percent_text("divergence").alias("divergence_text"),
    )


def divergence_history(mart: DataFrame) -> DataFrame:
    """Return the full mart with row numbers ordered by date, then team."""
    metric_cols = [name for name in MART_METRICS if name != "abs_divergence"]
    return with_global_row_number(mart, ["snapshot_date", "team", *metric_cols])


def top_favourites(mart: DataFrame, k: int = NUM_FAVOURITES) -> DataFrame:
    """Return the top ``k`` teams by prediction-market probability on the latest day."""
    sort_struct = expr("struct(-polymarket_prob AS rank, team, polymarket_prob) AS row")
    top_k = filter_latest_day(mart).select(sort_struct).orderBy("row").limit(k)
    indexed = top_k.selectExpr(
        "posexplode(sort_array(collect_list(row))) AS (index, row)"
    )
    return indexed.selectExpr(
        "index + 1L AS position", "row.team", "row.polymarket_prob"
    )


def filter_teams(df: DataFrame, teams: Sequence[str] | DataFrame) -> DataFrame:
    """Filter to the teams in a list or DataFrame. Repeated teams do not duplicate rows."""
    if isinstance(teams, DataFrame):
        return df.join(teams.select("team"), "team", "left_semi").select(df.columns)
    return df.filter(col("team").isin(list(teams)))


def price_history(markets: DataFrame) -> DataFrame:
    """Return all team market prices in the silver model, with row numbers in time order."""
    return with_global_row_number(
        select_team_markets(markets), ["snapshot_ts", "team", "yes_price"]
    )


def price_movement(
    markets: DataFrame, mart: DataFrame, teams: Sequence[str] | None = None
) -> DataFrame:
    """Return the price history of the given teams, defaulting to the top four favourites."""
    selected_teams = (
        top_favourites(mart, NUM_CHARTED_FAVOURITES) if teams is None else teams
    )
    return filter_teams(select_team_markets(markets), selected_teams)


def team_list(markets: DataFrame) -> DataFrame:
    """Return the price history's distinct team spellings, numbered in order, for a team picker."""
    return with_global_row_number(
        select_team_markets(markets).select("team").distinct(), ["team"]
    )


def latest_quotes(odds: DataFrame, config: MartConfig = WORLD_CUP) -> DataFrame:
    """Return each bookmaker's implied probabilities at the configured sport's latest snapshot.

    The latest snapshot is taken across all market types, so it may have no quotes of the
    configured type.
    """
    sport_odds = odds.filter(col("sport_key") == config.sport)
    latest_ts = sport_odds.agg(F.max("snapshot_ts")).scalar()
    return sport_odds.filter(
        (col("snapshot_ts") == latest_ts) & (col("market_type") == config.market_type)
    ).selectExpr("bookmaker", "outcome_name AS team", "implied_probability")


def favourite_quotes(
    quotes: DataFrame, mart: DataFrame, k: int = NUM_FAVOURITES
) -> DataFrame:
    """Filter the output of ``latest_quotes`` to the top ``k`` favourites."""
    return filter_teams(quotes, top_favourites(mart, k))


def table_freshness(df: DataFrame, source: str) -> DataFrame:
    """Return one row with a bronze table's row count and latest snapshot; 0 and null if empty."""
    stats = df.agg(
        lit(source).alias("source"),
        count("*").alias("row_count"),
        F.max("snapshot_ts").alias("latest_snapshot"),
    )
    return stats.withColumn("rows_text", display.rows_text("row_count"))


def feed_health(events: DataFrame, markets: DataFrame) -> DataFrame:
    """Report the freshness of both bronze tables. Odds are counted in events, not quotes."""
    tables = {"bookmaker_odds": events, "polymarket_markets": markets}
    return union_by_name(table_freshness(df, source) for source, df in tables.items())
