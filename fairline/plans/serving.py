"""Query plans for the dashboard datasets."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fairline.analytics import dashboard
from fairline.jobs.build import MART_NAME, build, read_bronze
from fairline.jobs.exports import load_panel, write_dashboard_extract
from fairline.jobs.ingest import append_bronze
from fairline.jobs.refresh import run_initial_refresh
from fairline.models.markets import silver_markets
from fairline.models.mart import mart_from_bronze
from fairline.models.odds import silver_odds
from fairline.operators.days import apply_to_latest_days
from fairline.operators.ranking import union_by_name
from fairline.session import run_concurrently
from fairline.sources.feeds import FEEDS
from fairline.sources.tables import read_feeds, read_markets, read_odds
from fairline.sources.warehouse import Warehouse

PANEL_COLUMN_TYPES = {
    "position": "BIGINT",
    "snapshot_ts": "TIMESTAMP_NTZ",
    "subject": "STRING",
    "detail": "STRING",
    "value": "DOUBLE",
}

# Source columns of each panel, mapped by position to PANEL_COLUMN_TYPES.
PANEL_COLUMNS = {
    "headline_kpis": ("NULL", "NULL", "top_team", "date_text", "top_abs_divergence"),
    "source_comparison": ("position", "NULL", "team", "source", "probability"),
    "divergence_ranking": ("position", "NULL", "team", "divergence_text", "divergence"),
    "price_movement": ("NULL", "snapshot_ts", "team", "NULL", "yes_price"),
    "favourite_quotes": ("NULL", "NULL", "team", "bookmaker", "implied_probability"),
    "feed_health": ("NULL", "latest_snapshot", "source", "rows_text", "row_count"),
}


def _build_recent_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build only the most recent days of the mart, which is enough for the latest-day panels."""
    return apply_to_latest_days(mart_from_bronze, *read_feeds(spark, data_dir))


def dashboard_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all ten dashboard tables to Parquet and return the row count read back from each."""
    extract = write_dashboard_extract(
        Warehouse.scratch(spark), *read_feeds(spark, data_dir)
    )
    return union_by_name(
        df.agg(lit(name).alias("dataset"), count("*").alias("row_count"))
        for name, df in extract.items()
    )


def dashboard_last_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh, append to bronze and rebuild, then return six panels from the last good mart."""
    warehouse = Warehouse.scratch(spark)
    run_initial_refresh(warehouse, data_dir)
    feed_inputs = zip(FEEDS, read_feeds(spark, data_dir), strict=True)
    run_concurrently(
        spark, *(partial(append_bronze, warehouse, *args) for args in feed_inputs)
    )
    build(warehouse, *read_bronze(warehouse))

    def select_panel(panel: str) -> DataFrame:
        mappings = zip(PANEL_COLUMNS[panel], PANEL_COLUMN_TYPES.items(), strict=True)
        columns = (
            f"CAST({source} AS {dtype}) AS {name}" for source, (name, dtype) in mappings
        )
        return load_panel(warehouse, panel).selectExpr(f"'{panel}' AS panel", *columns)

    return union_by_name(
        run_concurrently(
            spark, *(partial(select_panel, panel) for panel in PANEL_COLUMNS)
        )
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and latest snapshot of each bronze table."""
    return dashboard.feed_health(*read_feeds(spark, data_dir))


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest day's headline KPIs as numbers and as display text."""
    return dashboard.headline_kpis(_build_recent_mart(spark, data_dir))


def source_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both sources' probabilities for the latest day in long format."""
    return dashboard.source_comparison(_build_recent_mart(spark, data_dir))


def divergence_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest day's teams by the divergence between the two sources."""
    return dashboard.divergence_ranking(_build_recent_mart(spark, data_dir))


def divergence_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full gold mart ordered by day and team."""
    mart = mart_from_bronze(*read_feeds(spark, data_dir))
    return dashboard.divergence_history(
        Warehouse.scratch(spark).write("gold", MART_NAME, mart)
    )


def top_favourites(
    spark: SparkSession, data_dir: str, k: int = dashboard.NUM_FAVOURITES
) -> DataFrame:
    """Return the top ``k`` teams by prediction market probability on the latest day."""
    return dashboard.top_favourites(_build_recent_mart(spark, data_dir), k)


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price of every World Cup team market at every snapshot, ordered by time."""
    return dashboard.price_history(silver_markets(read_markets(spark, data_dir)))


def price_movement(
    spark: SparkSession, data_dir: str, teams: Sequence[str] | None = None
) -> DataFrame:
    """Return the price history of the given teams, defaulting to the top four favourites."""
    markets = silver_markets(read_markets(spark, data_dir))
    return dashboard.price_movement(markets, _build_recent_mart(spark, data_dir), teams)


def team_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct World Cup teams in the price history, sorted."""
    return dashboard.team_list(silver_markets(read_markets(spark, data_dir)))


def latest_snapshot_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bookmaker's raw World Cup winner probabilities at the latest snapshot."""
    events = read_odds(spark, data_dir)
    return apply_to_latest_days(
        lambda recent_df: dashboard.latest_quotes(silver_odds(recent_df)), events
    )


def favourite_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookmakers' latest raw probabilities for the top six favourites."""
    quotes = latest_snapshot_quotes(spark, data_dir)
    return dashboard.favourite_quotes(quotes, _build_recent_mart(spark, data_dir))
