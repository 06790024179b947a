"""Full and incremental builds of the silver and gold layers."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairline.analytics.monitoring import get_freshness_check_times
from fairline.functions.times import utc_literal
from fairline.jobs import build, merges
from fairline.jobs.refresh import run_initial_refresh
from fairline.models import markets, matches, odds
from fairline.models.mart import WORLD_CUP, MartConfig, mart_from_bronze
from fairline.operators.ranking import union_by_name
from fairline.sources.replay import split_by_arrival
from fairline.sources.tables import (
    read_feeds,
    read_markets,
    read_odds,
    read_odds_repartitioned,
    read_split_odds,
)
from fairline.sources.views import publish_view
from fairline.sources.warehouse import Warehouse

# Watermark for the incremental mart merge: rows loaded at or after this time count as new.
LAST_FULL_BUILD = datetime(2026, 6, 28)

DAILY_ROW_COUNTS_SQL = """
    SELECT
        snapshot_date,
        count_if(source = 'bronze odds') AS bronze_odds_rows,
        count_if(source = 'bronze markets') AS bronze_market_rows,
        count_if(source = 'silver odds') AS silver_odds_rows,
        count_if(source = 'silver markets') AS silver_market_rows,
        count_if(source = 'gold') AS gold_rows
    FROM (
        SELECT date(snapshot_ts), 'bronze odds' FROM bronze_bookmaker_odds
        UNION ALL SELECT date(snapshot_ts), 'bronze markets' FROM bronze_prediction_markets
        UNION ALL SELECT date(snapshot_ts), 'silver odds' FROM silver_odds
        UNION ALL SELECT date(snapshot_ts), 'silver markets' FROM silver_markets
        UNION ALL SELECT snapshot_date, 'gold' FROM gold_divergence_mart
    ) AS layers (snapshot_date, source)
    GROUP BY snapshot_date
"""


def silver_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``silver_odds``: one row per priced outcome, with its implied probability."""
    return publish_view(odds.silver_odds(read_odds(spark, data_dir)), "odds", "silver")


def silver_odds_from_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the silver odds model from the four normalized tables and publish it as a view."""
    silver_df = odds.silver_odds_from_tables(read_split_odds(spark, data_dir))
    return publish_view(silver_df, "odds_from_split", "silver")


def silver_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``silver_markets``: open Yes/No markets with numeric prices."""
    return publish_view(
        markets.silver_markets(read_markets(spark, data_dir)), "markets", "silver"
    )


def match_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish ``silver_match_odds``: home, draw and away odds pivoted into columns."""
    match_odds_df = matches.match_odds(read_odds_repartitioned(spark, data_dir))
    return publish_view(match_odds_df, "match_odds", "silver")


def divergence_mart(
    spark: SparkSession, data_dir: str, race: MartConfig = WORLD_CUP
) -> DataFrame:
    """Write the gold mart comparing the bookmaker's fair probability with the market, by team and day."""
    silver = build.publish_silver(*read_feeds(spark, data_dir), race)
    return build.publish_gold(Warehouse.scratch(spark), silver, race)


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate silver, then gold if silver passed, and return the run log."""
    return build.build(Warehouse.scratch(spark), *read_feeds(spark, data_dir)).log


def market_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate an empty warehouse from the logged responses and return the validated gold mart."""
    warehouse = Warehouse.scratch(spark)
    run_initial_refresh(warehouse, data_dir)
    return build.mart_table(warehouse).read()


def layer_query(
    spark: SparkSession, data_dir: str, sql: str = DAILY_ROW_COUNTS_SQL
) -> DataFrame:
    """Publish all three layers and run SQL against them, by default daily row counts per table."""
    warehouse = Warehouse.scratch(spark)
    bronze_dfs = read_feeds(spark, data_dir)
    build.mart_table(warehouse).replace(mart_from_bronze(*bronze_dfs))
    build.publish_layers(warehouse, *bronze_dfs)
    return spark.sql(sql)


def mart_incremental_merge(
    spark: SparkSession, data_dir: str, since: datetime = LAST_FULL_BUILD
) -> DataFrame:
    """Build the mart from loads before ``since``, then overwrite only the dates affected by later loads."""
    warehouse = Warehouse.scratch(spark)
    bronze_dfs = read_feeds(spark, data_dir)
    table = build.mart_table(warehouse)
    initial_dfs = (
        df.filter(col("loaded_at") < utc_literal(since)) for df in bronze_dfs
    )
    table.replace(mart_from_bronze(*initial_dfs))
    rebuilt_dates = merges.merge_mart(warehouse, *bronze_dfs, since)
    return table.read().withColumn("rebuilt", col("snapshot_date").isin(rebuilt_dates))


def market_catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bronze markets into the catalog batch by batch, keeping the latest values per market."""
    warehouse = Warehouse.scratch(spark)
    for batch_df in split_by_arrival(read_markets(spark, data_dir), "loaded_at"):
        merges.merge_market_catalog(warehouse, batch_df)
    return merges.market_catalog(warehouse).read().drop("loaded_at", "last_seen_on")


def odds_price_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally merge bronze odds into the validity intervals of each line's price (SCD Type 2)."""
    warehouse, batches = Warehouse.scratch(spark), []
    for batch_df in split_by_arrival(read_odds(spark, data_dir), "loaded_at"):
        batches.append(batch_df)
        merges.merge_price_intervals(warehouse, batch_df, union_by_name(batches))
    return merges.interval_table(warehouse).read().drop("pieces", "shelf")


def prices_at(
    spark: SparkSession, data_dir: str, timestamps: Collection[datetime] | None = None
) -> DataFrame:
    """Return each line's price as of ``timestamps``, by default each scheduled poll and the last snapshot."""
    warehouse = Warehouse.scratch(spark)
    events = read_odds(spark, data_dir)
    merges.merge_price_intervals(warehouse, events, events)
    return merges.prices_at(
        warehouse,
        get_freshness_check_times(events) if timestamps is None else timestamps,
    )
