"""Feed ingestion and bronze layer maintenance."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, count, count_distinct, expr, lit

from fairline.functions.numbers import safe_double
from fairline.functions.times import snapshot_date
from fairline.jobs import compaction, exports, ingest
from fairline.jobs.refresh import run_initial_refresh
from fairline.models.markets import rejected_markets
from fairline.operators.ranking import union_by_name
from fairline.operators.skew import repartition_small_scan
from fairline.session import materialize, run_concurrently
from fairline.sources.evolution import profile_elements
from fairline.sources.feeds import FEEDS, MARKETS, ODDS, Feed
from fairline.sources.replay import split_by_arrival
from fairline.sources.tables import read_markets, read_odds, read_table
from fairline.sources.warehouse import Warehouse
from fairline.streaming.feeds import ingest_feed


def _load_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    warehouse = Warehouse.scratch(spark)
    ingest.land(warehouse, feed, read_table(spark, data_dir, feed.response_table))
    ingest.load_runs(warehouse, feed)
    return ingest.bronze(warehouse, feed).read()


def odds_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the logged odds responses, and return the bronze events with control totals."""
    prices_sql = """flatten(transform(
        flatten(array_compact(bookmakers.markets)),
        market -> coalesce(market.outcomes.price, array())
    ))"""
    events = _load_feed(spark, data_dir, ODDS).withColumn("prices", expr(prices_sql))
    return events.selectExpr(
        "snapshot_ts",
        "sport_key_requested",
        "market_requested",
        "event_id",
        "sport_title",
        "commence_time",
        "home_team",
        "away_team",
        "coalesce(array_size(bookmakers), 0L) AS bookmaker_count",
        "coalesce(array_size(prices), 0L) AS quote_count",
        "aggregate(prices, double(NULL), (sum, p) -> coalesce(sum + p, sum, p)) AS price_sum",
    )


def market_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load the logged market pages, and return the bronze markets."""
    return _load_feed(spark, data_dir, MARKETS).select(
        "snapshot_ts",
        "market_id",
        "question",
        "slug",
        "event_slug",
        "end_date",
        "volume_num",
        "outcomes",
        "outcome_prices",
        "active",
        "closed",
    )


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both feeds into bronze, restarting for each batch, and return counts per snapshot."""
    warehouse = Warehouse.scratch(spark)

    def backfill(feed: Feed) -> DataFrame:
        for batch_df in split_by_arrival(
            read_table(spark, data_dir, feed.response_table), "snapshot_ts"
        ):
            ingest.land(warehouse, feed, batch_df)
            ingest_feed(warehouse, feed)
        bronze_df = ingest.bronze(warehouse, feed).read()
        return bronze_df.groupBy(lit(feed.name).alias("feed"), "snapshot_ts").agg(
            count("*").alias("row_count"),
            count_distinct(feed.id_column).alias("id_count"),
        )

    return union_by_name(
        run_concurrently(spark, *(partial(backfill, feed) for feed in FEEDS))
    )


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append market pages with an evolving schema, and read three optional fields over the full history."""
    warehouse = Warehouse.scratch(spark)
    pages = repartition_small_scan(
        read_table(spark, data_dir, "market_responses"), "response_id"
    )
    for batch_df in split_by_arrival(pages, "snapshot_ts"):
        ingest.load_all_market_fields(warehouse, batch_df)
    history = ingest.evolving_markets_log(warehouse).read_all_columns()
    missing_cols = {"legacy_fee", "liquidity_num", "topic_tags"} - set(history.columns)
    return history.withColumns(
        {name: lit(None).cast("variant") for name in missing_cols}
    ).select(
        "snapshot_ts",
        "market_id",
        "volume_num",
        safe_double(col("legacy_fee").cast("string")).alias("legacy_fee"),
        safe_double(col("liquidity_num").cast("string")).alias("liquidity_num"),
        array_size(col("topic_tags").try_cast("array<variant>")).alias(
            "topic_tag_count"
        ),
    )


def lossless_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a warehouse and profile every field of the raw elements retained in bronze."""
    warehouse = Warehouse.scratch(spark)
    run_initial_refresh(warehouse, data_dir)

    def profile_feed(feed: Feed) -> DataFrame:
        profile_df = profile_elements(ingest.bronze(warehouse, feed).read())
        return profile_df.select(lit(feed.name).alias("feed"), "*")

    return union_by_name(
        run_concurrently(spark, *(partial(profile_feed, feed) for feed in FEEDS))
    )


def bronze_compaction(
    spark: SparkSession, data_dir: str, target_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Write bronze in half-day loads, compact its small files, and return daily row and file counts."""
    warehouse = Warehouse.scratch(spark)
    half_day_id = expr("concat(date(loaded_at), '-', hour(loaded_at) div 12)")

    def compact_feed(feed: Feed) -> DataFrame:
        table = ingest.bronze(warehouse, feed)
        source_df = read_table(spark, data_dir, feed.bronze_table)

        def count_files(output_col: str) -> DataFrame:
            files_by_date = compaction.list_data_files(table).groupBy("snapshot_date")
            return materialize(files_by_date.agg(count("*").alias(output_col)))

        table.append_loads(
            source_df.withColumns(
                {"load_id": half_day_id, "snapshot_date": snapshot_date()}
            )
        )
        files_before = count_files("files_before")
        compaction.compact(table, target_bytes)
        daily_counts = (
            table.read()
            .groupBy("snapshot_date")
            .agg(
                count("*").alias("row_count"),
                count_distinct("snapshot_ts").alias("snapshots"),
                count_distinct(feed.id_column).alias("id_count"),
                count_distinct(half_day_id).alias("loads"),
            )
        )
        file_counts = files_before.join(count_files("files_after"), "snapshot_date")
        source_col = lit(feed.bronze_table).alias("source")
        return daily_counts.join(file_counts, "snapshot_date").select(source_col, "*")

    return union_by_name(
        run_concurrently(spark, *(partial(compact_feed, feed) for feed in FEEDS))
    )


def nested_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize nested bronze odds into four tables, write them, and return the union of their rows."""
    tables = exports.write_split_odds(
        Warehouse.scratch(spark), read_odds(spark, data_dir)
    )
    events, bookmakers, markets, outcomes = tables.values()
    level_dfs = [
        events.selectExpr("*", "'event' AS level"),
        bookmakers.selectExpr("*", "'bookmaker' AS level", "bookmaker_key AS label"),
        markets.selectExpr("*", "'market' AS level", "market_key AS label"),
        outcomes.selectExpr("*", "'outcome' AS level", "outcome_name AS label"),
    ]
    return union_by_name(level_dfs).select(
        "level",
        "row_id",
        "parent_id",
        "event_id",
        "snapshot_ts",
        "list_idx",
        "label",
        "price",
    )


def bronze_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both bronze tables with replayed loads deduplicated, and return each row with its copy count."""
    tables = {
        feed.bronze_table: read_table(spark, data_dir, feed.bronze_table)
        for feed in FEEDS
    }
    deduped_tables = exports.write_deduplicated(Warehouse.scratch(spark), tables)
    deduped_df = union_by_name(
        df.withColumn("source", lit(name)) for name, df in deduped_tables.items()
    )
    return deduped_df.select(
        "source", "event_id", "market_id", "snapshot_ts", "loaded_at", "copies"
    )


def market_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the market rows that silver drops, and return them with their rejection reasons."""
    rejected_df = rejected_markets(read_markets(spark, data_dir))
    quarantined_df = Warehouse.scratch(spark).write(
        "quarantine", "prediction_markets", rejected_df
    )
    return quarantined_df.select(
        "market_id", "snapshot_ts", "outcomes", "outcome_prices", "reason"
    )
