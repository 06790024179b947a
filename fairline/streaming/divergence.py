"""Streaming jobs that maintain the divergence between bookmaker odds and market prices.

Each job unions its two inputs into one stream, so its table has a single writer and a single
checkpoint. It stores partial price aggregates from which any day can be recomputed. The aggregates
carry their original bronze load id, so rows redelivered by compaction can be deduplicated.
"""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fairline.functions.times import DAY
from fairline.jobs.build import mart_table
from fairline.jobs.ingest import bronze
from fairline.models import mart
from fairline.models.competitions import CONTENDER_KEYS, title_quotes
from fairline.models.markets import silver_markets
from fairline.models.mart import WORLD_CUP, MartConfig
from fairline.models.odds import silver_odds
from fairline.models.trades import filter_accepted_ticks
from fairline.operators.ranking import greatest_per_key, union_by_name
from fairline.operators.skew import skew_join
from fairline.operators.timeline import asof_join
from fairline.session import materialize, run_concurrently
from fairline.sources import files
from fairline.sources.feeds import MARKETS, ODDS
from fairline.sources.warehouse import (
    ORIGIN_LOAD_COLUMN,
    AppendOnlyTable,
    Warehouse,
    collect_partition_values,
)
from fairline.streaming.runner import batch_number, run_available_now
from fairline.streaming.ticks import append_unseen, tick_landing

MART_SUM_SCHEMA = f"""
    {ORIGIN_LOAD_COLUMN} STRING, side STRING, snapshot_ts TIMESTAMP_NTZ, team STRING, total DOUBLE,
    observations BIGINT
"""

POINT_SUM_SCHEMA = f"""
    {ORIGIN_LOAD_COLUMN} STRING, competition STRING, team_key STRING, snapshot_ts TIMESTAMP_NTZ, total DOUBLE,
    observations BIGINT
"""

TRADE_SCHEMA = "tick_id BIGINT, market_id BIGINT, tick_ts TIMESTAMP_NTZ, price DOUBLE"
LOOKUP_SCHEMA = "market_id BIGINT, competition STRING, team_key STRING"

COMPARISON_SCHEMA = """
    tick_id BIGINT, competition STRING, team_key STRING, tick_ts TIMESTAMP_NTZ, price DOUBLE,
    bookmaker_ts TIMESTAMP_NTZ, bookmaker_prob DOUBLE, divergence DOUBLE
"""

TITLE_TRADE_COLUMNS = ("tick_id", *CONTENDER_KEYS, "tick_ts", "price", "tick_date")


def update_mart(warehouse: Warehouse, race: MartConfig = WORLD_CUP) -> None:
    """Rebuild the mart's day partitions affected by newly loaded bronze rows.

    The margin is removed only after all partial sums of a snapshot are combined, so a snapshot may
    span several loads, and either feed may lag the other by days. The stored sums are specific to
    one ``race``, so tracking another requires a separate warehouse.
    """
    sums_table = warehouse.log(
        "state", "mart_sums", MART_SUM_SCHEMA, "snapshot_date", indexed=True
    )
    events_df, markets_df = (
        bronze(warehouse, feed).stream_with_origin() for feed in (ODDS, MARKETS)
    )
    bookmaker_df = mart.select_bookmaker_odds(
        silver_odds(events_df, carry=[ORIGIN_LOAD_COLUMN]),
        race,
        carry=[ORIGIN_LOAD_COLUMN],
    )
    team_markets_df = mart.select_team_markets(
        silver_markets(markets_df, race.pattern, [ORIGIN_LOAD_COLUMN]),
        carry=[ORIGIN_LOAD_COLUMN],
    )
    price_streams = [
        bookmaker_df.withColumnRenamed("raw_prob", "price").withColumn(
            "side", lit("book")
        ),
        team_markets_df.withColumnRenamed("yes_price", "price").withColumn(
            "side", lit("market")
        ),
    ]
    keys = [ORIGIN_LOAD_COLUMN, "side", "snapshot_ts", "team"]

    def process_batch(prices_df: DataFrame, load_id: str) -> None:
        sums_table.append(mart.aggregate_price_sums(prices_df, "price", *keys), load_id)
        sums_df = sums_table.read_days(sums_table.days_of(load_id)).dropDuplicates(keys)
        mart_df = mart.build_mart_from_sums(
            sums_df.filter("side = 'book'"), sums_df.filter("side = 'market'")
        )
        mart_table(warehouse).replace_partitions(mart_df)

    run_available_now(
        warehouse, "divergence_mart", union_by_name(price_streams), process_batch
    )


@dataclass(frozen=True)
class LiveTables:
    """Tables of the live divergence job. All are append-only, so no batch rewrites a stored trade."""

    trades: AppendOnlyTable
    sums: AppendOnlyTable
    listed: AppendOnlyTable
    compared: AppendOnlyTable
    corrected: AppendOnlyTable

    @classmethod
    def of(cls, warehouse: Warehouse) -> "LiveTables":
        """Return the live divergence tables of a warehouse."""
        daily_table = partial(warehouse.log, day_column="tick_date", indexed=True)
        return cls(
            daily_table("state", "live_trades", TRADE_SCHEMA),
            daily_table(
                "state",
                "bookmaker_point_sums",
                POINT_SUM_SCHEMA,
                day_column="snapshot_date",
            ),
            warehouse.log("state", "live_lookup", LOOKUP_SCHEMA),
            daily_table("gold", "live_divergence", COMPARISON_SCHEMA),
            daily_table("gold", "live_divergence_corrections", COMPARISON_SCHEMA),
        )

    def compare(self, trades_df: DataFrame, days: Collection[date]) -> DataFrame:
        """As-of join the given days' title trades to bookmaker odds and compute the divergence."""
        odds_df = (
            self.sums.read_days({*days, *(day - DAY for day in days)})
            .dropDuplicates([ORIGIN_LOAD_COLUMN, *CONTENDER_KEYS, "snapshot_ts"])
            .groupBy(*CONTENDER_KEYS, col("snapshot_ts").alias("bookmaker_ts"))
            .agg(expr("sum(total) / sum(observations) AS bookmaker_prob"))
        )
        title_trades_df = materialize(trades_df.select(*TITLE_TRADE_COLUMNS))
        joined_df = asof_join(
            title_trades_df, odds_df, CONTENDER_KEYS, "tick_ts", "bookmaker_ts", DAY
        )
        return joined_df.selectExpr("*", "bookmaker_prob - price AS divergence")

    def compare_new_trades(self, lookup_df: DataFrame, load_id: str) -> None:
        """Compute and append the divergence of the trades first seen in a load."""
        if days := self.trades.days_of(load_id):
            title_trades_df = skew_join(
                self.trades.read_load(load_id), lookup_df, "market_id"
            )
            self.compared.append(self.compare(title_trades_df, days), load_id)

    def correct_for_odds(self, load_id: str) -> None:
        """Append corrections for earlier trades affected by a load's odds. On-time odds affect none."""
        days = {
            day + offset * DAY
            for day in self.sums.days_of(load_id)
            for offset in (0, 1)
        }
        time_ranges = self.sums.read_load(load_id).groupBy(
            *CONTENDER_KEYS, "snapshot_date"
        )
        time_ranges = time_ranges.agg(
            F.min("snapshot_ts").alias("since"), F.max("snapshot_ts").alias("until")
        )
        time_ranges = time_ranges.selectExpr(
            "*", "explode(array(snapshot_date, snapshot_date + 1)) tick_date"
        )
        previous_df = self.compared.read_days(days).filter(col("load_id") != load_id)
        affected_df = previous_df.join(time_ranges, [*CONTENDER_KEYS, "tick_date"])
        affected_df = affected_df.filter(
            col("tick_ts").between(col("since"), col("until") + DAY)
        )
        if not affected_df.isEmpty():
            deduplicated_df = affected_df.select(*TITLE_TRADE_COLUMNS).distinct()
            self.corrected.append(self.compare(deduplicated_df, days), load_id)

    def catch_up(self, new_entries_df: DataFrame) -> None:
        """Backfill the divergence for stored trades of markets newly added to the lookup."""
        title_trades_df = materialize(
            skew_join(self.trades.read(), new_entries_df, "market_id")
        )
        if days := collect_partition_values(title_trades_df, "tick_date"):
            processed_df = self.compared.read_days(days)
            pending_df = title_trades_df.join(
                processed_df, ["tick_id", *CONTENDER_KEYS], "left_anti"
            )
            self.compared.append(self.compare(pending_df, days))


def live_divergence(warehouse: Warehouse) -> DataFrame:
    """Return each title market trade with the bookmaker's fair probability as of the trade time."""
    tables = LiveTables.of(warehouse)
    keys = ["tick_id", *CONTENDER_KEYS]
    corrections_df = tables.corrected.read().withColumn(
        "batch", batch_number("load_id")
    )
    uncorrected_df = tables.compared.read().join(corrections_df, keys, "left_anti")
    current_df = union_by_name(
        [uncorrected_df, greatest_per_key(corrections_df, keys, ["batch"])]
    )
    return current_df.drop("batch", "load_id", "tick_date")


def update_live_divergence(
    warehouse: Warehouse, lookup_df: DataFrame, bookmaker: str = WORLD_CUP.bookmaker
) -> None:
    """Compute the divergence of newly landed trades, and correct earlier trades for late odds.

    ``lookup_df`` is the stored output of ``title_lookup``. It may grow between runs: trades
    are stored for all markets, and are backfilled once their market appears in the lookup.
    """
    tables = LiveTables.of(warehouse)
    ticks_df = filter_accepted_ticks(tick_landing(warehouse).stream())
    ticks_df = ticks_df.select("tick_id", "market_id", "tick_ts", "price", "tick_date")
    quotes_df = title_quotes(
        bronze(warehouse, ODDS).stream_with_origin(), bookmaker, [ORIGIN_LOAD_COLUMN]
    )
    odds_keys = [ORIGIN_LOAD_COLUMN, *CONTENDER_KEYS, "snapshot_ts"]

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        odds_df = mart.aggregate_price_sums(
            batch_df.filter("tick_id IS NULL"), "fair_probability", *odds_keys
        )
        trades_df = batch_df.filter("tick_id IS NOT NULL").select(ticks_df.columns)
        run_concurrently(
            warehouse.spark,
            partial(tables.sums.append, odds_df, load_id),
            partial(append_unseen, tables.trades, trades_df, load_id),
        )
        run_concurrently(
            warehouse.spark,
            partial(tables.correct_for_odds, load_id),
            partial(tables.compare_new_trades, lookup_df, load_id),
        )

    has_history = files.exists(warehouse.spark, tables.trades.path)
    input_df = union_by_name(
        [ticks_df, quotes_df.select(*odds_keys, "fair_probability")]
    )
    run_available_now(warehouse, "live_divergence", input_df, process_batch)
    new_entries_df = lookup_df.join(
        tables.listed.read(), lookup_df.columns, "left_anti"
    )
    if not new_entries_df.isEmpty():
        if has_history:
            tables.catch_up(new_entries_df)
        tables.listed.append(new_entries_df)
