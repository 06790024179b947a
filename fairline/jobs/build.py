"""Build the silver and gold layers, optionally gated by data quality checks."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from fairline.jobs.ingest import bronze
from fairline.models.markets import silver_markets
from fairline.models.mart import WORLD_CUP, MartConfig, divergence_mart
from fairline.models.odds import silver_odds
from fairline.models.quality import count_by_condition, model_checks
from fairline.operators.ranking import union_by_name
from fairline.session import reliable_checkpoint
from fairline.sources.feeds import MARKETS, ODDS
from fairline.sources.views import publish_view
from fairline.sources.warehouse import AppendOnlyTable, Table, Warehouse, new_load_id

MART_NAME = "divergence_mart"

MART_SCHEMA = """
    snapshot_date DATE, team STRING, draftkings_prob DOUBLE, polymarket_prob DOUBLE,
    divergence DOUBLE, abs_divergence DOUBLE, vig_share DOUBLE
"""

BUILD_LOG_SCHEMA = "model STRING, step STRING, status STRING, row_count BIGINT"


@dataclass(frozen=True)
class BuildResult:
    """Result of a build: one ``log`` row per model and step, and whether gold was overwritten."""

    log: DataFrame
    gold_written: bool

    def passed(self) -> bool:
        """Return whether every check ran and passed."""
        return self.log.filter("status IN ('fail', 'skipped')").isEmpty()


def mart_table(warehouse: Warehouse) -> Table:
    """Return the divergence mart table, partitioned by date so single days can be overwritten."""
    return warehouse.table("gold", MART_NAME, MART_SCHEMA, "snapshot_date")


def build_log(warehouse: Warehouse) -> AppendOnlyTable:
    """Return the build audit table, which stores each build's log as one load."""
    return warehouse.log("audit", "build_log", BUILD_LOG_SCHEMA)


def read_bronze(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Read the full history of the bronze odds and markets tables."""
    return bronze(warehouse, ODDS).read(), bronze(warehouse, MARKETS).read()


def publish_silver(
    events: DataFrame, markets: DataFrame, race: MartConfig = WORLD_CUP
) -> dict[str, DataFrame]:
    """Publish the views ``silver_odds`` and ``silver_markets``, and return them by name."""
    return {
        "silver_odds": publish_view(silver_odds(events), "odds", "silver"),
        "silver_markets": publish_view(
            silver_markets(markets, race.pattern), "markets", "silver"
        ),
    }


def publish_gold(
    warehouse: Warehouse,
    silver_dfs: Mapping[str, DataFrame],
    race: MartConfig = WORLD_CUP,
) -> DataFrame:
    """Replace the stored mart from all of silver, and publish it as ``gold_divergence_mart``."""
    table = mart_table(warehouse)
    table.replace(
        divergence_mart(silver_dfs["silver_odds"], silver_dfs["silver_markets"], race)
    )
    return publish_view(table.read(), MART_NAME, "gold")


def publish_layers(
    warehouse: Warehouse,
    events: DataFrame,
    markets: DataFrame,
    race: MartConfig = WORLD_CUP,
) -> None:
    """Publish bronze, silver and the stored mart as layer-prefixed views, without writing data."""
    publish_view(events, ODDS.bronze_table, "bronze")
    publish_view(markets, MARKETS.bronze_table, "bronze")
    publish_silver(events, markets, race)
    publish_view(mart_table(warehouse).read(), MART_NAME, "gold")


def run_sql(warehouse: Warehouse, sql: str, race: MartConfig = WORLD_CUP) -> DataFrame:
    """Run a SQL query against the warehouse's bronze, silver and gold views."""
    publish_layers(warehouse, *read_bronze(warehouse), race)
    return warehouse.spark.sql(sql)


def build(
    warehouse: Warehouse,
    events: DataFrame,
    markets: DataFrame,
    race: MartConfig = WORLD_CUP,
) -> BuildResult:
    """Publish and validate silver; if it passes, rebuild and validate gold. No data is ingested.

    Failed checks are reported in the result rather than raised. If a silver check fails, the mart
    table is left unchanged, so invalid input never overwrites valid data.
    """
    silver_dfs = publish_silver(events, markets, race)
    silver_log = reliable_checkpoint(
        union_by_name(_build_model_log(model, df) for model, df in silver_dfs.items())
    )
    silver_passed = silver_log.filter("status = 'fail'").isEmpty()
    if silver_passed:
        gold_log = _build_model_log(
            MART_NAME, publish_gold(warehouse, silver_dfs, race)
        )
    else:
        gold_log = warehouse.spark.range(1, numPartitions=1).select(
            lit(MART_NAME).alias("model"),
            explode(lit(["build", *model_checks(MART_NAME)])).alias("step"),
            lit("skipped").alias("status"),
        )
    log_table = build_log(warehouse)
    load_id = new_load_id()
    log_table.append(union_by_name([silver_log, gold_log]), load_id)
    return BuildResult(log_table.read_load(load_id), silver_passed)


def _build_model_log(model: str, df: DataFrame) -> DataFrame:
    """Return a model's log rows: its row count and the failure count for each check."""
    return count_by_condition(
        model, df, {"build": lit(True), **model_checks(model)}
    ).selectExpr(
        "model",
        "name AS step",
        "IF(name = 'build', 'success', IF(row_count = 0, 'pass', 'fail')) AS status",
        "row_count",
    )
