"""Export derived datasets: the dashboard extract, normalized odds and deduplicated bronze."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from fairline.analytics import dashboard
from fairline.jobs.build import mart_table, read_bronze
from fairline.models.markets import silver_markets
from fairline.models.mart import WORLD_CUP, MartConfig, divergence_mart
from fairline.models.odds import silver_odds
from fairline.operators.copies import aggregate_duplicates
from fairline.operators.nesting import normalize_nested
from fairline.session import materialize, run_concurrently
from fairline.sources.schemas import SPLIT_TABLES
from fairline.sources.warehouse import Warehouse

PANELS = (
    "headline_kpis",
    "source_comparison",
    "divergence_ranking",
    "price_movement",
    "favourite_quotes",
    "feed_health",
)

# Column renames applied to nested fields once they are normalized into separate tables.
SPLIT_FIELD_NAMES = {
    "split_bookmakers": {"key": "bookmaker_key"},
    "split_markets": {"key": "market_key"},
    "split_outcomes": {"name": "outcome_name"},
}


def _write_tables(
    warehouse: Warehouse, layer: str, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write independent tables concurrently, and return them read back from storage."""

    def write_table(name: str) -> DataFrame:
        return warehouse.write(layer, name, builders[name]())

    written_dfs = run_concurrently(
        warehouse.spark, *(partial(write_table, name) for name in builders)
    )
    return dict(zip(builders, written_dfs, strict=True))


def load_panel(
    warehouse: Warehouse, name: str, race: MartConfig = WORLD_CUP
) -> DataFrame:
    """Compute one of the ``PANELS`` from the stored mart and bronze, without writing any data.

    The mart comes from the last build whose silver checks passed, so it excludes invalid input.
    """
    mart, (events, markets) = mart_table(warehouse).read(), read_bronze(warehouse)
    prices = silver_markets(markets, race.pattern)
    quotes = dashboard.latest_quotes(silver_odds(events), race)
    return _get_panel_builders(mart, prices, quotes, events, markets)[name]()


def _get_panel_builders(
    mart: DataFrame,
    prices: DataFrame,
    quotes: DataFrame,
    events: DataFrame,
    markets: DataFrame,
) -> dict[str, Callable[[], DataFrame]]:
    return {
        "headline_kpis": lambda: dashboard.headline_kpis(mart),
        "source_comparison": lambda: dashboard.source_comparison(mart),
        "divergence_ranking": lambda: dashboard.divergence_ranking(mart),
        "price_movement": lambda: dashboard.price_movement(prices, mart),
        "favourite_quotes": lambda: dashboard.favourite_quotes(quotes, mart),
        "feed_health": lambda: dashboard.feed_health(events, markets),
    }


def write_dashboard_extract(
    warehouse: Warehouse,
    events: DataFrame,
    markets: DataFrame,
    race: MartConfig = WORLD_CUP,
) -> dict[str, DataFrame]:
    """Write every dashboard table to ``extract/<name>``, overwriting any previous extract.

    All ten tables come from the same bronze snapshot, and the directory can be served standalone.
    """
    odds = silver_odds(events)
    team_markets = silver_markets(markets, race.pattern).filter(
        "world_cup_team IS NOT NULL"
    )
    team_prices = materialize(
        team_markets.select("snapshot_ts", "world_cup_team", "yes_price")
    )
    mart = materialize(divergence_mart(odds, team_prices, race))
    quotes = materialize(dashboard.latest_quotes(odds, race))
    builders = {
        "divergence_history": lambda: dashboard.divergence_history(mart),
        "price_history": lambda: dashboard.price_history(team_prices),
        "latest_snapshot_quotes": lambda: quotes,
        "team_list": lambda: dashboard.team_list(team_prices),
        **_get_panel_builders(mart, team_prices, quotes, events, markets),
    }
    return _write_tables(warehouse, "extract", builders)


def write_split_odds(warehouse: Warehouse, events: DataFrame) -> dict[str, DataFrame]:
    """Write bronze odds as four normalized tables, for tools that cannot read nested columns.

    Each table includes the event ID and snapshot time, so it can be filtered without a join.
    """
    normalized_dfs = normalize_nested(events, "odds", carry=["event_id", "snapshot_ts"])
    builders = {
        name: partial(df.withColumnsRenamed, SPLIT_FIELD_NAMES.get(name, {}))
        for name, df in zip(SPLIT_TABLES, normalized_dfs.values(), strict=True)
    }
    return _write_tables(warehouse, "linked", builders)


def without_replays(df: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in load metadata, keeping the earliest ``loaded_at``.

    ``copies`` holds the size of each duplicate group. Duplicates are partially aggregated before
    the shuffle, so a very large group does not cause skew.
    """
    dedup_cols = [name for name in df.columns if name not in ("loaded_at", "load_id")]
    first_loaded_at = F.min("loaded_at").alias("loaded_at")
    return aggregate_duplicates(
        df, dedup_cols, first_loaded_at, count("*").alias("copies")
    )


def write_deduplicated(
    warehouse: Warehouse, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write bronze tables to ``deduplicated/<name>``, removing duplicates from replayed loads."""
    builders = {name: partial(without_replays, df) for name, df in tables.items()}
    return _write_tables(warehouse, "deduplicated", builders)
