"""Build the gold tables for all title races, and the daily briefing derived from them."""

from functools import partial

from pyspark.sql import DataFrame

from fairline.analytics import briefing, races
from fairline.models import competitions
from fairline.session import materialize, run_concurrently
from fairline.sources.warehouse import Table, Warehouse

RACE_TABLES = {
    "race_standings": """
        snapshot_date DATE, competition STRING, team_key STRING, market_prob DOUBLE,
        standing BIGINT, day_change DOUBLE, week_change DOUBLE
    """,
    "competition_divergence": """
        snapshot_date DATE, competition STRING, bookmaker STRING, team_key STRING,
        bookmaker_prob DOUBLE, market_prob DOUBLE, divergence DOUBLE
    """,
    "race_margins": "snapshot_date DATE, competition STRING, house_edge DOUBLE",
    "team_spellings": "competition STRING, team_key STRING, team STRING",
}


def race_table(warehouse: Warehouse, name: str) -> Table:
    """Return one of the ``RACE_TABLES`` by name."""
    return warehouse.table("gold", name, RACE_TABLES[name])


def publish_race_tables(
    warehouse: Warehouse, events: DataFrame, markets: DataFrame
) -> None:
    """Rebuild all ``RACE_TABLES`` from bronze. Three of them share a single scan of ``markets``."""
    price_sums = materialize(competitions.title_price_sums(markets))
    daily_prices = competitions.daily_prices_from_sums(price_sums)
    output_dfs = (
        races.compute_standings(daily_prices),
        competitions.divergence_from_market_prices(events, daily_prices),
        briefing.race_margins(events),
        competitions.most_common_spellings(price_sums),
    )
    tables = (race_table(warehouse, name) for name in RACE_TABLES)
    write_jobs = (
        partial(table.replace, df) for table, df in zip(tables, output_dfs, strict=True)
    )
    run_concurrently(warehouse.spark, *write_jobs)


def load_briefing(warehouse: Warehouse) -> DataFrame:
    """Compute the daily briefings using only the stored gold tables."""
    return briefing.daily_briefing(
        *(race_table(warehouse, name).read() for name in RACE_TABLES)
    )
