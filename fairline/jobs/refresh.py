"""Scheduled refresh: load both feeds, then build and validate the downstream layers."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from fairline.jobs.build import BuildResult, build, read_bronze
from fairline.jobs.ingest import land, load_runs
from fairline.models.mart import WORLD_CUP, MartConfig
from fairline.operators.ranking import union_by_name
from fairline.session import run_concurrently
from fairline.sources.feeds import FEEDS, MARKETS, ODDS
from fairline.sources.tables import read_table
from fairline.sources.warehouse import Warehouse


@dataclass(frozen=True)
class RefreshResult:
    """Result of a refresh: the skipped and failed responses, and the subsequent build result."""

    issues: DataFrame
    build: BuildResult


def refresh(
    warehouse: Warehouse,
    odds_runs: Collection[datetime] | None,
    market_runs: Collection[datetime] | None,
    race: MartConfig = WORLD_CUP,
    load_id: str | None = None,
) -> RefreshResult:
    """Append the given landed runs to bronze, then rebuild silver and gold from the full history.

    Pass ``None`` to load every landed run of a feed, as in an initial load. A failed run is
    reported and does not stop the others. A scheduler that retries should pass its own
    ``load_id``, so that a retry does not append duplicate runs.
    """
    issue_dfs = run_concurrently(
        warehouse.spark,
        partial(load_runs, warehouse, ODDS, odds_runs, load_id),
        partial(load_runs, warehouse, MARKETS, market_runs, load_id),
    )
    return RefreshResult(
        union_by_name(issue_dfs), build(warehouse, *read_bronze(warehouse), race)
    )


def run_initial_refresh(
    warehouse: Warehouse, data_dir: str, race: MartConfig = WORLD_CUP
) -> RefreshResult:
    """Land all logged responses from ``data_dir`` in an empty warehouse, then refresh it."""
    spark = warehouse.spark
    responses_by_feed = {
        feed: read_table(spark, data_dir, feed.response_table) for feed in FEEDS
    }
    run_concurrently(
        spark, *(partial(land, warehouse, *item) for item in responses_by_feed.items())
    )
    return refresh(warehouse, odds_runs=None, market_runs=None, race=race)
