"""Run Fairline's queries and jobs. The exit status is 1 when a run or a data check failed."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fairline.analytics.signals import divergence_alerts
from fairline.functions.times import utc_literal
from fairline.jobs import build, compaction, exports, ingest, merges, races
from fairline.jobs.build import BuildResult
from fairline.jobs.refresh import refresh
from fairline.models.competitions import title_lookup
from fairline.models.mart import MartConfig
from fairline.plans.catalog import get_queries
from fairline.session import build_session
from fairline.sources.bodies import read_body_files
from fairline.sources.feeds import FEEDS, MARKETS
from fairline.sources.tables import read_table
from fairline.sources.warehouse import Warehouse
from fairline.streaming import alerts, divergence, feeds, ticks

FEED_BY_NAME = {feed.name: feed for feed in FEEDS}
MAX_DISPLAY_ROWS = 50


def _update_live_divergence(warehouse: Warehouse, race: MartConfig) -> None:
    titles = title_lookup(ingest.bronze(warehouse, MARKETS).read())
    lookup = warehouse.write("silver", "title_lookup", titles)
    divergence.update_live_divergence(warehouse, lookup, race.bookmaker)


STREAMS: dict[str, Callable[[Warehouse, MartConfig], None]] = {
    "feeds": lambda warehouse, _: feeds.ingest_feeds(warehouse),
    "mart": divergence.update_mart,
    "ticks": lambda warehouse, _: ticks.ingest_ticks(warehouse),
    "candles": lambda warehouse, _: ticks.update_candles(warehouse),
    "latest-prices": lambda warehouse, _: ticks.update_latest_prices(warehouse),
    "price-alerts": lambda warehouse, _: alerts.update_price_alerts(warehouse),
    "live-divergence": _update_live_divergence,
}


class Commands:
    """Subcommand handlers, one method each. A handler returns False if a data check failed."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark, self.options = spark, options

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.options.warehouse)

    @property
    def race(self) -> MartConfig:
        return MartConfig(
            **{
                field.name: getattr(self.options, field.name)
                for field in fields(MartConfig)
            }
        )

    def query(self) -> None:
        """Run a named query over a folder of source tables."""
        self._deliver(get_queries()[self.options.name](self.spark, self.options.data))

    def land(self) -> None:
        """Write a feed's logged responses, or trade messages, to the landing folder."""
        spark = self.spark
        data_dir = self.options.data
        feed = FEED_BY_NAME.get(self.options.feed)
        if feed is None:
            ticks.tick_landing(self.warehouse).append(
                read_table(spark, data_dir, "market_ticks")
            )
        elif self.options.body_files:
            ingest.land(self.warehouse, feed, read_body_files(spark, feed, data_dir))
        else:
            ingest.land(
                self.warehouse, feed, read_table(spark, data_dir, feed.response_table)
            )

    def load(self) -> bool:
        """Append one landed run to bronze."""
        issues = ingest.load_run(
            self.warehouse, FEED_BY_NAME[self.options.feed], self.options.run
        )
        return self._report_issues(issues)

    def refresh(self) -> bool:
        """Append landed runs of both feeds to bronze, then build and validate silver and gold."""
        options = self.options
        runs = (
            (None, None)
            if options.all_runs
            else (options.odds_runs, options.market_runs)
        )
        result = refresh(self.warehouse, *runs, self.race, options.load_id)
        return all(
            [self._report_issues(result.issues), self._report_build(result.build)]
        )

    def build(self) -> bool:
        """Build and validate silver and gold from bronze, without loading."""
        bronze_tables = build.read_bronze(self.warehouse)
        return self._report_build(
            build.build(self.warehouse, *bronze_tables, self.race)
        )

    def merge(self) -> None:
        """Merge recently loaded bronze rows into the mart, market catalog and price intervals."""
        warehouse = self.warehouse
        since = self.options.since
        load_id = self.options.load_id
        events, markets = build.read_bronze(warehouse)
        is_new = col("loaded_at") >= utc_literal(since)
        merges.merge_mart(warehouse, events, markets, since, self.race)
        merges.merge_market_catalog(warehouse, markets.filter(is_new), load_id)
        merges.merge_price_intervals(warehouse, events.filter(is_new), events, load_id)

    def alert(self) -> None:
        """Rebuild the gold tables for all title races, and update the alert history."""
        races.publish_race_tables(self.warehouse, *build.read_bronze(self.warehouse))
        divergence_df = races.race_table(
            self.warehouse, "competition_divergence"
        ).read()
        merges.record_alerts(self.warehouse, divergence_alerts(divergence_df))

    def brief(self) -> None:
        """Generate the daily briefings from the gold tables written by the last alert command."""
        self._deliver(races.load_briefing(self.warehouse))

    def compact(self) -> None:
        """Compact the small files in both bronze tables."""
        rewritten = compaction.compact_bronze(
            self.warehouse, self.options.target_mb << 20
        )
        for table, days in rewritten.items():
            print(f"{table}: {len(days)} days rewritten")

    def panel(self) -> None:
        """Serve a dashboard panel from the last known good gold table."""
        self._deliver(exports.load_panel(self.warehouse, self.options.name, self.race))

    def stream(self) -> None:
        """Run streaming jobs, in the given order, on data that has arrived since their last run."""
        for job in self.options.jobs:
            STREAMS[job](self.warehouse, self.race)

    def extract(self) -> None:
        """Write the dashboard's tables to the warehouse's extract folder."""
        bronze_tables = build.read_bronze(self.warehouse)
        exports.write_dashboard_extract(self.warehouse, *bronze_tables, self.race)

    def sql(self) -> None:
        """Run SQL over the bronze_, silver_ and gold_ views."""
        self._deliver(build.run_sql(self.warehouse, self.options.text, self.race))

    def prices(self) -> None:
        """Look up every line's price as of the given timestamps in the merged price intervals."""
        self._deliver(merges.prices_at(self.warehouse, self.options.at))

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(MAX_DISPLAY_ROWS, truncate=False)

    @staticmethod
    def _report_issues(issues: DataFrame) -> bool:
        issues.orderBy("action", "snapshot_ts").show(MAX_DISPLAY_ROWS, truncate=60)
        return issues.filter("action = 'fail'").isEmpty()

    @staticmethod
    def _report_build(result: BuildResult) -> bool:
        result.log.show(MAX_DISPLAY_ROWS, truncate=False)
        return result.passed()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fairline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    warehouse, race, data, output, load_id = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    for field in fields(MartConfig):
        race.add_argument(f"--{field.name.replace('_', '-')}", default=field.default)
    data.add_argument("--data", required=True, help="a folder of source tables")
    output.add_argument(
        "--output", help="a new folder for the result; otherwise it is shown"
    )
    load_id.add_argument(
        "--load-id", help="give a retry the same id, so that it is applied once"
    )

    def add_command(
        name: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name, help=getattr(Commands, name).__doc__, parents=parents
        )

    time_kwargs = {"type": datetime.fromisoformat, "metavar": "UTC_TIME"}
    add_command("query", data, output).add_argument(
        "name", choices=get_queries(), metavar="NAME"
    )
    land_parser = add_command("land", warehouse, data)
    land_parser.add_argument("feed", choices=[*FEED_BY_NAME, "ticks"])
    land_parser.add_argument(
        "--body-files", action="store_true", help="--data holds bare JSON bodies"
    )
    load_parser = add_command("load", warehouse)
    load_parser.add_argument("feed", choices=FEED_BY_NAME)
    load_parser.add_argument("run", **time_kwargs)
    refresh_parser = add_command("refresh", warehouse, race, load_id)
    refresh_parser.add_argument("--odds-runs", nargs="*", default=[], **time_kwargs)
    refresh_parser.add_argument("--market-runs", nargs="*", default=[], **time_kwargs)
    refresh_parser.add_argument(
        "--all-runs", action="store_true", help="load everything that landed"
    )
    add_command("build", warehouse, race)
    add_command("merge", warehouse, race, load_id).add_argument(
        "--since", required=True, **time_kwargs
    )
    add_command("alert", warehouse)
    add_command("stream", warehouse, race).add_argument(
        "jobs", nargs="+", choices=STREAMS
    )
    add_command("extract", warehouse, race)
    add_command("sql", warehouse, race, output).add_argument("text")
    add_command("prices", warehouse, output).add_argument(
        "--at", nargs="+", required=True, **time_kwargs
    )
    add_command("panel", warehouse, race, output).add_argument(
        "name", choices=exports.PANELS
    )
    add_command("brief", warehouse, output)
    size_kwargs = {"type": int, "default": compaction.TARGET_FILE_BYTES >> 20}
    add_command("compact", warehouse).add_argument("--target-mb", **size_kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse the arguments, run the selected command and return its exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_queries().items():
            print(f"{name:<26}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    succeeded = getattr(Commands(spark or build_session(), options), options.command)()
    return 1 if succeeded is False else 0
