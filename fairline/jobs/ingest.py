"""Ingest logged responses into the bronze tables.

Collectors land responses as JSON Lines, one response and its body per line, to avoid creating a
small file for every request. Bronze is append-only.
"""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, to_date
from pyspark.sql.types import StructType

from fairline.functions.times import to_utc_ntz, snapshot_date, utc_literal
from fairline.sources.evolution import parse_all_market_fields
from fairline.sources.feeds import MARKETS, Feed
from fairline.sources.schemas import SCHEMAS
from fairline.sources.warehouse import AppendOnlyTable, Warehouse, new_load_id

ISSUE_SCHEMA = """
    feed STRING, snapshot_ts TIMESTAMP_NTZ, response_id BIGINT, status INT, action STRING,
    reason STRING, detail STRING
"""


def landing(warehouse: Warehouse, feed: Feed) -> AppendOnlyTable:
    """Return the JSON landing table that stages a feed's responses for loading."""
    schema = SCHEMAS[feed.response_table]
    return warehouse.log(
        "landing", feed.response_table, schema, "snapshot_date", "json"
    )


def bronze(warehouse: Warehouse, feed: Feed) -> AppendOnlyTable:
    """Return a feed's bronze table. ``element`` holds the full JSON of each event or market.

    Use ``try_parse_json(element):a.b`` to read a field at any depth, even one not in the schema.
    """
    schema = f"{SCHEMAS[feed.bronze_table]}, element STRING"
    return warehouse.log("bronze", feed.bronze_table, schema, "snapshot_date")


def load_issues_log(warehouse: Warehouse, feed: Feed) -> AppendOnlyTable:
    """Return the audit table of responses that were skipped or caused a run to be rejected."""
    return warehouse.log("audit", f"{feed.name}_load_issues", ISSUE_SCHEMA)


def land(warehouse: Warehouse, feed: Feed, responses: DataFrame) -> None:
    """Append responses to the landing table. Each batch must contain complete runs."""
    landing(warehouse, feed).append(
        responses.withColumn("snapshot_date", snapshot_date())
    )


def append_bronze(
    warehouse: Warehouse, feed: Feed, df: DataFrame, load_id: str | None = None
) -> None:
    """Append rows to a feed's bronze table as is, without deduplicating."""
    columns = StructType.fromDDL(SCHEMAS[feed.bronze_table]).names
    raw_json_cols = ["element"] if "element" in df.columns else []
    bronze(warehouse, feed).append(
        df.select(*columns, *raw_json_cols, snapshot_date()), load_id
    )


def load_responses(
    warehouse: Warehouse, feed: Feed, responses: DataFrame, load_id: str | None = None
) -> DataFrame:
    """Append the valid runs in ``responses`` to bronze, and return what was excluded and why.

    The issues are also written to the audit layer. The load is idempotent per ``load_id``.
    """
    load_id = load_id or new_load_id()
    issues_table = load_issues_log(warehouse, feed)
    issues_table.append(feed.issues(responses), load_id)
    issues = issues_table.read_load(load_id)
    parsed_df = feed.parse(feed.loadable(responses, issues))
    loaded_at = to_utc_ntz(current_timestamp())
    append_bronze(
        warehouse, feed, parsed_df.withColumn("loaded_at", loaded_at), load_id
    )
    return issues


def load_runs(
    warehouse: Warehouse,
    feed: Feed,
    runs: Collection[datetime] | None = None,
    load_id: str | None = None,
) -> DataFrame:
    """Load the landed runs with the given timestamps (default: all), and return any issues."""
    responses = landing(warehouse, feed).read()
    if runs is not None:
        run_timestamps = [utc_literal(run) for run in runs]
        partition_filter = col("snapshot_date").isin(
            [to_date(ts) for ts in run_timestamps]
        )
        responses = responses.filter(
            partition_filter & col("snapshot_ts").isin(run_timestamps)
        )
    return load_responses(warehouse, feed, responses, load_id)


def load_run(warehouse: Warehouse, feed: Feed, run: datetime) -> DataFrame:
    """Load one landed run, and return any issues."""
    return load_runs(warehouse, feed, [run])


def evolving_markets_log(warehouse: Warehouse) -> AppendOnlyTable:
    """Return the bronze markets table whose schema evolves to include every field received."""
    schema = SCHEMAS[MARKETS.bronze_table]
    return warehouse.log(
        "bronze", "prediction_markets_evolving", schema, "snapshot_date"
    )


def load_all_market_fields(
    warehouse: Warehouse, responses: DataFrame, load_id: str | None = None
) -> None:
    """Append the valid runs with all their fields. Earlier loads are not rewritten."""
    markets = parse_all_market_fields(MARKETS.loadable(responses))
    loaded_at = to_utc_ntz(current_timestamp()).alias("loaded_at")
    evolving_markets_log(warehouse).append(
        markets.select("*", loaded_at, snapshot_date()), load_id
    )
