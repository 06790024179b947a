"""Builders for small source tables in tests. All team prices, results and news are synthetic."""

import json
from contextlib import contextmanager
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairline.sources import files
from fairline.sources.schemas import SCHEMAS

WINNER_SPORT_KEY = "soccer_fifa_world_cup_winner"
WORLD_CUP = "2026 FIFA World Cup"


def at(hours: float = 8, day: int = 1, **offsets: float) -> datetime:
    """Return a timestamp in July 2026."""
    return datetime(2026, 7, 1) + timedelta(days=day - 1, hours=hours, **offsets)


def make_arrow_table(schema: str, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples. ``schema`` is a source table name or DDL string."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_bookmaker(
    bookmaker: str | None = "draftkings", **markets: dict | list
) -> dict:
    """Build a bookmaker entry. Each market is an outcome-to-price dict or a list of such pairs."""
    prices_by_market = {
        key: p.items() if isinstance(p, dict) else p for key, p in markets.items()
    }
    return {
        "key": bookmaker,
        "markets": [
            {
                "key": key,
                "outcomes": [{"name": name, "price": price} for name, price in prices],
            }
            for key, prices in prices_by_market.items()
        ],
    }


def race(time: datetime, *bookmakers: dict | None, **overrides: object) -> dict:
    """Build a bronze odds row for a title race (outright winner market)."""
    return {
        "event_id": "race",
        "snapshot_ts": time,
        "sport_key_requested": WINNER_SPORT_KEY,
        "market_requested": "outrights",
        "sport_title": WORLD_CUP,
        "bookmakers": list(bookmakers),
        "loaded_at": time,
        **overrides,
    }


def match(time: datetime, *bookmakers: dict, **overrides: object) -> dict:
    """Build a bronze odds row for a match."""
    defaults = {
        "event_id": "match",
        "sport_key_requested": "soccer_fifa_world_cup",
        "market_requested": "h2h",
        "commence_time": at(day=30),
        "home_team": "Brazil",
        "away_team": "France",
    }
    return race(time, *bookmakers, **defaults | overrides)


def make_market(time: datetime, team: str, yes: float, **overrides: object) -> dict:
    """Build a bronze row for an open title market."""
    return {
        "market_id": 1,
        "snapshot_ts": time,
        "question": f"Will {team} win the {WORLD_CUP}?",
        "outcomes": '["Yes", "No"]',
        "outcome_prices": json.dumps([str(yes), str(round(1 - yes, 6))]),
        "active": True,
        "closed": False,
        "loaded_at": time,
        **overrides,
    }


def make_tick(
    tick_id: int, time: datetime | None, price: float | None, **overrides: object
) -> dict:
    """Build a raw trade tick."""
    defaults = {"market_id": 1, "side": "BUY", "shares": 1.0, "received_at": at()}
    return {
        "tick_id": tick_id,
        "tick_ts": time,
        "price": price,
        **defaults,
        **overrides,
    }


def make_odds_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, "bookmaker_odds", list(rows))


def make_markets_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, "prediction_markets", list(rows))


def make_response(
    response_id: int, time: datetime, body: object, status: int | None = 200
) -> dict:
    """Build a logged response for either feed. A list ``body`` is serialized as JSON."""
    return {
        "response_id": response_id,
        "snapshot_ts": time,
        "sport": WINNER_SPORT_KEY,
        "market": "outrights",
        "page_offset": 0,
        "status": status,
        "body": json.dumps(body, indent=1) if isinstance(body, list) else body,
    }


def make_market_element(team: str, yes: float, **overrides: object) -> dict:
    """Build a market in the feed's raw payload format."""
    row = make_market(at(), team, yes)
    payload = {name: row[name] for name in ("question", "outcomes", "active", "closed")}
    return {"id": "1", "outcomePrices": row["outcome_prices"], **payload, **overrides}


@contextmanager
def stop_at_rename(max_renames: int):
    """Inject a failure after ``max_renames`` file or directory renames and assert that it is raised."""
    original_rename = files.rename
    remaining_calls = iter(range(max_renames))

    def rename_or_fail(*args):
        if next(remaining_calls, None) is None:
            raise OSError("stopped")
        original_rename(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "rename", rename_or_fail)
        yield
