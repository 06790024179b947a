"""Incremental ingestion of landed feed responses into the bronze layer."""

from functools import partial

from fairline.jobs.ingest import landing, load_responses
from fairline.session import run_concurrently
from fairline.sources.feeds import FEEDS, Feed
from fairline.sources.warehouse import Warehouse
from fairline.streaming.runner import run_available_now


def ingest_feed(warehouse: Warehouse, feed: Feed) -> None:
    """Append a feed's responses that have landed since the last checkpoint to its bronze table."""
    responses_df = landing(warehouse, feed).stream()
    process_batch = partial(load_responses, warehouse, feed)
    run_available_now(warehouse, f"{feed.name}_ingest", responses_df, process_batch)


def ingest_feeds(warehouse: Warehouse) -> None:
    """Ingest both feeds concurrently, each into its own bronze table."""
    run_concurrently(
        warehouse.spark, *(partial(ingest_feed, warehouse, feed) for feed in FEEDS)
    )
