"""Data quality checks and feed monitoring."""

from pyspark.sql import DataFrame, SparkSession

from fairline.analytics import monitoring
from fairline.models import quality
from fairline.models.markets import silver_markets
from fairline.models.mart import divergence_mart
from fairline.models.odds import flatten_odds, silver_odds, with_implied_probability
from fairline.operators.nesting import find_integrity_violations
from fairline.operators.ranking import union_by_name
from fairline.operators.skew import repartition_small_scan
from fairline.sources.evolution import explode_element_fields
from fairline.sources.feeds import FEEDS, MARKETS
from fairline.sources.tables import (
    read_feeds,
    read_markets,
    read_odds,
    read_split_odds,
    read_table,
)


def _build_silver(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    events, markets = read_feeds(spark, data_dir)
    return silver_odds(events), silver_markets(markets)


def _build_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    odds, markets = _build_silver(spark, data_dir)
    mart = divergence_mart(odds, markets)
    return {"silver_odds": odds, "silver_markets": markets, "divergence_mart": mart}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver and gold rows with a null in a required column."""
    return quality.null_report(_build_models(spark, data_dir))


def check_probability_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes with an out-of-range implied probability, before silver filters them out."""
    quotes = with_implied_probability(flatten_odds(read_odds(spark, data_dir)))
    return quality.probability_violations(quotes).select(
        "event_id",
        "snapshot_ts",
        "bookmaker",
        "market_type",
        "outcome_name",
        "decimal_odds",
        "implied_probability",
    )


def check_market_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver markets whose Yes price is out of range or whose prices do not add up."""
    violations = quality.price_violations(silver_markets(read_markets(spark, data_dir)))
    return violations.select("snapshot_ts", "question", "slug", "yes_price", "no_price")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures for each of the thirteen data quality checks on silver and gold."""
    return quality.quality_report(_build_models(spark, data_dir))


def unmatched_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return teams dropped from the mart because their name has no match in the other source that day."""
    return monitoring.unmatched_teams(*_build_silver(spark, data_dir))


def split_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows and parents without children in the four normalized odds tables."""
    return find_integrity_violations(read_split_odds(spark, data_dir))


def response_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each logged response as load, skip or fail, with the skip reason and quota."""
    return monitoring.classify_responses(
        read_table(spark, data_dir, "odds_responses"),
        read_table(spark, data_dir, "market_responses"),
    )


def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API credits used on the metered odds feed per sport, by day and month."""
    return monitoring.quota_usage(read_table(spark, data_dir, "odds_responses"))


def schedule_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scheduled polls for each sport and for the market feed, flagging missed ones."""
    return monitoring.schedule_gaps(*read_feeds(spark, data_dir))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the market feed, and when they were seen."""
    pages = repartition_small_scan(
        read_table(spark, data_dir, "market_responses"), "response_id"
    )
    return monitoring.schema_drift(explode_element_fields(MARKETS.loadable(pages)))


def load_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses that are skipped on load or fail their run, including truncated bodies."""
    return union_by_name(
        feed.issues(read_table(spark, data_dir, feed.response_table)) for feed in FEEDS
    )


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late and duplicate bronze loads per day, and report when each day was complete."""
    return monitoring.load_lateness(*read_feeds(spark, data_dir))


def quote_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of quotes at poll time per bookmaker and day."""
    return monitoring.quote_staleness(read_odds(spark, data_dir))
