"""Queries comparing bookmakers with prediction markets across competitions, including reactions to news."""

from pyspark.sql import DataFrame, SparkSession

from fairline.analytics import news, scoring, signals, spellings
from fairline.jobs import merges, races
from fairline.models import competitions
from fairline.operators.ranking import union_by_name
from fairline.session import materialize
from fairline.sources.tables import read_feeds, read_markets, read_table
from fairline.sources.warehouse import Warehouse


def _compute_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    return competitions.competition_divergence(*read_feeds(spark, data_dir))


def _points(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    events, markets = read_feeds(spark, data_dir)
    return competitions.bookmaker_points(events), competitions.market_points(markets)


def competition_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table of daily divergence for every competition and bookmaker."""
    divergence = _compute_divergence(spark, data_dir)
    return Warehouse.scratch(spark).write("gold", "competition_divergence", divergence)


def divergence_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bookmaker snapshot with the market price as of its timestamp."""
    return competitions.divergence_asof(*_points(spark, data_dir))


def relative_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three teams by divergence relative to price, per competition and day."""
    return signals.relative_divergence(_compute_divergence(spark, data_dir))


def divergence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record alerts where divergence crosses 20% of the price, and return the alert history."""
    warehouse = Warehouse.scratch(spark)
    merges.record_alerts(
        warehouse, signals.divergence_alerts(_compute_divergence(spark, data_dir))
    )
    return merges.alert_history_table(warehouse).read()


def divergence_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which a team's divergence is an outlier relative to its trailing week."""
    return signals.divergence_outliers(_compute_divergence(spark, data_dir))


def lead_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lead-lag correlation of daily changes between the market and each bookmaker."""
    return signals.lead_lag_correlation(_compute_divergence(spark, data_dir))


def daily_briefing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold title race tables and return the daily headline and briefing built from them."""
    warehouse = Warehouse.scratch(spark)
    races.publish_race_tables(warehouse, *read_feeds(spark, data_dir))
    return races.load_briefing(warehouse)


def news_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in a team's market price over the day after each article about it."""
    points = competitions.market_points(read_markets(spark, data_dir))
    return news.news_price_impact(read_table(spark, data_dir, "news_articles"), points)


def news_first_mover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether the bookmaker or the market reacted first to each article."""
    articles = read_table(spark, data_dir, "news_articles")
    return news.news_first_mover(articles, *_points(spark, data_dir))


def team_name_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an alias table mapping market team names to bookmaker team names."""
    aliases = spellings.team_name_matches(*read_feeds(spark, data_dir))
    return Warehouse.scratch(spark).write("silver", "team_aliases", aliases)


def team_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each team's name variants across bookmakers and markets under a canonical name."""
    return spellings.team_name_clusters(*read_feeds(spark, data_dir))


def aliased_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily divergence using canonical team names, which recovers unmatched teams."""
    aliases = materialize(team_name_clusters(spark, data_dir))
    return competitions.competition_divergence(*read_feeds(spark, data_dir), aliases)


def source_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bookmaker's forecast accuracy with the market's on settled title markets."""
    return scoring.source_accuracy(
        _compute_divergence(spark, data_dir),
        competitions.title_lookup(read_markets(spark, data_dir)),
        union_by_name(
            read_table(spark, data_dir, f"{kind}_resolutions")
            for kind in ("market", "title")
        ),
    )
