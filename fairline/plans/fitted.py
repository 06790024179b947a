"""Queries that fit models and return their predictions."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fairline.analytics.scoring import market_forecasts
from fairline.learning import (
    articles,
    embeddings,
    extraction,
    forecasts,
    players,
    ratings,
)
from fairline.operators.skew import repartition_small_scan
from fairline.plans.bookmakers import closing_lines
from fairline.sources.tables import read_markets, read_odds_repartitioned, read_table

# Records settled or published before this time form the training set; the rest are held out.
TRAINING_CUTOFF = datetime(2026, 6, 26)


def _read_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "news_articles"), "article_id"
    )


def price_calibration_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return each resolved market's last price and its calibrated Yes probability."""
    resolutions = read_table(spark, data_dir, "market_resolutions")
    forecasts_df = market_forecasts(read_markets(spark, data_dir), resolutions)
    return forecasts.calibrate_prices(forecasts_df, cutoff)


def match_outcome_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each match outcome with a model trained on closing lines."""
    results = read_table(spark, data_dir, "match_results")
    return forecasts.forecast_matches(closing_lines(spark, data_dir), results, cutoff)


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a strength rating for each team and player from the closing odds of their matches."""
    return ratings.team_ratings(closing_lines(spark, data_dir))


def news_event_classifier(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Classify each article by event type, training on hand-labelled articles before the cutoff."""
    return articles.classify_articles(_read_news(spark, data_dir), cutoff)


def news_event_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the team, person, event type and expected absence for each event in the news."""
    news = _read_news(spark, data_dir)
    return extraction.extract_events(news, articles.fit_event_model(news))


def news_player_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the player mentions in each article to canonical names."""
    return players.resolve_players(_read_news(spark, data_dir))


def team_name_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each team name in odds, markets and news to a canonical name by embedding similarity."""
    events = read_odds_repartitioned(spark, data_dir)
    markets = read_markets(spark, data_dir)
    return embeddings.resolve_names(events, markets, _read_news(spark, data_dir))
