"""Price reactions to team news.

A heavily covered team has both many articles and many price points. To avoid a many-to-many join,
both reports look up prices with the time-bucketed operators in ``fairline.operators.timeline``.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, least, to_date, when

from fairline.functions.names import team_key
from fairline.functions.numbers import TOLERANCE, round_probability
from fairline.functions.times import DAY, HOUR
from fairline.models.competitions import CONTENDER_KEYS
from fairline.operators.ranking import union_by_name
from fairline.operators.timeline import asof_join, find_first_band_exit
from fairline.session import materialize


def team_articles(articles: DataFrame) -> DataFrame:
    """Return deduplicated, dated team articles with their ``team_key`` and without their text."""
    dated_articles = articles.filter("team IS NOT NULL AND published_at IS NOT NULL")
    key_col = team_key("team").alias("team_key")
    return dated_articles.select(
        "article_id", key_col, "published_at", "event_label"
    ).distinct()


def _join_competitions(articles: DataFrame, price_points: DataFrame) -> DataFrame:
    """Join each article to the competitions that priced its team that day or the day before."""
    day_col = expr("explode(array(date(snapshot_ts), date(snapshot_ts) + 1)) AS day")
    priced_days = price_points.select(*CONTENDER_KEYS, day_col).distinct()
    dated_articles = team_articles(articles).withColumn("day", to_date("published_at"))
    return materialize(
        dated_articles.join(priced_days, ["team_key", "day"]).drop("day")
    )


def news_price_impact(articles: DataFrame, market_prices: DataFrame) -> DataFrame:
    """Compare a team's last ``market_points`` price in the day before and after each article."""
    market_prices = materialize(market_prices)
    news = _join_competitions(articles, market_prices)
    lookup_times = explode(array("published_at", col("published_at") + DAY))
    lookups = news.withColumn("moment", lookup_times)
    prices = (
        asof_join(lookups, market_prices, CONTENDER_KEYS, "moment", "snapshot_ts", DAY)
        .groupBy("article_id", *CONTENDER_KEYS, "published_at", "event_label")
        .agg(
            expr(
                "max(market_prob) FILTER (WHERE moment = published_at) AS price_before"
            ),
            expr(
                "max(market_prob) FILTER (WHERE snapshot_ts > published_at) AS price_after"
            ),
        )
    )
    price_change = round_probability(expr("price_after - price_before"))
    return prices.filter("price_before IS NOT NULL").withColumn(
        "price_change", price_change
    )


def news_first_mover(
    articles: DataFrame,
    book_prices: DataFrame,
    market_prices: DataFrame,
    move_threshold: float = 0.1,
    horizon: timedelta = 2 * DAY,
    tie_tolerance: timedelta = HOUR,
) -> DataFrame:
    """Determine whether ``bookmaker_points`` or ``market_points`` reacted to each article first.

    A source's baseline is its last price in the day before the article. It has reacted once its
    relative change from that baseline exceeds ``move_threshold``. Reactions at most
    ``tie_tolerance`` apart are labelled ``together``, and those beyond ``horizon`` are ignored.
    Articles without a baseline from both sources are excluded.
    """
    sources = [
        book_prices.selectExpr(
            *CONTENDER_KEYS, "'bookmaker' source", "snapshot_ts", "bookmaker_prob price"
        ),
        market_prices.selectExpr(
            *CONTENDER_KEYS, "'market' source", "snapshot_ts", "market_prob price"
        ),
    ]
    series_keys = (*CONTENDER_KEYS, "source")
    price_points = materialize(union_by_name(sources))
    news = _join_competitions(
        articles, price_points.filter("source = 'market'")
    ).selectExpr(
        "article_id",
        *CONTENDER_KEYS,
        "explode(array('bookmaker', 'market')) AS source",
        "published_at",
    )
    bands = materialize(
        asof_join(news, price_points, series_keys, "published_at", "snapshot_ts", DAY)
        .filter("price IS NOT NULL")
        .select(
            "article_id",
            *series_keys,
            col("published_at").alias("after"),
            (col("published_at") + horizon).alias("until"),
            col("price").alias("centre"),
            (F.abs("price") * move_threshold + TOLERANCE).alias("radius"),
        )
    )
    band_exits = find_first_band_exit(
        bands, price_points, series_keys, "snapshot_ts", "price"
    )
    reactions = (
        union_by_name([bands, band_exits])
        .groupBy("article_id", *CONTENDER_KEYS)
        .agg(
            expr("count_if(exit_ts IS NULL) AS baselines"),
            expr(
                "min(exit_ts) FILTER (WHERE source = 'bookmaker') AS bookmaker_moved_at"
            ),
            expr("min(exit_ts) FILTER (WHERE source = 'market') AS market_moved_at"),
        )
    )
    book_moved_at = col("bookmaker_moved_at")
    market_moved_at = col("market_moved_at")
    first_mover = (
        when(F.abs(book_moved_at - market_moved_at) <= tie_tolerance, "together")
        .when(least(book_moved_at, market_moved_at) == book_moved_at, "bookmaker")
        .when(market_moved_at.isNotNull(), "market")
        .otherwise("none")
    )
    return (
        reactions.filter("baselines = 2")
        .drop("baselines")
        .withColumn("first_mover", first_mover)
    )
