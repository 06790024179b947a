"""Fuzzy matching and clustering of team names within a competition.

Team keys are compared by the Jaccard similarity of their trigram sets.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, expr

from fairline.functions.names import trigrams
from fairline.models.competitions import title_quotes
from fairline.models.markets import title_markets
from fairline.models.mart import WORLD_CUP
from fairline.operators.graph import connected_components
from fairline.operators.ranking import union_by_name
from fairline.operators.similarity import (
    best_jaccard_matches,
    index_features,
    jaccard_pairs,
)
from fairline.session import materialize

MATCH_SIMILARITY_THRESHOLD = 0.4
LINK_SIMILARITY_THRESHOLD = 0.6


def _extract_team_mentions(
    events: DataFrame, markets: DataFrame, bookmaker: str | None
) -> DataFrame:
    """Return each mention of a non-empty team key in a title race as ``name`` with its ``side``."""
    dfs_by_side = {
        "bookmaker": title_quotes(events, bookmaker),
        "market": title_markets(markets),
    }
    return union_by_name(
        df.selectExpr("competition", f"'{side}' AS side", "team_key AS name")
        for side, df in dfs_by_side.items()
    ).filter("name != ''")


def _build_trigram_index(mentions: DataFrame) -> DataFrame:
    names = materialize(mentions.distinct())
    return index_features(
        names.withColumn("feature", explode(trigrams("name"))), ["competition"]
    )


def team_name_matches(
    events: DataFrame,
    markets: DataFrame,
    bookmaker: str = WORLD_CUP.bookmaker,
    threshold: float = MATCH_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Match each market team name to the most similar bookmaker name that meets ``threshold``."""
    names = _build_trigram_index(_extract_team_mentions(events, markets, bookmaker))
    market_names = names.filter("side = 'market'")
    bookmaker_names = names.filter("side = 'bookmaker'")
    best_matches = best_jaccard_matches(
        market_names, bookmaker_names, ["competition"], threshold
    )
    return market_names.join(best_matches, ["competition", "name"], "left").selectExpr(
        "competition",
        "name AS market_name",
        "other_name AS bookmaker_name",
        "similarity",
    )


def team_name_clusters(
    events: DataFrame, markets: DataFrame, threshold: float = LINK_SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster similar team keys into connected components, with the shortest key as canonical."""
    names = _build_trigram_index(
        _extract_team_mentions(events, markets, None).drop("side")
    )
    similar_pairs = jaccard_pairs(names, names, ["competition"], threshold)
    edges = similar_pairs.selectExpr(
        "competition", "name AS node", "other_name AS other"
    )
    components = connected_components(edges.filter("node < other"), ["competition"])
    members = (
        names.withColumnRenamed("name", "node")
        .join(components, ["competition", "node"], "left")
        .selectExpr(
            "competition", "node AS team_key", "coalesce(component, node) AS component"
        )
    )
    clusters = members.groupBy("competition", "component").agg(
        expr("min_by(team_key, struct(length(team_key), team_key)) AS canonical_name"),
        count("*").alias("cluster_size"),
    )
    return members.join(clusters, ["competition", "component"]).drop("component")
