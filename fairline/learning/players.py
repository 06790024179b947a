"""Entity resolution for person names in news articles.

A person name is a sequence of two or more capitalised words that is not a team. Within a team's
news, full names with high trigram similarity and an edit distance of at most two are treated as
one person. A surname, alone or after an initial, resolves to the matching full name in the same
article if that match is unique.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    left,
    levenshtein,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sort_array,
    substring_index,
)

from fairline.functions.names import plain_spelling, trigrams
from fairline.functions.text import (
    NAME_WITH_INITIAL_PATTERN,
    WORD_PATTERN,
    article_text,
)
from fairline.learning.extraction import flag_team_names
from fairline.operators.graph import connected_components
from fairline.operators.ranking import union_by_name
from fairline.operators.similarity import cosine_pairs, index_features
from fairline.session import materialize

MIN_SIMILARITY = 0.5
MAX_EDIT_DISTANCE = 2

_SQUAD_MEMBER_KEYS = ["squad", "plain"]


def resolve_players(articles: DataFrame) -> DataFrame:
    """Return one row per article and ``spelling`` of a person's name, with the resolved ``player``.

    ``player`` is that person's most frequent full spelling. ``matched_by`` is ``exact``,
    ``spelling`` or ``surname``. People with the same name in different teams are not merged,
    coaches are not distinguished from players, and articles are deduplicated by ``article_id``.
    """
    mentions = materialize(
        _extract_player_mentions(articles.dropDuplicates(["article_id"]))
    )
    is_full_name = col("plain").rlike(r"\A\S{2,} ")
    full_names = materialize(_resolve_full_names(mentions.filter(is_full_name)))

    def with_short_form(df: DataFrame, short_form: Column) -> DataFrame:
        return df.withColumn("form", short_form)

    surname = substring_index("plain", " ", -1)
    short_forms = explode(
        array(surname, concat_ws(" ", left("plain", lit(1)), surname))
    )
    short_form_lookup = (
        with_short_form(full_names, short_forms)
        .groupBy("article_id", "form")
        .agg(
            F.min("player").alias("player"),
            expr("min(player) = max(player) AS is_unique"),
        )
    )
    short_names = with_short_form(mentions.filter(~is_full_name), col("plain"))
    short_names = short_names.join(
        short_form_lookup.filter("is_unique"), ["article_id", "form"]
    )
    return union_by_name(
        [full_names, short_names.withColumn("matched_by", lit("surname"))]
    ).select(
        "article_id",
        "team_key",
        "spelling",
        "player",
        "matched_by",
        "mentions",
        "in_headline",
    )


def _extract_player_mentions(articles: DataFrame) -> DataFrame:
    """Extract each article's non-team names, along with the team that the article is about."""
    sections = _truecase_headlines(articles).selectExpr(
        "article_id",
        "team",
        "stack(2, true, headline, false, body) AS (in_headline, text)",
    )
    names = regexp_extract_all("text", lit(NAME_WITH_INITIAL_PATTERN), 0)
    mention_counts = (
        sections.withColumn("name", explode(names))
        .groupBy("article_id", "team", "name")
        .agg(count("*").alias("mentions"), F.max("in_headline").alias("in_headline"))
    )
    # Prefer the text's spelling of the tagged team, which is more consistent than the tag.
    article_team_sql = (
        "max_by(name_key, IF(is_tagged, struct(mentions, name_key), NULL))"
    )
    return (
        flag_team_names(mention_counts, articles)
        .withColumn(
            "team_key",
            expr(f"coalesce({article_team_sql} OVER (PARTITION BY article_id), tag)"),
        )
        .filter("NOT is_team")
        .select(
            "article_id",
            "team_key",
            col("name").alias("spelling"),
            "mentions",
            "in_headline",
            coalesce(plain_spelling("team_key"), lit("")).alias("squad"),
            plain_spelling("name_key").alias("plain"),
        )
    )


def _truecase_headlines(articles: DataFrame) -> DataFrame:
    """Truecase all-caps headlines, treating words that never appear in lower case as names."""
    words = array_distinct(regexp_extract_all(article_text(), lit(WORD_PATTERN), 0))
    common_words = (
        articles.select(explode(words).alias("word"))
        .filter("word = lower(word)")
        .distinct()
    )
    tokens = regexp_extract_all(lower("headline"), lit(rf"{WORD_PATTERN}|(?s)."), 0)
    cased_token = expr("struct(place, IF(is_common, word, initcap(word)) AS word)")
    truecased = (
        articles.filter("headline = upper(headline)")
        .select("article_id", posexplode(tokens).alias("place", "word"))
        .join(common_words.withColumn("is_common", lit(True)), "word", "left")
        .groupBy("article_id")
        .agg(
            array_join(sort_array(collect_list(cased_token))["word"], "").alias(
                "recased"
            )
        )
    )
    joined = articles.join(truecased, "article_id", "left")
    return joined.withColumn("headline", coalesce("recased", "headline"))


def _resolve_full_names(mentions: DataFrame) -> DataFrame:
    """Cluster similar full names within each team, adding ``player`` and ``matched_by``."""
    features = mentions.selectExpr("squad", "plain AS name", "1D AS weight").distinct()
    index = index_features(
        features.withColumn("feature", explode(trigrams("name"))), ["squad"]
    )
    similar_pairs = cosine_pairs(index, index, ["squad"], MIN_SIMILARITY)
    edges = similar_pairs.filter(
        levenshtein("name", "other_name", MAX_EDIT_DISTANCE) > 0
    )
    edges = edges.selectExpr("squad", "name AS node", "other_name AS other")
    components = connected_components(edges, ["squad"])
    clustered = mentions.join(
        components.withColumnRenamed("node", "plain"), _SQUAD_MEMBER_KEYS, "left"
    )
    clustered = clustered.withColumn("person", coalesce("component", "plain"))
    canonical_spellings = (
        clustered.groupBy("squad", "person", "spelling")
        .agg(F.sum("mentions").alias("uses"))
        .groupBy("squad", "person")
        .agg(expr("min_by(spelling, struct(-uses, spelling)) AS player"))
    )
    matched_by = expr("IF(spelling = player, 'exact', 'spelling')")
    return clustered.join(canonical_spellings, ["squad", "person"]).withColumn(
        "matched_by", matched_by
    )
