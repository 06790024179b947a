"""Extraction of structured events (team, person, event type and duration) from news text.

Articles mention several things in passing, so the language model classifies each one twice: as a
whole, to determine the event type, and per sentence, to locate the supporting evidence. The person
and the absence duration are extracted from those sentences.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    expr,
    levenshtein,
    lit,
    lower,
    min_by,
    negate,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    when,
)

from fairline.functions.names import team_key
from fairline.functions.text import article_text, proper_names, split_sentences
from fairline.learning.articles import EventModel
from fairline.session import materialize

# The labels that describe a change in a team.
EVENT_KINDS = ("injury", "suspension", "recovery", "coach_change")

# The event types that cause an absence, mapped to a regex of the verbs that report it.
ABSENCE_VERBS = {
    "injury": "miss|misses|out|sidelined",
    "suspension": "miss|misses|out|banned|suspended",
}

NUMBER_WORDS = (
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
    "ten",
)

# The duration after an absence verb, as in "miss the next three games". Captures length and unit.
ABSENCE_DURATION_PATTERN = (
    r"(?:for )?(?:the next |up to |at least )?"
    rf"(\d{{1,3}}|{'|'.join(NUMBER_WORDS)}) (day|week|month|game|match)"
)

# A name within this edit distance of an article's team tag is treated as that team.
MAX_TAG_EDIT_DISTANCE = 3


def extract_events(articles: DataFrame, model: EventModel) -> DataFrame:
    """Return one row per article that reports an injury, suspension, recovery or coach change.

    ``team_key`` is the team named in the text, falling back to the feed's tag. ``evidence`` is the
    sentence that best supports the event. Fields that the text does not state are null.
    """
    sentences = (
        model.transform(articles.dropDuplicates(["article_id"]))
        .filter(col("predicted_label").isin(*EVENT_KINDS))
        .select(
            "article_id",
            "published_at",
            "team",
            col("predicted_label").alias("kind"),
            posexplode(split_sentences(article_text())).alias("place", "body"),
        )
    )
    scored_sentences = model.transform(
        sentences.withColumn("headline", lit(""))
    ).selectExpr(
        "* EXCEPT (headline, body, predicted_label, confidence)",
        "body AS sentence",
        "IF(predicted_label = kind, confidence, 0) AS support",
    )
    names = posexplode_outer(proper_names("sentence")).alias("name_place", "name")
    mentions = flag_team_names(
        materialize(scored_sentences).select("*", names), articles
    )

    def pick_best_supported(value: Column) -> Column:
        rank = struct(negate("support"), "place", "name_place")
        return min_by(value, when(value.isNotNull(), rank))

    person = expr("IF(NOT is_team AND contains(name, ' '), name, NULL)")
    named_team = expr("IF(is_team AND (tag IS NULL OR is_tagged), name_key, NULL)")
    events = mentions.groupBy("article_id", "published_at", "tag", "kind").agg(
        pick_best_supported(named_team).alias("named_team"),
        pick_best_supported(person).alias("person"),
        pick_best_supported(
            when(col("support") > 0, _extract_absence_duration("sentence", "kind"))
        ).alias("absence"),
        pick_best_supported(expr("IF(support > 0, sentence, NULL)")).alias("evidence"),
    )
    return events.selectExpr(
        "article_id",
        "published_at",
        "coalesce(named_team, tag) AS team_key",
        "person",
        "kind",
        "absence.length AS absence_length",
        "absence.unit AS absence_unit",
        "evidence",
    )


def _extract_absence_duration(sentence_col: str, kind_col: str) -> Column:
    """Parse the absence ``length`` and ``unit`` for the event type from a sentence, or null."""

    def extract_group(group: int) -> Column:
        text = lower(sentence_col)
        event_kind = col(kind_col)
        matches = (
            when(
                event_kind == kind,
                regexp_extract(
                    text, rf"\b(?:{verbs}) {ABSENCE_DURATION_PATTERN}", group
                ),
            )
            for kind, verbs in ABSENCE_VERBS.items()
        )
        return coalesce(*matches)

    amount, unit = extract_group(1), extract_group(2)
    number_word_value = array_position(lit(list(NUMBER_WORDS)), amount).cast("int")
    return when(
        unit != "",
        struct(
            coalesce(amount.try_cast("int"), number_word_value).alias("length"),
            concat(regexp_replace(unit, "match", "game"), lit("s")).alias("unit"),
        ),
    )


def flag_team_names(names: DataFrame, articles: DataFrame) -> DataFrame:
    """Flag whether each ``name`` is a team, and whether it is the article's tagged ``team``.

    Team names are inferred from the feed's tags. A name is a team if it equals any tag, fuzzily
    matches this article's tag, or ends in a word that several tags end in, such as United.
    """
    tags = articles.select(
        team_key("team").alias("name_key"), lit(True).alias("is_tag")
    )
    tags = tags.distinct()
    last_word = substring_index("name_key", " ", -1)
    suffixes = tags.groupBy(last_word.alias("last_word")).agg(
        expr("count(*) > 1 AS is_club")
    )
    same_first_word = substring_index("name_key", " ", 1) == substring_index(
        "tag", " ", 1
    )
    return (
        names.withColumns({"tag": team_key("team"), "name_key": team_key("name")})
        .withColumn("last_word", last_word)
        .join(tags, "name_key", "left")
        .join(suffixes, "last_word", "left")
        .withColumn(
            "is_tagged",
            same_first_word
            | (levenshtein("name_key", "tag", MAX_TAG_EDIT_DISTANCE) >= 0),
        )
        .withColumn("is_team", expr("(is_tag OR is_club OR is_tagged) IS TRUE"))
    )
