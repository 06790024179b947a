"""Entity resolution for team and player names across odds, markets and news.

A competition's *canonical* names are those that most of its bookmakers use. Names are embedded as
sparse vectors in three views, and every other name resolves to the most similar canonical name:

- ``spelling``: its character trigrams, without accents or punctuation;
- ``mentions``: for a news tag, the canonical names that its articles mention;
- ``prices``: its daily log price in the title race, which does not depend on the name used.

The last two find aliases with no spelling overlap, such as nicknames. Many teams trade at similar
prices, so that view is used only for names that spelling leaves unresolved, and only where a
sequence of daily log prices uniquely identifies an unclaimed canonical name. Person names in
article text are resolved against each other by ``fairline.learning.players``.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    avg,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    expr,
    floor,
    lit,
    log,
    sequence,
    size,
    sqrt,
    transform,
    unix_date,
    xxhash64,
)

from fairline.functions.names import plain_spelling, team_key, trigrams
from fairline.functions.text import article_text, proper_names
from fairline.functions.times import snapshot_date
from fairline.learning.players import resolve_players
from fairline.models.markets import title_markets
from fairline.models.odds import market_overrounds, explode_outcomes, filter_valid_odds
from fairline.operators.ranking import greatest_per_key, union_by_name
from fairline.operators.similarity import (
    cosine_pairs,
    cosine_similarities,
    index_features,
)
from fairline.session import materialize, materialize_all, run_concurrently

NAME = ["competition", "name"]

MIN_SIMILARITY = 0.55

_SPELLING_VIEW_FILTER = "view = 'spelling'"

# Bin width for log prices, and the radius in bins of the Gaussian kernel that smooths them.
PRICE_BIN_WIDTH = 0.25
PRICE_KERNEL_RADIUS = 2

# A price signature hashes the log prices in a window of this many days, binned on one of several
# shifted grids.
SIGNATURE_DAYS = (1, 2, 4, 8, 16)
SIGNATURE_BIN_WIDTH = 0.75
NUM_SIGNATURE_GRIDS = 3


def resolve_names(
    events: DataFrame,
    markets: DataFrame,
    articles: DataFrame,
    threshold: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per source, competition and team key, with its ``resolved_name``.

    ``matched_by`` is ``exact``, ``spelling`` or, for an alias, the view in which the names are
    most similar; ``similarity`` is their cosine similarity in that view. All three are null if no
    view reaches ``threshold``. News tags and person names (source ``news_text``) have a null
    competition.
    """
    (teams, canonical), players = run_concurrently(
        articles.sparkSession,
        partial(_resolve_source_names, events, markets, articles, threshold),
        partial(resolve_players, articles),
    )
    return union_by_name([teams, _resolve_person_names(players, canonical)])


def _resolve_source_names(
    events: DataFrame, markets: DataFrame, articles: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the resolved names from odds, markets and news tags, and the canonical names."""
    usage, mentions = materialize_all(
        _aggregate_name_usage(events, markets), _extract_tag_mentions(articles)
    )
    canonical = materialize(_select_canonical_names(usage))
    tag_mentions = mentions.join(
        canonical.withColumnRenamed("name", "mention"), "mention"
    )
    source_names = materialize(
        union_by_name(
            [
                usage,
                tag_mentions.selectExpr(*NAME, "'news' AS source", "'news' AS speaker"),
            ]
        )
        .select("source", "speaker", *NAME)
        .distinct()
    )

    names = source_names.select(NAME).distinct()
    text_vectors = union_by_name(
        [spelling_vectors(names), mention_vectors(tag_mentions, canonical)]
    )
    text_matches = materialize(
        _match_canonical_names(text_vectors, canonical, threshold)
    )
    spelling_matches = union_by_name(
        [
            canonical.withColumn("other_name", col("name")),
            text_matches.filter(_SPELLING_VIEW_FILTER),
        ]
    )
    unresolved, unclaimed = _find_unresolved_names(
        source_names.filter("source != 'news'"), spelling_matches, canonical
    )
    log_prices = materialize(
        daily_log_prices(
            usage.join(union_by_name([unresolved, unclaimed]), NAME, "left_semi")
        )
    )
    similar_pairs = union_by_name(
        [text_matches, match_by_price(log_prices, canonical, threshold)]
    )
    matches = _filter_plausible_candidates(
        materialize(
            source_names.join(_score_candidates(similar_pairs, canonical), NAME)
        )
    )

    # Add an unmatched fallback row for every name; any real match outranks it.
    candidates = union_by_name(
        [matches, source_names, mentions.selectExpr("'news' AS source", "name")]
    )
    candidates = candidates.withColumn(
        "competition", expr("IF(source = 'news', NULL, competition)")
    )
    best_matches = greatest_per_key(candidates, ["source", *NAME], ["spelled", "score"])
    return (
        best_matches.select(
            "source", *NAME, "resolved_name", "matched_by", "similarity"
        ),
        canonical,
    )


def spelling_vectors(names: DataFrame) -> DataFrame:
    """Build a trigram vector for each name, as one row per ``feature`` with its ``weight``."""
    return (
        names.withColumn("plain", plain_spelling("name"))
        .filter("plain != ''")
        .withColumn("feature", explode(trigrams("plain")))
        .selectExpr(*NAME, "'spelling' AS view", "feature", "1D AS weight")
    )


def mention_vectors(tag_mentions: DataFrame, canonical: DataFrame) -> DataFrame:
    """Build a vector of the canonical names that each non-canonical tag's articles mention.

    A canonical name's only feature is the name itself.
    """
    alias_mentions = tag_mentions.join(canonical, NAME, "left_anti")
    self_mentions = canonical.selectExpr(*NAME, "name AS mention", "1D AS weight")
    all_mentions = union_by_name([alias_mentions, self_mentions])
    return all_mentions.selectExpr(
        *NAME, "'mentions' AS view", "mention AS feature", "weight"
    )


def daily_log_prices(usage: DataFrame) -> DataFrame:
    """Compute the mean log price per name and day, as ``level``."""
    by_name_and_day = usage.filter("price > 0").groupBy(*NAME, "snapshot_date")
    return by_name_and_day.agg(avg(log("price")).alias("level"))


def price_candidates(log_prices: DataFrame, canonical: DataFrame) -> DataFrame:
    """Generate candidate pairs by joining on price signatures unique to one canonical name.

    A signature shared by several canonical names is ambiguous and dropped; longer windows
    distinguish those names. Each name therefore joins at most once per signature, regardless of
    the size of its competition.
    """
    grid = explode(sequence(lit(0), lit(NUM_SIGNATURE_GRIDS - 1)))
    price_bin = floor(
        col("level") / SIGNATURE_BIN_WIDTH + col("grid") / NUM_SIGNATURE_GRIDS
    )
    date_window = Window.partitionBy(*NAME, "grid").orderBy(unix_date("snapshot_date"))
    rolling_hashes = (
        bit_xor(xxhash64(lit(days), "grid", "snapshot_date", price_bin)).over(
            date_window.rangeBetween(1 - days, 0)
        )
        for days in SIGNATURE_DAYS
    )
    hashed = log_prices.withColumn("grid", grid).select(
        *NAME, array(*rolling_hashes).alias("runs")
    )
    signatures = hashed.select(*NAME, explode("runs").alias("signature"))
    unique_signatures = (
        signatures.join(canonical, NAME, "left_semi")
        .groupBy("competition", "signature")
        .agg(
            F.min("name").alias("other_name"),
            expr("min(name) = max(name) AS is_telling"),
        )
        .filter("is_telling")
    )
    non_canonical = signatures.join(canonical, NAME, "left_anti")
    return non_canonical.join(unique_signatures, ["competition", "signature"]).select(
        *NAME, "other_name"
    )


def match_by_price(
    log_prices: DataFrame, canonical: DataFrame, threshold: float
) -> DataFrame:
    """Return the ``price_candidates`` whose price vector similarity reaches ``threshold``."""
    blocking_keys = ["competition", "view"]
    index = index_features(price_vectors(log_prices), blocking_keys)
    pairs = price_candidates(log_prices, canonical).withColumn("view", lit("prices"))
    return cosine_similarities(pairs, index, index, blocking_keys).filter(
        col("similarity") >= threshold
    )


def price_vectors(log_prices: DataFrame) -> DataFrame:
    """Encode each name's daily log price as Gaussian kernel weights over the surrounding bins."""
    nearest_bin = F.round("level").cast("int")
    return (
        log_prices.withColumn("level", col("level") / PRICE_BIN_WIDTH)
        .withColumn(
            "bin",
            explode(
                sequence(
                    nearest_bin - PRICE_KERNEL_RADIUS, nearest_bin + PRICE_KERNEL_RADIUS
                )
            ),
        )
        .selectExpr(
            *NAME,
            "'prices' AS view",
            "concat_ws(' ', snapshot_date, bin) AS feature",
            "exp(-pow(bin - level, 2) / 2) AS weight",
        )
    )


def _match_canonical_names(
    vectors: DataFrame, canonical: DataFrame, threshold: float
) -> DataFrame:
    """Pair non-canonical names with the canonical names that reach ``threshold`` in any view."""
    blocking_keys = ["competition", "view"]
    index = index_features(vectors, blocking_keys)
    queries, targets = (
        index.join(canonical, NAME, how) for how in ("left_anti", "left_semi")
    )
    return cosine_pairs(queries, targets, blocking_keys, threshold)


def _find_unresolved_names(
    source_names: DataFrame, spelling_matches: DataFrame, canonical: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the names with no spelling match, and the unclaimed canonical names.

    A canonical name is unclaimed if some provider (``speaker``) with an unresolved name in that
    competition has no exact or spelling match for it.
    """
    provider_keys = ["competition", "source", "speaker"]
    unresolved = materialize(source_names.join(spelling_matches, NAME, "left_anti"))
    num_providers = count_distinct("source", "speaker")
    provider_counts = unresolved.groupBy("competition").agg(
        num_providers.alias("seekers")
    )
    claim_counts = (
        source_names.join(unresolved, provider_keys, "left_semi")
        .join(spelling_matches, NAME)
        .groupBy("competition", col("other_name").alias("name"))
        .agg(num_providers.alias("claims"))
    )
    with_counts = canonical.join(provider_counts, "competition").join(
        claim_counts, NAME, "left"
    )
    return unresolved.select(NAME), with_counts.filter(
        "coalesce(claims, 0) < seekers"
    ).select(NAME)


def _resolve_person_names(players: DataFrame, canonical: DataFrame) -> DataFrame:
    """Resolve full names in news text, preferring the bookmakers' spelling where there is one."""
    mention_counts = (
        players.filter("matched_by != 'surname'")
        .groupBy(team_key("spelling").alias("name"), team_key("player").alias("player"))
        .agg(F.sum("mentions").alias("uses"))
    )
    bookmaker_names = canonical.groupBy(plain_spelling("name").alias("plain")).agg(
        F.min("name").alias("as")
    )
    name_trigrams, resolved_trigrams = (
        trigrams(plain_spelling(col_name)) for col_name in ("name", "resolved_name")
    )
    return (
        greatest_per_key(mention_counts, ["name"], ["uses"])
        .join(bookmaker_names, plain_spelling("player") == col("plain"), "left")
        .withColumn("resolved_name", coalesce("as", "player"))
        .select(
            lit("news_text").alias("source"),
            "name",
            "resolved_name",
            expr("IF(name = resolved_name, 'exact', 'spelling') AS matched_by"),
            (
                size(array_intersect(name_trigrams, resolved_trigrams))
                / sqrt(size(name_trigrams) * size(resolved_trigrams))
            ).alias("similarity"),
        )
    )


def _aggregate_name_usage(events: DataFrame, markets: DataFrame) -> DataFrame:
    """Aggregate usage counts and mean title-race ``price`` by provider, name, event and day."""
    quotes = (
        filter_valid_odds(explode_outcomes(market_overrounds(events)))
        .filter("market_type IN ('h2h', 'outrights') AND bookmaker IS NOT NULL")
        .withColumn("name", team_key("outcome_name"))
        .selectExpr(
            "'odds' AS source",
            "bookmaker AS speaker",
            *NAME,
            "event_id",
            "snapshot_ts",
            "IF(market_type = 'outrights', 1 / decimal_odds / overround, NULL) AS price",
        )
    )
    title_prices = title_markets(markets).selectExpr(
        "'markets' AS source",
        "'markets' AS speaker",
        "competition",
        "team_key AS name",
        "snapshot_ts",
        "yes_price AS price",
    )
    return (
        union_by_name([quotes, title_prices])
        .filter("competition IS NOT NULL AND name NOT IN ('', 'draw')")
        .groupBy("source", "speaker", *NAME, "event_id", snapshot_date())
        .agg(count("*").alias("uses"), avg("price").alias("price"))
    )


def _select_canonical_names(usage: DataFrame) -> DataFrame:
    """Select names quoted over half as often as the top name on the event days they appear in."""
    event_day_keys = ["event_id", "snapshot_date"]
    quote_counts = (
        usage.filter("source = 'odds'")
        .groupBy(*event_day_keys, *NAME)
        .agg(F.sum("uses").alias("n"))
    )
    max_counts = quote_counts.groupBy(event_day_keys).agg(F.max("n").alias("most"))
    return (
        quote_counts.join(max_counts, event_day_keys)
        .groupBy(NAME)
        .agg(expr("sum(n) / sum(most) AS share"))
        .filter("share > 0.5")
        .select(NAME)
    )


def _extract_tag_mentions(articles: DataFrame) -> DataFrame:
    """Pair each news tag (``name``) with itself and any ``mention`` most articles use instead.

    An article whose text contains its own tag gives no evidence of an alias, so its other mentions
    are ignored.
    """
    tag = team_key("team")
    mentioned_names = transform(proper_names(article_text()), team_key)
    counts = (
        articles.filter(tag != "")
        .select("article_id", tag.alias("name"), mentioned_names.alias("named"))
        .selectExpr(
            "article_id",
            "name",
            "explode(IF(array_contains(named, name), array(name), named || array(name))) mention",
        )
        .groupBy("name", "mention")
        .agg(count_distinct("article_id").cast("double").alias("weight"))
    )
    totals = counts.groupBy("name").agg(F.max("weight").alias("articles"))
    return counts.join(totals, "name").filter("weight > articles / 2").drop("articles")


def _score_candidates(similar_pairs: DataFrame, canonical: DataFrame) -> DataFrame:
    """Score each pair of a name and a candidate canonical name by summing similarity over views."""
    exact_matches = canonical.selectExpr(
        *NAME, "name AS other_name", "'exact' AS view", "1D AS similarity"
    )
    rank_sql = "struct(view IN ('exact', 'spelling') AS spelled, similarity, view AS matched_by)"
    return (
        union_by_name([similar_pairs, exact_matches])
        .groupBy(*NAME, col("other_name").alias("resolved_name"))
        .agg(F.sum("similarity").alias("score"), expr(f"max({rank_sql}) AS best"))
        .select(*NAME, "resolved_name", "score", "best.*")
    )


def _filter_plausible_candidates(candidates: DataFrame) -> DataFrame:
    """Drop price-only matches to a name that the same provider already matches by spelling.

    Many long shots trade at similar prices, but a provider lists each team only once.
    """
    listing_keys = ["source", "speaker", "competition", "resolved_name"]
    is_trusted = expr("spelled OR source = 'news'")
    unclaimed = candidates.filter(~is_trusted).join(
        candidates.filter(is_trusted), listing_keys, "left_anti"
    )
    return union_by_name([candidates.filter(is_trusted), unclaimed])
