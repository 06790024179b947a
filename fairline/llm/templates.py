"""Template-based boilerplate line removal, using only DataFrame operations.

Lines are grouped with a fixed-depth parse tree, as in the Drain log parser (He et al., 2017): first
by token count, then by leading tokens. Tokens containing a digit are masked as variables up front.
Within a leaf, a *field* is a (position, token) pair, and its support is the number of lines that
contain it. A line's template keeps its highest-support fields and replaces the rest with wildcards.
Unlike Drain's online clustering, the result does not depend on line order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    element_at,
    lit,
    nvl2,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    when,
    xxhash64,
    zip_with,
)

from fairline.llm.frames import (
    join_document_results,
    document_key,
    finish_pass,
    bind_once,
)
from fairline.operators.skew import skew_join

WILDCARD = "<*>"
MIN_TEXTS = 10
LEADING_TOKENS = 2
SIMILARITY_THRESHOLD = 0.6

_TOKEN_WITH_DIGIT = r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+"
_IRREGULAR_SPACE = r"\s{2,}+|[^\S ]"
_ONLY_WILDCARDS = rf"\A(?:\Q{WILDCARD}\E ?)*+\z"


def find_recurring_lines(
    docs: DataFrame,
    min_texts: int = MIN_TEXTS,
    leading_tokens: int = LEADING_TOKENS,
    min_similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return ``document``, zero-based ``number`` and ``template`` for each recurring line.

    A line recurs if its template appears in at least ``min_texts`` distinct texts. Duplicate texts
    count once: they are left to document deduplication, which keeps one copy. A template retains
    the first ``leading_tokens`` tokens and at least a ``min_similarity`` fraction of all tokens.
    """
    if min_texts < 2 or leading_tokens < 1 or not 0 < min_similarity <= 1:
        raise ValueError(
            "need two texts, a leading token, and a similarity above 0 and at most 1"
        )
    lines = _parse_lines(docs, leading_tokens)
    occurrences = finish_pass(lines.drop("tokens"))

    # Only leaves with enough lines can contain a recurring template, so explode only those.
    frequent_leaves = (
        occurrences.groupBy("leaf").count().filter(col("count") >= min_texts)
    )
    candidates = skew_join(lines, finish_pass(frequent_leaves.select("leaf")), "leaf")
    candidates = finish_pass(candidates.groupBy("leaf", "line", "tokens").count())
    templates = finish_pass(_extract_templates(candidates, min_texts, min_similarity))

    templates = templates.filter(~col("template").rlike(_ONLY_WILDCARDS))
    templates = templates.withColumn("template_key", xxhash64("template"))
    template_texts = (
        skew_join(occurrences, templates, "line")
        .select("template_key", "text_key")
        .distinct()
    )
    recurring = (
        template_texts.groupBy("template_key").count().filter(col("count") >= min_texts)
    )
    boilerplate = skew_join(templates, recurring.drop("count"), "template_key")
    return skew_join(occurrences, boilerplate, "line").select(
        "document", "number", "template"
    )


def drop_recurring_lines(
    docs: DataFrame,
    min_texts: int = MIN_TEXTS,
    leading_tokens: int = LEADING_TOKENS,
    min_similarity: float = SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Remove recurring lines from ``text`` and add their line numbers as ``dropped_lines``.

    See ``find_recurring_lines``. Lines are split on line feeds and tokens on ASCII whitespace.
    Blank lines and lines whose template is all wildcards are kept. Every row is returned: null
    text stays null, text with no recurring lines is unchanged, and text with only recurring lines
    becomes empty. There is no limit on text length. Duplicate rows lose the same lines, and empty
    input gives empty output.
    """
    line_numbers = sort_array(collect_set("number")).alias("numbers")
    matches = (
        find_recurring_lines(docs, min_texts, leading_tokens, min_similarity)
        .groupBy("document")
        .agg(line_numbers)
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            kept_indices = array_except(
                sequence(lit(0), size(lines) - 1), result["numbers"]
            )
            return array_join(transform(kept_indices, lambda i: lines[i]), "\n")

        return {
            "text": nvl2(
                result, bind_once(split("text", "\n"), join_remaining_lines), "text"
            ),
            "dropped_lines": coalesce(result["numbers"], array().cast("array<int>")),
        }

    return join_document_results(docs, finish_pass(matches), build_output_columns)


def _parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Explode documents into lines of space-joined ``tokens`` with leaf, line and text hashes."""
    keys = document_key().alias("document"), xxhash64("text").alias("text_key")
    texts = docs.select(*keys, "text")
    normalized = transform(split("text", "\n"), _mask_tokens)
    lines = texts.select(
        "document", "text_key", posexplode(normalized).alias("number", "tokens")
    )
    without_spaces = replace("tokens", lit(" "))
    token_count = octet_length("tokens") - octet_length(without_spaces) + 1
    leaf_key = xxhash64(token_count, substring_index("tokens", " ", leading_tokens))
    return lines.filter("tokens != ''").withColumns(
        {"leaf": leaf_key, "line": xxhash64("tokens")}
    )


def _mask_tokens(line: Column) -> Column:
    normalized = trim(regexp_replace(line, _IRREGULAR_SPACE, " "))
    masked = regexp_replace(normalized, _TOKEN_WITH_DIGIT, WILDCARD)
    return when(line.rlike("[0-9]"), masked).otherwise(normalized)


def _extract_templates(
    lines: DataFrame, min_support: int, min_similarity: float
) -> DataFrame:
    """Build a ``template`` for each distinct ``line`` with enough fields at ``min_support``."""
    tokens = split("tokens", " ")
    fields = lines.select(
        "leaf", "line", "count", posexplode(tokens).alias("position", "token")
    )
    field_key = xxhash64("leaf", "position", "token").alias("field")
    fields = fields.select(field_key, "line", "position", "count")
    support = fields.groupBy("field").agg(F.sum("count").alias("support"))
    frequent_fields = skew_join(
        fields, support.filter(col("support") >= min_support), "field"
    )
    ranked_fields = sort_array(collect_list(struct("support", "position")), asc=False)
    lines_with_fields = lines.join(
        frequent_fields.groupBy("line").agg(ranked_fields.alias("fields")), "line"
    )

    def build_template(threshold: Column) -> Column:
        constant_positions = F.filter(
            "fields", lambda field: field["support"] >= threshold
        )["position"]
        variable_positions = array_except(
            sequence(lit(0), size(tokens) - 1), constant_positions
        )
        # Encode as 2 * position, plus 1 for variables, so the sorted values align with the tokens.
        encoded = concat(
            transform(constant_positions, lambda pos: 2 * pos),
            transform(variable_positions, lambda pos: 2 * pos + 1),
        )
        is_constant = transform(sort_array(encoded), lambda code: code % 2 == 0)
        masked_tokens = zip_with(
            tokens,
            is_constant,
            lambda token, keep: when(keep, token).otherwise(WILDCARD),
        )
        return array_join(masked_tokens, " ")

    min_fields = ceil(size(tokens) * lit(min_similarity).cast("decimal(7, 6)")).cast(
        "int"
    )
    template = bind_once(element_at("fields", min_fields)["support"], build_template)
    return lines_with_fields.filter(size("fields") >= min_fields).select(
        "line", template.alias("template")
    )
