"""Strict parsing of JSON stored in string columns."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    md5,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)

from fairline.functions.columns import ColumnOrName, as_column
from fairline.functions.numbers import safe_double

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches the format of nearly every incoming price pair, e.g. ["0.41", "0.59"].
PRICE_PAIR_PATTERN = r'\A\["\d\.\d+", "\d\.\d+"\]\z'


def _wrap_with_checksum(text: ColumnOrName) -> Column:
    """Wrap the text in a JSON array, followed by its MD5 checksum in a ``seal`` field.

    Spark ignores trailing content after the first JSON value. The checksum is the second element
    only if the text is exactly one value. Input cannot spoof it, as it would have to contain its
    own hash.
    """
    return concat(lit("["), text, lit(',[{"seal":"'), md5(text), lit('"}]]'))


def json_element(text: ColumnOrName, index: int) -> Column:
    """Return element ``index`` (0-based) of a JSON array as text; null if missing or malformed."""
    parsed = try_parse_json(_wrap_with_checksum(text))
    checksum_matches = try_variant_get(parsed, "$[1][0].seal", "string") == md5(text)
    return when(checksum_matches, try_variant_get(parsed, f"$[0][{index}]", "string"))


def parse_outcome_price(text: ColumnOrName, index: int) -> Column:
    """Parse the first (0) or second (1) price of a JSON array, quoted or not; null if invalid.

    The common format takes a fast path that splits on quotation marks. Other input falls back to
    the more expensive JSON parser.
    """
    price_text = substring_index(substring_index(text, '"', 2 * index + 2), '"', -1)
    fast_path = when(
        as_column(text).rlike(PRICE_PAIR_PATTERN), price_text.try_cast("double")
    )
    return fast_path.otherwise(safe_double(json_element(text, index)))


def has_outcome_price(text: ColumnOrName, index: int) -> Column:
    """Check whether ``parse_outcome_price`` returns a number; a cheaper filter than parsing it."""
    return (
        as_column(text).rlike(PRICE_PAIR_PATTERN)
        | safe_double(json_element(text, index)).isNotNull()
    )


def is_object_array(text: ColumnOrName) -> Column:
    """Check whether the entire text is a well-formed JSON array of objects. Never returns null."""
    parsed = from_json(
        _wrap_with_checksum(text),
        "array<array<struct<seal: string>>>",
        STRICT_JSON_OPTIONS,
    )

    def is_valid(wrapped: Column) -> Column:
        checksum_matches = get(get(wrapped, 1), 0)["seal"] == md5(text)
        return checksum_matches & forall(
            get(wrapped, 0), lambda element: element.isNotNull()
        )

    return coalesce(forall(array(parsed), is_valid), lit(False))
