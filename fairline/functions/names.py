"""Extraction of team names from market questions, and normalization for matching."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    concat,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sequence,
    substring,
    transform,
    translate,
    trim,
)

from fairline.functions.columns import ColumnOrName

# Matches the question of a World Cup title market; group 1 captures the team.
WORLD_CUP_PATTERN = "Will (.+) win the 2026 FIFA World Cup"

# The space and the no-break space.
TRIM_CHARS = " \u00a0"

# Maps each lowercase accented Latin letter to the base letter of its NFD decomposition.
ACCENT_FOLDING_MAP = {
    letter: unicodedata.normalize("NFD", letter)[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and not unicodedata.is_normalized("NFD", letter)
}


def team_key(name: ColumnOrName) -> Column:
    """Normalize a team name into a join key: trimmed and lowercased, with accents preserved."""
    return lower(btrim(name, lit(TRIM_CHARS)))


def plain_spelling(key: ColumnOrName) -> Column:
    """Strip accents and punctuation from a team key for fuzzy matching."""
    unaccented = translate(
        key, "".join(ACCENT_FOLDING_MAP), "".join(ACCENT_FOLDING_MAP.values())
    )
    return trim(regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def extract_team(question: ColumnOrName, pattern: str = WORLD_CUP_PATTERN) -> Column:
    """Extract group 1 of the first match of ``pattern``, untrimmed; null if there is no match."""
    # With (?d), a dot matches everything but a line feed.
    return nullif(regexp_extract(question, f"(?d){pattern}", 1), lit(""))


def trigrams(key: ColumnOrName) -> Column:
    """Return the distinct code point trigrams of a non-empty key, space-padded at each end."""
    padded = concat(lit(" "), key, lit(" "))
    start_positions = sequence(lit(1), length(key))
    return array_distinct(
        transform(start_positions, lambda pos: substring(padded, pos, 3))
    )
