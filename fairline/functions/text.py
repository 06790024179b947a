"""Tokenization, sentence splitting and proper name extraction for news text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    split,
    upper,
)

from fairline.functions.columns import ColumnOrName

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+|\R"

# Matches a capitalised word. All-caps words are excluded, as their case does not indicate a name.
_NAME_WORD_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}[\p{L}\p{M}-]*+"
PROPER_NAME_PATTERN = (
    rf"(?<!\p{{L}})(?!The ){_NAME_WORD_PATTERN}(?: {_NAME_WORD_PATTERN})*+"
)
NAME_WITH_INITIAL_PATTERN = rf"(?:(?<![\p{{L}}.])\p{{Lu}}\. )?{PROPER_NAME_PATTERN}"


def tokenize_words(text: ColumnOrName) -> Column:
    """Tokenize text into an ordered array of case-folded words. Null is treated as empty."""
    case_folded = lower(upper(coalesce(text, lit(""))))
    return regexp_extract_all(case_folded, lit(WORD_PATTERN), 0)


def split_sentences(text: ColumnOrName) -> Column:
    """Split text on sentence boundaries and line breaks, preserving order."""
    return split(text, SENTENCE_BREAK_PATTERN)


def proper_names(text: ColumnOrName) -> Column:
    """Extract sequences of capitalised words in order, including sentence-initial words."""
    return regexp_extract_all(text, lit(PROPER_NAME_PATTERN), 0)


def article_text() -> Column:
    """Concatenate an article's ``headline`` and ``body``, separated by a newline."""
    return concat_ws("\n", "headline", "body")
