"""Display formatting for report columns. Null inputs produce null outputs."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    create_map,
    date_format,
    format_number,
    format_string,
    isnotnull,
    lit,
    try_element_at,
    when,
)

from fairline.functions.columns import ColumnOrName
from fairline.functions.numbers import round_probability

# Legend label for each probability column in the divergence mart.
SOURCE_LABELS = {
    "draftkings_prob": "DraftKings (vig-normalized)",
    "polymarket_prob": "Polymarket",
}


def source_label(
    source: ColumnOrName, labels: Mapping[str, str] = SOURCE_LABELS
) -> Column:
    """Map a source column name to its legend label, or to null if the name is unknown."""
    label_map = create_map(*(lit(text) for entry in labels.items() for text in entry))
    return try_element_at(label_map, source)


def date_text(day: ColumnOrName) -> Column:
    """Format a date, e.g. ``04 Jul 2026``."""
    return date_format(day, "dd MMM yyyy")


def rows_text(count: ColumnOrName) -> Column:
    """Format a row count, e.g. ``1,234 rows``."""
    return concat(format_number(count, 0), lit(" rows"))


def points_text(share: ColumnOrName) -> Column:
    """Format a probability difference in percentage points, e.g. ``3.5 pts``."""
    return _format_percentage("%.1f pts", share, places=1)


def percent_text(share: ColumnOrName) -> Column:
    """Format a probability as a percentage, e.g. ``45.0%``."""
    return _format_percentage("%.1f%%", share, places=1)


def signed_percent_text(share: ColumnOrName) -> Column:
    """Format a probability difference as a signed percentage, e.g. ``+3.00%``."""
    return _format_percentage("%+.2f%%", share, places=2)


def _format_percentage(template: str, share: ColumnOrName, places: int) -> Column:
    percentage = round_probability(share, places + 2) * 100
    return when(isnotnull(share), format_string(template, percentage))
