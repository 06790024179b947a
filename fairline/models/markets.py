"""Prediction market models, which treat the Yes price as the event's implied probability."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, regexp_extract, when

from fairline.functions.jsontext import has_outcome_price, parse_outcome_price
from fairline.functions.names import WORLD_CUP_PATTERN, extract_team, team_key

# Outcome labels of a Yes/No market, exactly as serialized by the feed.
BINARY_OUTCOMES = '["Yes", "No"]'

# Matches a title market's full question; group 1 is the team and group 2 the competition.
TITLE_QUESTION = r"(?d)\AWill (.+) win the (.+)[?]\z"

SILVER_MARKET_COLUMNS = (
    "snapshot_ts",
    "question",
    "slug",
    "end_date",
    "volume_num",
    "outcome_yes_label",
    "yes_price",
    "no_price",
    "world_cup_team",
)


def _is_open() -> Column:
    return expr("active = true AND closed = false")


def _is_binary() -> Column:
    return col("outcomes") == BINARY_OUTCOMES


def filter_open_markets(markets: DataFrame) -> DataFrame:
    """Keep markets that are active and not closed. Rows with a null flag are dropped."""
    return markets.filter(_is_open())


def filter_binary_markets(markets: DataFrame) -> DataFrame:
    """Keep markets whose outcome labels are Yes and No, in that order."""
    return markets.filter(_is_binary())


def priced_markets(binary_markets: DataFrame) -> DataFrame:
    """Add ``yes_price`` and ``no_price`` to Yes/No markets, dropping rows with no Yes price."""
    return binary_markets.filter(has_outcome_price("outcome_prices", 0)).withColumns(
        {
            "outcome_yes_label": lit("Yes"),
            "yes_price": parse_outcome_price("outcome_prices", 0),
            "no_price": parse_outcome_price("outcome_prices", 1),
        }
    )


def filter_valid_markets(markets: DataFrame) -> DataFrame:
    """Keep the rows that qualify for the silver model, retaining all bronze columns."""
    return priced_markets(filter_binary_markets(filter_open_markets(markets)))


def silver_markets(
    markets: DataFrame,
    pattern: str = WORLD_CUP_PATTERN,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Build the silver market model: open Yes/No markets with prices and the team name, if any.

    ``extra_columns`` lists additional bronze columns to keep.
    """
    with_team = filter_valid_markets(markets).withColumn(
        "world_cup_team", extract_team("question", pattern)
    )
    return with_team.select(*SILVER_MARKET_COLUMNS, *extra_columns)


def rejected_markets(markets: DataFrame) -> DataFrame:
    """Return the rows rejected by the silver model, each with the first ``reason`` that applies."""
    reason = (
        when(~_is_open().eqNullSafe(True), "not_open")
        .when(~_is_binary().eqNullSafe(True), "not_binary")
        .when(parse_outcome_price("outcome_prices", 0).isNull(), "no_yes_price")
    )
    return markets.withColumn("reason", reason).filter("reason IS NOT NULL")


def title_markets(markets: DataFrame) -> DataFrame:
    """Return valid markets on a team winning a title, adding ``competition`` and ``team_key``."""
    question = col("question")
    titles = markets.filter(
        question.contains(" win the ") & question.rlike(TITLE_QUESTION)
    )
    return filter_valid_markets(titles).withColumns(
        {
            "competition": regexp_extract(question, TITLE_QUESTION, 2),
            "team_key": team_key(regexp_extract(question, TITLE_QUESTION, 1)),
        }
    )
