"""Convert bookmaker odds to probabilities.

A *quote* is one priced outcome. Decimal odds of ``d`` imply a probability of ``1 / d``. A *book*
is the set of quotes above 1 from one bookmaker for one market of one stored event. Their implied
probabilities sum to the book's *overround*, whose excess over 1 is the margin, or *vig*.

Except for the join of normalized tables, all transformations are row-local and need no shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fairline.functions.power import power_exponent

SILVER_ODDS_COLUMNS = (
    "snapshot_ts",
    "sport_key",
    "home_team",
    "away_team",
    "bookmaker",
    "market_type",
    "outcome_name",
    "decimal_odds",
    "implied_probability",
)

EVENT_COLUMN_RENAMES = {
    "sport_key_requested": "sport_key",
    "sport_title": "competition",
}


def explode_markets(events: DataFrame) -> DataFrame:
    """Explode events to one row per event, bookmaker and market, leaving ``outcomes`` nested."""
    return (
        events.withColumnsRenamed(EVENT_COLUMN_RENAMES)
        .selectExpr("* EXCEPT (bookmakers)", "explode(bookmakers) AS offer")
        .selectExpr(
            "* EXCEPT (offer)",
            "offer.key AS bookmaker",
            "offer.last_update",
            "explode(offer.markets) AS market",
        )
        .selectExpr("* EXCEPT (market)", "market.key AS market_type", "market.outcomes")
    )


def explode_outcomes(markets: DataFrame) -> DataFrame:
    """Explode markets to one row per outcome."""
    return markets.selectExpr(
        "* EXCEPT (outcomes)", "explode(outcomes) AS outcome"
    ).selectExpr(
        "* EXCEPT (outcome)",
        "outcome.name AS outcome_name",
        "outcome.price AS decimal_odds",
    )


def flatten_odds(events: DataFrame) -> DataFrame:
    """Flatten events to one row per quote, valid or not. Null or empty arrays produce no rows."""
    return explode_outcomes(explode_markets(events))


def flatten_odds_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join event, bookmaker, market and outcome tables, in that order, into one row per quote.

    The joins run top-down, so the outcomes table, by far the largest, is shuffled only once.
    Row IDs are unique, and adaptive query execution (AQE) handles skew from very large parents.
    """
    events, bookmakers, markets, outcomes = tables.values()
    levels = [
        (bookmakers, "bookmaker_key AS bookmaker", "last_update"),
        (markets, "market_key AS market_type"),
        (outcomes, "outcome_name", "price AS decimal_odds"),
    ]
    joined_df = events.withColumnsRenamed(EVENT_COLUMN_RENAMES)
    for table, *fields in levels:
        child_df = table.selectExpr("row_id", "parent_id", *fields)
        parent_df = joined_df.withColumnRenamed("row_id", "parent_id")
        joined_df = parent_df.join(child_df, "parent_id").drop("parent_id")
    return joined_df.drop("row_id")


def filter_valid_odds(quotes: DataFrame) -> DataFrame:
    """Keep quotes with decimal odds above 1, which pay back more than the stake."""
    return quotes.filter("decimal_odds > 1")


def with_implied_probability(quotes: DataFrame) -> DataFrame:
    """Add ``implied_probability``, which is null for odds of 0."""
    return quotes.selectExpr("*", "try_divide(1, decimal_odds) AS implied_probability")


def silver_odds(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Build the silver odds model: one row per valid quote, with its implied probability.

    ``carry`` lists additional bronze columns to pass through.
    """
    return _to_silver(flatten_odds(events), carry)


def silver_odds_from_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build the silver odds model from bronze odds stored as four normalized tables."""
    return _to_silver(flatten_odds_tables(tables))


def _to_silver(quotes: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    return with_implied_probability(filter_valid_odds(quotes)).select(
        *SILVER_ODDS_COLUMNS, *carry
    )


def market_overrounds(events: DataFrame) -> DataFrame:
    """Return one row per market with its count of valid ``quotes`` and its ``overround``."""
    return _with_book_totals(explode_markets(events))


def _with_book_totals(markets: DataFrame) -> DataFrame:
    return markets.selectExpr(
        "*",
        "aggregate(outcomes.price, 0, (n, price) -> IF(price > 1, n + 1, n)) AS quotes",
        "aggregate(outcomes.price, 0D, (sum, price) -> IF(price > 1, sum + 1 / price, sum))"
        " AS overround",
    )


def explode_fair_quotes(markets: DataFrame) -> DataFrame:
    """Explode markets to valid quotes and add ``fair_probability``, normalized by the overround."""
    quotes = with_implied_probability(
        filter_valid_odds(explode_outcomes(_with_book_totals(markets)))
    )
    return quotes.selectExpr("*", "implied_probability / overround AS fair_probability")


def remove_vig(events: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Return one row per valid quote with ``fair_probability`` scaled to sum to 1 per book."""
    return explode_fair_quotes(explode_markets(events)).selectExpr(
        "event_id",
        "snapshot_ts",
        "sport_key",
        "competition",
        "bookmaker",
        "market_type",
        "outcome_name",
        "implied_probability",
        "overround",
        "fair_probability",
        *carry,
    )


def remove_vig_power(events: DataFrame) -> DataFrame:
    """Remove the margin by raising a book's probabilities to the power that makes them sum to 1.

    Compared with proportional scaling, this removes more from long shots, where bookmakers
    concentrate their margin. Books with fewer than two valid quotes have no such ``exponent``
    and are dropped.
    """
    exponent = power_exponent("outcomes.price")
    markets = (
        market_overrounds(events).filter("quotes >= 2").withColumn("exponent", exponent)
    )
    return with_implied_probability(
        filter_valid_odds(explode_outcomes(markets))
    ).selectExpr(
        "event_id",
        "snapshot_ts",
        "bookmaker",
        "market_type",
        "outcome_name",
        "implied_probability",
        "exponent",
        "pow(implied_probability, exponent) AS fair_probability",
    )
