"""Test the physical plan properties that the queries rely on to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from fairline.analytics import scoring
from fairline.jobs import ingest
from fairline.operators.days import filter_dates
from fairline.plans.catalog import get_queries
from fairline.sources.feeds import ODDS
from tests.builders import at, make_odds_df, race

NAMED_QUERIES = get_queries()


@pytest.fixture
def plan_of(configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", ["silver_odds", "silver_markets", "remove_vig", "response_triage"]
)
def test_row_wise_models_avoid_shuffles_and_python_udfs(
    spark, small_tables, plan_of, name
):
    assert not re.search(
        "Exchange|Python", plan_of(NAMED_QUERIES[name](spark, small_tables))
    )


def test_mart_pushes_down_filters_and_prunes_columns(spark, small_tables, plan_of):
    plan = plan_of(NAMED_QUERIES["cross_source_join"](spark, small_tables))
    assert "EqualTo(sport_key_requested,soccer_fifa_world_cup_winner)" in plan
    assert "EqualTo(active,true)" in plan
    assert not re.search("description|home_team|lambdafunction", plan)


@pytest.mark.parametrize(
    "name", ["top_markets_by_volume", "market_movers", "relative_divergence"]
)
def test_top_k_applies_partial_limit_before_shuffle(spark, small_tables, plan_of, name):
    assert re.search(
        "WindowGroupLimit .* Partial", plan_of(NAMED_QUERIES[name](spark, small_tables))
    )


def test_date_filter_prunes_bronze_partitions(spark, warehouse, plan_of):
    ingest.append_bronze(warehouse, ODDS, make_odds_df(spark, race(at())))
    filtered_df = filter_dates(
        ingest.bronze(warehouse, ODDS).read(), [at().date(), at(day=9).date()]
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*IN \(2026-07-01,2026-07-09\)", plan_of(filtered_df)
    )


@pytest.mark.parametrize(
    "report", [scoring.market_brier_scores, scoring.calibration_curve]
)
def test_skew_join_splits_hot_market_when_resolutions_are_not_broadcast(
    spark, configure, plan_of, report
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10kb",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10kb",
        }
    )
    markets = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id % 1000, 7) AS market_id",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2026-07-01') AS snapshot_ts",
        """'["Yes", "No"]' AS outcomes""",
        "'[0.5, 0.5]' AS outcome_prices",
        "true AS active",
        "false AS closed",
    )
    resolutions = spark.range(1000).selectExpr(
        "id AS market_id",
        "timestampadd(DAY, id, TIMESTAMP_NTZ '2026-07-02') AS resolved_at",
        "IF(id % 2 = 0, 'Yes', 'No') AS outcome",
    )
    scores = report(scoring.market_forecasts(markets, resolutions))
    scores.collect()
    assert "skew=true" in plan_of(scores)
