"""Test each named query against its reference SQL, on both sample and empty tables."""

import pyarrow.parquet as pq
import pytest

from fairline.plans import ingestion, layers, serving
from fairline.plans.catalog import has_sql, get_queries, load_sql
from fairline.sources.schemas import SCHEMAS
from tests.builders import make_arrow_table
from tests.comparing import assert_rows_equal, assert_tables_equal, run_sql

NAMED_QUERIES = get_queries()


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        pq.write_table(make_arrow_table(name, []), data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_extract_row_counts(row_counts_df, data_dir: str) -> None:
    counts = dict(row_counts_df.collect())
    assert len(counts) == 10
    assert counts == {
        name: run_sql(data_dir, load_sql(name)).num_rows for name in counts
    }


@pytest.mark.parametrize("name", [name for name in NAMED_QUERIES if has_sql(name)])
def test_query_matches_reference_sql(spark, small_tables, medium_tables, name):
    for data_dir in (small_tables, medium_tables):
        if (expected := run_sql(data_dir, load_sql(name))).num_rows:
            assert_tables_equal(NAMED_QUERIES[name](spark, data_dir), expected)
            return
    pytest.fail(
        "no sample has rows for this query, so a comparison would prove nothing"
    )


@pytest.mark.parametrize("name", list(NAMED_QUERIES))
def test_query_handles_empty_tables(spark, empty_tables, name):
    result = NAMED_QUERIES[name](spark, empty_tables)
    if has_sql(name):
        assert_tables_equal(result, run_sql(empty_tables, load_sql(name)))
    elif name == "dashboard_extract":
        assert_extract_row_counts(result, empty_tables)
    elif name == "dashboard_last_good":
        expected_panels = [
            ("headline_kpis", None),
            ("feed_health", 0.0),
            ("feed_health", 0.0),
        ]
        assert_rows_equal(result.select("panel", "value"), expected_panels)
    else:
        assert result.count() == 0


def test_refresh_builds_mart_from_loadable_responses(spark, medium_tables, tmp_path):
    query_by_table = {
        "bookmaker_odds": "loaded_odds",
        "prediction_markets": "market_ingest",
    }
    for table, query_name in query_by_table.items():
        pq.write_table(
            run_sql(medium_tables, load_sql(query_name)), tmp_path / f"{table}.parquet"
        )
    expected = run_sql(str(tmp_path), load_sql("divergence_mart"))
    assert expected.num_rows > 0
    assert_tables_equal(layers.market_refresh(spark, medium_tables), expected)


def test_extract_row_counts_match_dashboard_queries(spark, small_tables):
    assert_extract_row_counts(
        serving.dashboard_extract(spark, small_tables), small_tables
    )


def test_normalized_levels_have_unique_ids_and_preserve_all_quotes(spark, small_tables):
    normalized_df = ingestion.nested_normalize(spark, small_tables)
    assert (
        normalized_df.select("row_id").dropna().distinct().count()
        == normalized_df.count()
    )
    quotes = run_sql(small_tables, load_sql("quotes"))
    assert_rows_equal(
        normalized_df.filter("level = 'outcome'").select(
            "event_id", "snapshot_ts", "label", "price"
        ),
        quotes.select(["event_id", "snapshot_ts", "outcome_name", "decimal_odds"]),
    )
