"""Test the built-in queries against their reference SQL."""

import pytest
from pyspark.sql import DataFrameWriter

from crowdgauge.queries import available_queries
from crowdgauge.queries.plain_sql import has_plain_sql
from tests.support import (
    LARGE_SCALE_CONF,
    assert_matches_sql,
    get_physical_plan,
    spark_settings,
)

QUERIES = available_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if has_plain_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_sql_on_sample_data(spark, small_dir, name, monkeypatch):
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    result_df = QUERIES[name](spark, small_dir)
    plan = "".join([*plans, get_physical_plan(result_df)])
    assert not any(
        node in plan for node in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
    )
    assert_matches_sql(result_df, name, small_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_sql_on_edge_cases_without_broadcasts_in_non_utc_session(
    spark, awkward_dir, name
):
    with spark_settings(
        spark, {**LARGE_SCALE_CONF, "spark.sql.session.timeZone": "Pacific/Auckland"}
    ):
        assert_matches_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)
