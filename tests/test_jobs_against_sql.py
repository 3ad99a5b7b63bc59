"""Check that every job with a reference SQL query returns the same rows as that query."""

import importlib
import importlib.util
import re

import pytest

from ledgersift.cli import discover_jobs
from tests.support import assert_same_rows, get_physical_plan, query


def iter_jobs_with_sql():
    for name, job in discover_jobs().items():
        module = f"{job.__module__}_sql"
        sql = importlib.util.find_spec(module) and getattr(
            importlib.import_module(module), name.upper(), None
        )
        if sql:
            yield pytest.param(job, sql, id=name)


parametrize_jobs = pytest.mark.parametrize(("job", "sql"), list(iter_jobs_with_sql()))


@parametrize_jobs
def test_matches_sql_on_sample_tables_with_scalable_plans(
    spark, small_dir, stored_plans, job, sql
):
    result_df = job(spark, small_dir)
    assert_same_rows(result_df, query(small_dir, sql))
    for plan in (*stored_plans, get_physical_plan(result_df)):
        assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)


@parametrize_jobs
def test_matches_sql_on_edge_case_tables_without_broadcasts(
    spark, awkward_dir, as_if_large, job, sql
):
    expected = query(awkward_dir, sql)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, awkward_dir), expected)


@parametrize_jobs
def test_matches_sql_on_empty_tables(spark, empty_dir, job, sql):
    assert_same_rows(job(spark, empty_dir), query(empty_dir, sql))
