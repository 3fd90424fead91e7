"""Verify that each query with a reference SQL statement matches DuckDB's result for that statement."""

from __future__ import annotations

import importlib
import importlib.util
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, when

from carbontally.cli import get_named_queries
from carbontally.plans import register, register_sql
from carbontally.sources.dataset import read_table
from tests.compare import assert_matches_sql


def _collect_documented_queries() -> list:
    test_cases = []
    for name, query in get_named_queries().items():
        module = f"{query.__module__}_sql"
        statements = (
            vars(importlib.import_module(module))
            if importlib.util.find_spec(module)
            else {}
        )
        if name.upper() in statements:
            test_cases.append(pytest.param(query, statements[name.upper()], id=name))
    return test_cases


@pytest.mark.parametrize(("query", "statement"), _collect_documented_queries())
def test_query_matches_sql_on_edge_cases_without_broadcast(
    spark, no_broadcast, awkward_dir, query, statement
):
    assert_matches_sql(query(spark, awkward_dir), statement, awkward_dir)


def _assert_recent_timestamps(df, column):
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    (timestamp,) = df.select(column).distinct().toArrow()[column].to_pylist()
    assert now - timedelta(minutes=5) < timestamp <= now


def test_seed_organizations_sets_created_at_to_run_time_on_insert(spark, awkward_dir):
    seeded_df = register.seed_organizations(spark, awkward_dir)
    _assert_recent_timestamps(seeded_df.filter("inserted"), "created_at")
    masked_df = seeded_df.withColumn(
        "created_at", when(~col("inserted"), col("created_at"))
    )
    assert_matches_sql(masked_df, register_sql.SEEDED_REGISTER, awkward_dir)
