"""Check that every job with a reference SQL query matches it on sample, edge-case and empty tables."""

import importlib
import importlib.util

import pytest

from tests.comparing import assert_same_rows, run_sql
from zonecast.cli import discover_jobs
from zonecast.operators import series

JOBS = discover_jobs()
JOBS_REQUIRING_RAW_TRIPS = {"build_demand_grid", "build_next_month_grid"}
# Small enough to split the edge-case series into blocks, so windows and gaps span block boundaries.
SHORT_BLOCK_ROWS = 250


def sql_of(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


JOBS_WITH_SQL = sorted(filter(sql_of, JOBS))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, sample_dir, name):
    assert_same_rows(JOBS[name](spark, sample_dir), run_sql(sql_of(name), sample_dir))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_many_partitions(
    spark, spread_out, awkward_dir, monkeypatch, name
):
    monkeypatch.setattr(series, "BLOCK_ROWS", SHORT_BLOCK_ROWS)
    expected = run_sql(sql_of(name), awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(JOBS[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "name", [name for name in JOBS_WITH_SQL if name not in JOBS_REQUIRING_RAW_TRIPS]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_same_rows(JOBS[name](spark, empty_dir), run_sql(sql_of(name), empty_dir))
