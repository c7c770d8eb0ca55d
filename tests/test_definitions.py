"""Tests that job results match their reference SQL definitions."""

from pathlib import Path

import pytest

import riskloom
from riskloom.cli import find_jobs
from riskloom.operators import drift, ordered
from tests.support import assert_matches_definition

JOBS = find_jobs()
SQL_DEFINITION_NAMES = sorted(
    path.stem for path in Path(riskloom.__file__).parent.glob("*/sql/*.sql")
)


@pytest.mark.parametrize(
    "name", ["numeric_profile", "drift_by_branch", "drift_monthly", "run_leaderboard"]
)
def test_large_table_plans_match_sql_definitions(spark, awkward, monkeypatch, name):
    monkeypatch.setattr(ordered, "CELLS_PER_RANGE", 10)
    monkeypatch.setattr(ordered, "MAX_RANGES", 20)
    monkeypatch.setattr(drift, "MONTHS_SIDE_BY_SIDE", 7)
    assert_matches_definition(JOBS[name](spark, awkward), name, awkward)
