"""Check that optimizing monthly drift statistics for mostly distinct values preserves results."""

import math
import random
from datetime import date, datetime

import pytest

from riskloom.operators import drift, ordered
from riskloom.plans.drift import score_drift
from riskloom.runtime import materialize, create_small_dataframe
from tests.support import APPLICANT, assert_returns, make_data_folder

MONTHS = [date(2024, month, 1) for month in range(1, 5)]
COUNTS_SCHEMA = "month date, field string, value double, level string, n bigint"


def test_score_drift_does_not_explode_scores_per_month(spark, small, capsys):
    score_drift(spark, small).explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan and "FlatMapCoGroupsInArrow" in plan


@pytest.mark.parametrize(
    ("cells_per_range", "n_tied"), [(1_000_000, 0), (200, 0), (200, 300), (200, 3_000)]
)
def test_few_ties_option_does_not_change_statistics(
    spark, monkeypatch, cells_per_range, n_tied
):
    rng = random.Random(3)
    edge_values = [None, math.nan, math.inf, 0.0, -0.0, 0.25, 0.25]
    values = [rng.gauss(0, 1) for _ in range(600)] + edge_values * 3 + [0.5] * n_tied
    months = [None, None, *MONTHS[:3]]
    rows = [
        (rng.choice(months), "x", value, None, rng.randint(1, 3)) for value in values
    ]
    rows += [
        (month, "code", None, level, 2)
        for month in months
        for level in ("", str(month), None)
    ]
    rows += [
        (None, "only_baseline", 1.0, None, 1),
        (MONTHS[0], "only_current", 1.0, None, 1),
    ]
    counts_df = create_small_dataframe(spark, rows, COUNTS_SCHEMA)
    baseline_and_current = counts_df.where("month IS NULL").drop(
        "month"
    ), counts_df.where("month IS NOT NULL")
    expected = drift.monthly_statistics(*baseline_and_current, MONTHS).collect()
    assert len(expected) == 6
    monkeypatch.setattr(ordered, "CELLS_PER_RANGE", cells_per_range)
    assert_returns(
        drift.monthly_statistics(*baseline_and_current, MONTHS, few_ties=True), expected
    )


def test_skewed_value_is_aggregated_before_range_partitioning(spark, monkeypatch):
    monkeypatch.setattr(ordered, "CELLS_PER_RANGE", 300)
    df = materialize(
        spark.range(3_000).selectExpr("1 AS key", "IF(id % 3 = 0, 0D, id) AS x")
    )
    ranges = ordered.partition_into_ranges(df, ["key"], "x", {"n": "1"})
    assert ranges.rows.where("x = 0").selectExpr(ranges.copies).collect() == [(1_000,)]
    assert (
        ordered.partition_into_ranges(df.where("x < 99"), ["key"], "x", {"n": "1"})
        is None
    )


def test_score_drift_handles_duplicate_and_invalid_arrivals_without_baseline(
    spark, registry, tmp_path
):
    arrival = APPLICANT | {"app_id": 1, "applied_at": datetime(2024, 1, 5)}
    arrivals = [
        arrival,
        arrival,
        arrival | {"app_id": None},
        arrival | {"app_id": 2, "job": None},
    ]
    (row,) = score_drift(
        spark, make_data_folder(tmp_path, arrivals=arrivals, **registry)
    ).collect()
    assert (row.month, row.n_current, row.score, row.drifted) == (
        MONTHS[0],
        2,
        None,
        None,
    )
