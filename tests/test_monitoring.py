import json
import math

import numpy as np
import pytest

from riskloom.functions import tails
from riskloom.functions.applicant import NUMERIC_FEATURES
from riskloom.plans import drift, quality
from tests.support import APPLICANT, collect_by_key, make_data_folder, read_rows


@pytest.mark.parametrize(
    ("tail", "arguments", "expected"),
    [
        (tails.normal_tails, [-1.959964], 0.05),
        (tails.kolmogorov_tail, [1.358099], 0.05),
        (tails.kolmogorov_tail, [0.827574], 0.5),
        (tails.kolmogorov_tail, [0], 1),
        (tails.chi_square_tail, [3.841459, 1], 0.05),
        (tails.chi_square_tail, [13.276704, 4], 0.01),
        (tails.chi_square_tail, [2.167350, 7], 0.95),
        (tails.chi_square_tail, [1074.679449, 1000], 0.05),
        (tails.chi_square_tail, [10, 10**9], 1),
        (tails.chi_square_tail, [1e9, 3], 0),
    ],
)
def test_tail_probabilities_match_tabulated_values(tail, arguments, expected):
    assert tail(*arguments) == pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory):
    """Build skewed data: one outlier dominates the amount variance; durations are heavy-tailed."""
    rng = np.random.default_rng(0)

    def make_rows(size, mean):
        amounts = rng.normal(mean, 1, size)
        durations = rng.pareto(1, size) + 1
        amounts[0] = mean * 1e5
        return [
            APPLICANT
            | {"app_id": i, "credit_amount": amount, "duration": int(duration)}
            for i, (amount, duration) in enumerate(zip(amounts, durations))
        ]

    folder = tmp_path_factory.mktemp("lopsided")
    return make_data_folder(
        folder, applications=make_rows(30_000, 5000), arrivals=make_rows(9_000, 5000.5)
    )


def get_sorted_finite_values(folder, table):
    rows = {row["app_id"]: row for row in read_rows(folder, table)}.values()
    columns = {
        f: np.array([row[f] for row in rows], float) for f in NUMERIC_FEATURES[:-1]
    }
    columns["credit_per_month"] = columns["credit_amount"] / np.maximum(
        columns["duration"], 1
    )
    return {
        field: np.sort(values[np.isfinite(values)]) for field, values in columns.items()
    }


@pytest.mark.parametrize("data", ["awkward", "lopsided"])
def test_approx_drift_is_within_error_bounds(spark, request, data):
    folder = request.getfixturevalue(data)
    baseline, current = (
        get_sorted_finite_values(folder, table)
        for table in ("applications", "arrivals")
    )
    estimates = collect_by_key(drift.approx_drift(spark, folder), "field")
    for field in NUMERIC_FEATURES:
        row, a, b = estimates[field], baseline[field], current[field]
        grid = np.union1d(a, b)
        ecdfs = [sample.searchsorted(grid, "right") / len(sample) for sample in (a, b)]
        ecdf_diffs = abs(ecdfs[0] - ecdfs[1])
        distance = ecdf_diffs[:-1] @ np.diff(grid) / max(a.std(), 0.001)
        assert (row["n_reference"], row["n_current"]) == (len(a), len(b))
        assert row["ks"] == pytest.approx(ecdf_diffs.max(), abs=0.01)
        assert row["wasserstein"] == pytest.approx(distance, abs=0.01 + 0.02 * distance)
        assert row["drifted"] == (row["wasserstein"] >= 0.1)


@pytest.mark.parametrize("data", ["awkward", "lopsided"])
def test_approx_profile_is_within_error_bounds(spark, request, data):
    folder = request.getfixturevalue(data)
    estimates = collect_by_key(quality.approx_profile(spark, folder), "side", "field")
    for side, table in (("reference", "applications"), ("current", "arrivals")):
        for field, values in get_sorted_finite_values(folder, table).items():
            row = estimates[side, field]
            assert row["n_values"] == len(values)
            assert row["distinct_estimate"] == pytest.approx(
                len(set(values)), rel=0.05, abs=1
            )
            for column, quantile in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
                assert np.mean(values < row[column]) <= quantile + 0.01
                assert np.mean(values <= row[column]) >= quantile - 0.01


def test_vectorized_chi_square_tail_matches_closed_forms():
    x = np.array([0, 1e-9, 0.3, 1, 2.99, 3, 3.01, 4, 9, 35, 200])
    erfc = np.array([math.erfc(math.sqrt(value / 2)) for value in x])
    expected = [erfc, np.exp(-x / 2), np.exp(-x / 2) * (1 + x / 2)]
    actual = tails.chi_square_tail(np.tile(x, 3), np.repeat([1, 2, 4], len(x)))
    assert actual == pytest.approx(np.concatenate(expected), rel=1e-12, abs=0)
