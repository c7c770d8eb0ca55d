"""Tests that drift reports match reference implementations in plain Python."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pytest

from riskloom.plans import drift
from riskloom.sources.registry import load_model
from tests import support
from tests.support import (
    APPLICANT,
    CATEGORICAL,
    NUMERIC,
    assert_returns,
    group_rows,
    get_field_value,
    get_field_values,
)

FEATURES = [*NUMERIC, "credit_per_month"]


@pytest.fixture(scope="module")
def sides(awkward):
    return support.load_baseline_and_current(awkward)


@pytest.fixture(scope="module")
def labelled(awkward):
    return support.load_baseline_and_current(awkward, labelled=True)


def iter_field_samples(datasets, fields):
    return (
        (field, *(get_field_values(rows, field) for rows in datasets.values()))
        for field in fields
    )


def compute_ecdf_differences(old, new):
    grid = np.unique([*old, *new])
    ecdfs = [
        np.searchsorted(np.sort(sample), grid, "right") / len(sample)
        for sample in (old, new)
    ]
    return np.abs(ecdfs[0] - ecdfs[1]), np.diff(grid)


def wasserstein(old, new):
    ecdf_diffs, widths = compute_ecdf_differences(old, new)
    return ecdf_diffs[:-1] @ widths / max(np.std(old), 0.001)


def shares(old, new):
    levels = sorted({*old, *new})
    counters = (Counter(old), Counter(new))
    return levels, *(
        np.array([counts[level] for level in levels]) / counts.total()
        for counts in counters
    )


def jensen_shannon(old, new):
    _, p, q = shares(old, new)
    kl_divergences = (s[s > 0] @ np.log(2 * s[s > 0] / (p + q)[s > 0]) for s in (p, q))
    return math.sqrt(max(sum(kl_divergences) / 2, 0))


def zero_small_p_value(p_value):
    return float(p_value) if p_value >= 1e-9 else 0.0


def ks_test(old, new):
    statistic = compute_ecdf_differences(old, new)[0].max()
    x = statistic * math.sqrt(len(old) * len(new) / (len(old) + len(new)))
    k = np.arange(1, 500)
    return statistic, zero_small_p_value(
        -2 * (-1.0) ** k @ np.exp(-2 * (k * x) ** 2) if x > 0.05 else 1
    )


def chi_square_test(old, new):
    levels, p, q = shares(old, new)
    if not p.all():
        return None, 0.0
    half_statistic = len(new) * ((q - p) ** 2 / p).sum() / 2
    dof = len(levels) - 1
    exponents = np.arange(dof // 2) + dof % 2 / 2
    tail = sum(
        half_statistic**k * math.exp(-half_statistic) / math.gamma(k + 1)
        for k in exponents
    )
    return 2 * half_statistic, zero_small_p_value(
        tail + dof % 2 * math.erfc(math.sqrt(half_statistic)) if dof else 1
    )


def z_tests(old, new):
    for level, p, q in zip(*shares(old, new)):
        pooled = (p * len(old) + q * len(new)) / (len(old) + len(new))
        std_error = math.sqrt(pooled * (1 - pooled) * (1 / len(old) + 1 / len(new)))
        z = (q - p) / std_error if std_error else 0.0
        yield level, p, q, z, zero_small_p_value(math.erfc(abs(z) / math.sqrt(2)))


def is_continuous(old, new):
    return not isinstance(old[0], str) and len({*old, *new}) > 5


def detect_drift_by_distance(old, new):
    distance = wasserstein if is_continuous(old, new) else jensen_shannon
    return distance.__name__, distance(old, new), distance(old, new) >= 0.1


def detect_drift_by_stat_test(old, new):
    if len(old) > 1000:
        return detect_drift_by_distance(old, new)
    method = (
        "ks"
        if is_continuous(old, new)
        else "chi_square" if len({*old, *new}) > 2 else "z"
    )
    tests = {
        "ks": ks_test,
        "chi_square": chi_square_test,
        "z": lambda *samples: next(z_tests(*samples)),
    }
    p_value = tests[method](old, new)[-1]
    return method, p_value, p_value < 0.05


def test_kolmogorov_smirnov(spark, awkward, sides):
    rows = (
        (f, len(a), len(b), *ks_test(a, b))
        for f, a, b in iter_field_samples(sides, FEATURES)
    )
    assert_returns(
        drift.drift_ks(spark, awkward), ((*row, row[-1] < 0.05) for row in rows)
    )


def test_chi_square(spark, awkward, sides):
    rows = (
        (field, len({*old, *new}), len({*new} - {*old}), *chi_square_test(old, new))
        for field, old, new in iter_field_samples(sides, CATEGORICAL)
    )
    expected = ((*row, row[-1] < 0.05) for row in rows)
    assert_returns(drift.drift_chi_square(spark, awkward), expected)


def test_two_proportion_z_test(spark, awkward, sides):
    rows = (
        (f, *result)
        for f, old, new in iter_field_samples(sides, CATEGORICAL)
        for result in z_tests(old, new)
    )
    assert_returns(
        drift.drift_z_test(spark, awkward), ((*row, row[-1] < 0.05) for row in rows)
    )


def test_distance_metrics(spark, awkward, sides):
    expected = (
        (field, len(old), len(new), len({*old, *new}))
        + (
            (ks_test(old, new)[0], wasserstein(old, new))
            if field in NUMERIC
            else (None, None)
        )
        + (jensen_shannon(old, new),)
        for field, old, new in iter_field_samples(sides, APPLICANT)
    )
    assert_returns(drift.drift_distances(spark, awkward), expected)


def test_branch_drift_selects_method_by_sample_size_and_cardinality(
    spark, sides, tmp_path
):
    def make_branch_rows(branch_number, size, step):
        return [
            APPLICANT
            | {
                "app_id": -2_000 * branch_number - i,
                "branch_id": -branch_number,
                "job": f"J{i // step % 3}",
            }
            | {
                "duration": 1 + i // step % 5,
                "age": 20 + i // step % 6,
                "telephone": f"T{i % 2}",
            }
            for i in range(size)
        ]

    history = (
        sides["reference"]
        + make_branch_rows(2, 1_000, 1)
        + make_branch_rows(3, 1_001, 1)
    )
    arrivals = (
        sides["current"] + make_branch_rows(2, 50, 7) + make_branch_rows(3, 50, 7)
    )
    folder = support.make_data_folder(tmp_path, applications=history, arrivals=arrivals)
    baseline_by_branch = group_rows(history, "branch_id")
    current_by_branch = group_rows(arrivals, "branch_id")
    expected = {
        (branch_id, field): detect_drift_by_stat_test(old, new)
        for branch_id, rows in baseline_by_branch.items()
        for field, old, new in iter_field_samples(
            {"old": rows, "new": current_by_branch[branch_id]}, APPLICANT
        )
        if old and new
    }
    methods = [
        expected[key][0] for key in product((-2, -3), ("duration", "age", "telephone"))
    ]
    assert methods == [
        "chi_square",
        "ks",
        "z",
        "jensen_shannon",
        "wasserstein",
        "jensen_shannon",
    ]
    assert_returns(
        drift.drift_by_branch(spark, folder), (k + v for k, v in expected.items())
    )


def test_model_input_drift(spark, awkward, sides):
    inputs = load_model(spark, awkward, "boosted").inputs
    old, new = (
        zip(
            *(
                support.input_values(inputs, row)
                for row in rows
                if support.is_valid(row)
            )
        )
        for rows in sides.values()
    )
    results = [
        (item.feature, *detect_drift_by_distance(a, b))
        for item, a, b in zip(inputs, old, new)
    ]
    drift_share = np.mean([result[-1] for result in results])
    assert_returns(
        drift.drift_model_inputs(spark, awkward),
        ((*result, drift_share) for result in results),
    )


def test_score_drift_by_month(spark, awkward, sides):
    model = load_model(spark, awkward, "boosted")

    def score_rows(rows):
        return np.array(
            [
                support.reference_probability(model, r)
                for r in rows
                if support.is_valid(r)
            ]
        )

    baseline = score_rows(sides["reference"])
    rows_by_month = group_rows(sides["current"], support.month_of)
    expected = (
        (
            month,
            len(scores),
            scores.mean(),
            (scores >= 0.5).mean(),
            *detect_drift_by_distance(baseline, scores)[1:],
        )
        for month, rows in rows_by_month.items()
        if len(scores := score_rows(rows))
    )
    assert_returns(drift.score_drift(spark, awkward), expected)


def get_labelled_values(rows, field):
    pairs = [(get_field_value(row, field), row["target"]) for row in rows]
    return pd.DataFrame(pairs, columns=["value", "target"]).dropna()


def test_association_with_default(spark, awkward, labelled):
    def build_expected_row(side, field):
        pairs = get_labelled_values(labelled[side], field)
        observed = pd.crosstab(pairs.value, pairs.target).to_numpy()
        expected_counts = np.outer(observed.sum(axis=1), observed.sum(axis=0)) / len(
            pairs
        )
        cramers_v = math.sqrt(
            ((observed - expected_counts) ** 2 / expected_counts).sum() / len(pairs)
        )
        return (
            side,
            field,
            len(pairs),
            len(observed),
            cramers_v if min(observed.shape) > 1 else None,
        )

    expected = (build_expected_row(*key) for key in product(labelled, CATEGORICAL))
    assert_returns(drift.target_association(spark, awkward), expected)


def test_default_rate_by_level(spark, awkward, labelled):
    def get_count_and_rate(pairs, level):
        targets = pairs.target[pairs.value == level]
        return len(targets), targets.mean() if len(targets) else None

    expected = []
    for field in (*CATEGORICAL, "age_group"):
        old, new = (get_labelled_values(rows, field) for rows in labelled.values())
        levels = {*old.value, *new.value}
        expected += [
            (
                field,
                level,
                *get_count_and_rate(old, level),
                *get_count_and_rate(new, level),
            )
            for level in levels
        ]
    assert_returns(drift.target_by_level(spark, awkward), expected)


def test_correlation_with_default(spark, awkward, labelled):
    def build_expected_row(side, field):
        pairs = get_labelled_values(labelled[side], field)
        return (
            side,
            field,
            len(pairs),
            *(p.corr().iloc[0, 1] for p in (pairs, pairs.rank())),
        )

    expected = (build_expected_row(*key) for key in product(labelled, FEATURES))
    assert_returns(drift.target_correlation(spark, awkward), expected)
