"""Check the quality, portfolio and run reports against plain Python reference implementations."""

import json
import math
from collections import Counter
from datetime import date, datetime
from itertools import product
from operator import itemgetter

import numpy as np
import pytest

from riskloom.plans import preparation, quality, serving, study, tracking
from riskloom.sources.registry import load_model
from tests import support
from tests.support import (
    APPLICANT,
    CATEGORICAL,
    NUMERIC,
    assert_returns,
    group_rows,
    read_rows,
    get_field_values,
)


@pytest.fixture(scope="module")
def sides(awkward):
    return support.load_baseline_and_current(awkward)


@pytest.fixture(scope="module")
def history(awkward):
    return support.load_baseline_and_current(awkward, labelled=True)["reference"]


@pytest.fixture(scope="module")
def scored(spark, awkward):
    model = load_model(spark, awkward, "boosted")
    rows = support.load_valid_arrivals(awkward).values()
    return [row | {"p": support.reference_probability(model, row)} for row in rows]


def present(value):
    return None if value != value else value


def most_frequent_value(values):
    counts = Counter(values)
    return min(counts, key=lambda value: (-counts[value], value))


def test_numeric_profile(spark, awkward, sides):
    def build_expected_row(dataset, field):
        raw_values = [present(row[field]) for row in sides[dataset]]
        values = get_field_values(sides[dataset], field)
        counts = (
            len(values),
            raw_values.count(None),
            raw_values.count(math.inf) + raw_values.count(-math.inf),
        )
        stats = (
            most_frequent_value(values),
            min(values),
            max(values),
            np.mean(values),
            np.std(values, ddof=1),
        )
        quartiles = np.quantile(values, [0.25, 0.5, 0.75])
        return dataset, field, *counts, len(set(values)), *map(float, stats), *quartiles

    expected = (build_expected_row(*key) for key in product(sides, NUMERIC))
    assert_returns(quality.numeric_profile(spark, awkward), expected)


def test_categorical_profile(spark, awkward, sides):
    def build_expected_row(dataset, field):
        values = get_field_values(sides[dataset], field)
        counts = (
            len(values),
            len(sides[dataset]) - len(values),
            values.count(""),
            len(set(values)),
        )
        return (
            dataset,
            field,
            *counts,
            most_frequent_value(values),
            values.count(most_frequent_value(values)) / len(values),
        )

    expected = (build_expected_row(*key) for key in product(sides, CATEGORICAL))
    assert_returns(quality.coded_profile(spark, awkward), expected)


def test_range_violations(spark, awkward, sides):
    lower_bounds = {"credit_amount": 5e-324, "age": 18, "num_dependents": 0}
    upper_bounds = {"installment_rate": 4, "residence_since": 4, "age": 100}

    def build_expected_row(dataset, field):
        rows = sides[dataset]
        values = np.array(
            [row[field] for row in rows if present(row[field]) is not None]
        )
        violations = (values < lower_bounds.get(field, 1)).sum(), (
            values > upper_bounds.get(field, 1e308)
        ).sum()
        return (
            dataset,
            field,
            len(rows),
            len(rows) - len(values),
            *violations,
            sum(violations) / len(values),
        )

    expected = (build_expected_row(*key) for key in product(sides, NUMERIC))
    assert_returns(quality.range_violations(spark, awkward), expected)


def test_dataset_summary_matches_known_values(spark, tmp_path):
    overrides = [
        {},
        {},
        {"credit_amount": None},
        {"credit_amount": math.nan},
        {"job": ""},
    ]
    rows = [
        APPLICANT | {"app_id": i} | override for i, override in enumerate(overrides)
    ]
    arrivals = [row | {"age": None} for row in (rows[0], rows[0], rows[0], rows[2])]
    data_dir = support.make_data_folder(tmp_path, applications=rows, arrivals=arrivals)
    expected = [("reference", 5, 0, 2, 2, 2, 19, 0), ("current", 2, 2, 3, 2, 0, 19, 1)]
    assert_returns(quality.dataset_summary(spark, data_dir), expected)


def test_level_changes(spark, awkward, sides):
    expected = []
    for field in CATEGORICAL:
        baseline, current = (group_rows(rows, field) for rows in sides.values())
        for level in (baseline.keys() ^ current.keys()) - {None}:
            change, rows = (
                ("missing", baseline[level])
                if level in baseline
                else ("new", current[level])
            )
            timestamps = [row["applied_at"] for row in rows]
            expected.append(
                (field, level, change, len(rows), min(timestamps), max(timestamps))
            )
    assert_returns(quality.level_changes(spark, awkward), expected)


def test_class_histograms(spark, awkward, history):
    expected = []
    for field, target in product(("credit_amount", "age"), (0, 1)):
        values = get_field_values(group_rows(history, "target")[target], field)
        low, span = min(values), max(values) - min(values)
        counts = Counter(
            min(math.floor(30 * (value - low) / span), 29) for value in values
        )
        edges = [low + i * span / 30 for i in range(31)]
        expected += [
            (field, target, n, edges[n], edges[n + 1], counts[n]) for n in range(30)
        ]
    assert_returns(study.class_histograms(spark, awkward), expected)


def test_scaler(spark, awkward, history):
    values_by_field = {
        field: get_field_values(history, field)
        for field in (*NUMERIC, "credit_per_month")
    }
    expected = (
        (field, len(values), np.mean(values), np.std(values))
        for field, values in values_by_field.items()
    )
    assert_returns(preparation.scaler_fit(spark, awkward), expected)


def test_serving_features(spark, awkward):
    inputs = load_model(spark, awkward, "boosted").inputs
    rows = support.load_valid_arrivals(awkward)
    expected = (
        (app_id, support.input_values(inputs, row)) for app_id, row in rows.items()
    )
    assert_returns(preparation.serving_features(spark, awkward), expected)


def test_extreme_applicants_breaks_ties_by_lowest_app_id(
    spark, awkward, scored, tmp_path
):
    rows = scored + [row | {"app_id": row["app_id"] + 10**12} for row in scored]
    expected = (
        (
            branch,
            name,
            *itemgetter("app_id", "p")(
                min(branch_rows, key=lambda r: (sign * r["p"], r["app_id"]))
            ),
        )
        for branch, branch_rows in group_rows(rows, "branch_id").items()
        for name, sign in (("high_risk", -1), ("low_risk", 1))
    )
    data_dir = support.make_data_folder(tmp_path, awkward, arrivals=rows[::-1])
    assert_returns(serving.extreme_applicants(spark, data_dir), expected)


def test_score_bands(spark, awkward, scored):
    labels = support.reported_labels(read_rows(awkward, "outcomes"))

    def build_expected_row(band, rows):
        band_labels = [labels[row["app_id"]] for row in rows if row["app_id"] in labels]
        aggregates = sum(row["credit_amount"] for row in rows), np.mean(
            [row["p"] for row in rows]
        )
        return (
            band,
            len(rows),
            *aggregates,
            len(band_labels),
            sum(band_labels),
            np.mean(band_labels) if band_labels else None,
        )

    bands = group_rows(
        scored, lambda row: min(round((1 - row["p"]) * 1000) // 100, 9) * 100
    )
    assert_returns(
        serving.score_bands(spark, awkward),
        (build_expected_row(*pair) for pair in bands.items()),
    )


def test_score_of_1000_is_in_band_900(spark, tmp_path):
    age_input = {
        "feature": "age",
        "field": "age",
        "mean": 40.0,
        "scale": 1.0,
        "weight": -20.0,
    }
    model = {
        "model_id": 1,
        "model_name": "plain",
        "version": 1,
        "intercept": 0.0,
        "inputs": [age_input],
    }
    rows = [APPLICANT | {"app_id": age, "age": age} for age in (39, 40, 41)]
    data_dir = support.make_data_folder(tmp_path, arrivals=rows, model_versions=[model])
    bands_df = serving.score_bands(spark, data_dir, model_name="plain")
    assert sorted(row.band for row in bands_df.collect()) == [0, 500, 900]


def test_request_outcomes_match_known_values(spark, tmp_path):
    single_payloads = [APPLICANT, APPLICANT | {"age": 5}]
    batch_payloads = [
        {"applicants": batch}
        for batch in (
            single_payloads[:1] * 500,
            single_payloads[:1] * 501,
            single_payloads,
        )
    ]
    requests = [
        {
            "request_id": i,
            "received_at": datetime(2024, 1, 1 + i // 4),
            "body": json.dumps(body),
        }
        | {"endpoint": "/predict" if i < 2 else "/predict/batch"}
        for i, body in enumerate(single_payloads + batch_payloads)
    ]
    data_dir = support.make_data_folder(
        tmp_path, score_requests=requests + requests[:1] * 2
    )
    expected = [
        (date(2024, 1, 1), "/predict", 2, 2, 1, 1, 0, 1),
        (date(2024, 1, 1), "/predict/batch", 2, 0, 1, 0, 1, 500),
        (date(2024, 1, 2), "/predict/batch", 1, 0, 0, 1, 0, 0),
    ]
    assert_returns(serving.request_outcomes(spark, data_dir), expected)


def get_latest_metric_values(data_dir):
    finite_rows = (
        row for row in read_rows(data_dir, "run_metrics") if math.isfinite(row["value"])
    )
    sorted_rows = sorted(finite_rows, key=itemgetter("logged_at", "value"))
    return {
        (row["run_id"], row["metric"], row["step"]): row["value"] for row in sorted_rows
    }


def test_run_log_long_format(spark, awkward):
    runs = {row["run_id"]: row["params"] or [] for row in read_rows(awkward, "runs")}
    params = {
        (run_id, entry["key"]): entry["value"]
        for run_id, entries in runs.items()
        for entry in entries
    }
    expected = [
        (run_id, "param", k, 0, v, None)
        for (run_id, k), v in params.items()
        if k is not None
    ]
    for (run_id, metric, step), value in get_latest_metric_values(awkward).items():
        expected += [(run_id, "metric", metric, step, None, value)] * (run_id in runs)
    assert_returns(tracking.run_log_long(spark, awkward), expected)


def test_latest_model_info(spark, awkward, registry):
    latest_metrics = get_latest_metric_values(awkward)
    trees = group_rows(registry["model_trees"], "model_id")
    version_groups = group_rows(registry["model_versions"], "model_name").values()
    expected = (
        itemgetter("model_name", "version", "model_id", "run_id", "registered_at")(row)
        + (len(row["inputs"]), len(trees[row["model_id"]]))
        + (latest_metrics.get((row["run_id"], "roc_auc", 0)), 0.5)
        for row in (
            max(versions, key=itemgetter("version")) for versions in version_groups
        )
    )
    assert_returns(tracking.latest_model_info(spark, awkward), expected)
