import json
import math
from datetime import datetime

import numpy as np
import pytest

from riskloom.functions.decisions import decision_columns
from riskloom.plans import quality, serving
from riskloom.runtime import create_small_dataframe
from riskloom.sources.editions import get_latest_snapshot
from riskloom.sources.registry import load_model
from tests import support
from tests.support import (
    APPLICANT,
    FAST_BOOSTING_SETTINGS,
    collect_by_key,
    make_data_folder,
    collect_rows,
)

SINGLE, BATCH = "/predict", "/predict/batch"
MALFORMED_BODY_ERRORS = [(-1, "body", "malformed")]


def body(**json_overrides):
    json_fields = {
        field: json.dumps(value) for field, value in APPLICANT.items()
    } | json_overrides
    return (
        "{"
        + ", ".join(f'"{key}": {text}' for key, text in json_fields.items() if text)
        + "}"
    )


def make_batch_body(*entries):
    return '{"applicants": [' + ", ".join(entries) + "]}"


# Synthetic test requests and their expected validation errors.
REQUEST_CASES = [
    (SINGLE, body(), []),
    (
        SINGLE,
        f" \n{body(age='41.0', duration='"18"', credit_amount='"2750.50"')}\t",
        [],
    ),
    (SINGLE, body(age="4.1e1", job='"\\u0041172"', extra='{"age": 5}', AGE="5"), []),
    (SINGLE, '{"age": 5, ' + body()[1:], []),
    (SINGLE, body()[:-1] + ', "age": 5}', [(0, "age", "range")]),
    (SINGLE, body(age="", Age="41"), [(0, "age", "missing")]),
    *((SINGLE, body(age=v), [(0, "age", "range")]) for v in ("17", "101", '"-41"')),
    *(
        (SINGLE, body(age=v), [(0, "age", "type")])
        for v in (
            "null",
            "true",
            "41.5",
            "[41]",
            "{}",
            '"4e1"',
            '" 41"',
            '""',
            "2147483648",
        )
    ),
    *(
        (SINGLE, body(job=v), [(0, "job", "type")])
        for v in ("172", "null", "false", '["A172"]')
    ),
    *(
        (SINGLE, body(credit_amount=v), [(0, "credit_amount", "range")])
        for v in ("0", "1e999")
    ),
    (SINGLE, body(credit_amount='"NaN"'), [(0, "credit_amount", "type")]),
    *(
        (SINGLE, text, MALFORMED_BODY_ERRORS)
        for text in (
            None,
            "",
            "null",
            "7",
            body()[:-1],
            body() + "x",
            body() * 2,
            f"[{body()}]",
        )
    ),
    *(
        (SINGLE, text, MALFORMED_BODY_ERRORS)
        for text in (
            body() + ",1",
            body() + "]",
            body().replace('"', "'"),
            body()[:-1] + ",}",
        )
    ),
    *(
        (SINGLE, body(age=v), MALFORMED_BODY_ERRORS)
        for v in ("NaN", "041", "41 /* years */")
    ),
    (BATCH, make_batch_body(), []),
    (BATCH, make_batch_body(body(), body(age="19"), body()), []),
    (BATCH, make_batch_body(*[body()] * 500), []),
    (BATCH, make_batch_body(*[body()] * 501), [(-1, "body", "too_many")]),
    (BATCH, make_batch_body(*[body()] * 501, body(age="5")), [(501, "age", "range")]),
    (
        BATCH,
        make_batch_body("null", json.dumps(body()), "[]", body()),
        [(index, "applicant", "type") for index in range(3)],
    ),
    *(
        (BATCH, text, MALFORMED_BODY_ERRORS)
        for text in (
            body(),
            '{"applicants": null}',
            '{"applicants": {}}',
            '{"applicants": "[]"}',
        )
    ),
    ("/Predict", "ignored", []),
]


@pytest.fixture(scope="module")
def requests(spark, registry, tmp_path_factory):
    rows = [
        {
            "request_id": i,
            "received_at": datetime(2024, 1, 1),
            "endpoint": endpoint,
            "body": text,
        }
        for i, (endpoint, text, _) in enumerate(REQUEST_CASES)
    ]
    return make_data_folder(
        tmp_path_factory.mktemp("requests"), score_requests=rows * 2, **registry
    )


def test_each_validation_error_is_reported_once(spark, requests):
    expected = [
        (i, *error)
        for i, (_, _, errors) in enumerate(REQUEST_CASES)
        for error in errors
    ]
    assert (
        sorted(map(tuple, serving.request_errors(spark, requests).collect()))
        == expected
    )


def test_equivalent_json_bodies_parse_to_same_applicant(spark, requests):
    parsed = collect_rows(
        serving.parse_requests(spark, requests).where("request_id < 4")
    )
    assert [{field: row[field] for field in APPLICANT} for row in parsed] == [
        APPLICANT
    ] * 4


def test_single_and_batch_requests_return_same_scores(spark, requests, tmp_path):
    model = load_model(spark, requests, "boosted")

    def build_decision(**overrides):
        p = support.reference_probability(model, APPLICANT | overrides)
        return {
            "risk_label": "bad" if p >= 0.5 else "good",
            "probability_bad": round(p, 4),
            "risk_score": round((1 - p) * 1000),
        }

    single_responses = collect_by_key(
        serving.score_single_requests(spark, requests), "request_id"
    )
    assert single_responses[0] == {"request_id": 0, "status": 200, **build_decision()}
    assert single_responses[4] == {
        "request_id": 4,
        "status": 422,
        **dict.fromkeys(build_decision()),
    }
    batch_responses_df = serving.score_batch_requests(
        spark, requests, output_dir=str(tmp_path)
    )
    assert [
        [*row.values()][1:]
        for row in collect_rows(batch_responses_df.orderBy("request_id"))
    ] == [
        [200, 0, []],
        [200, 3, [build_decision(), build_decision(age=19), build_decision()]],
        [200, 500, [build_decision()] * 500],
        [400, None, None],
        *[[422, None, None]] * 6,
    ]
    rejected_df = get_latest_snapshot(spark, str(tmp_path)).read("rejected")
    assert rejected_df.where("size(faults) > 0").count() == rejected_df.count() == 7


def test_label_and_score_at_boundary_values(spark):
    expected = {
        0.0: ("good", 0.0, 1000),
        0.49999: ("good", 0.5, 500),
        0.5: ("bad", 0.5, 500),
        0.7: ("bad", 0.7, 300),
        0.8125: ("bad", 0.8125, 188),
        0.9375: ("bad", 0.9375, 62),
        1.0: ("bad", 1.0, 0),
        None: (None, None, None),
    }
    df = create_small_dataframe(spark, [[p] for p in expected], "probability double")
    decisions = df.selectExpr("*", *decision_columns()).collect()
    assert {row[0]: row[1:] for row in decisions} == expected


def test_rerun_with_custom_model_and_threshold_replaces_scores(spark, small, tmp_path):
    serving.score_portfolio(spark, small, output_dir=str(tmp_path))
    serving.score_portfolio(
        spark, small, output_dir=str(tmp_path), model_name="logistic", threshold=0.2
    )
    snapshot = get_latest_snapshot(spark, str(tmp_path))
    model = load_model(spark, small, "logistic")
    scores = collect_by_key(snapshot.read("scores"), "app_id")
    valid_arrivals = support.load_valid_arrivals(small)
    assert scores.keys() == valid_arrivals.keys()
    for app_id, row in scores.items():
        probability = support.reference_probability(model, valid_arrivals[app_id])
        assert row["probability_bad"] == round(probability, 4)
        assert (row["version"], row["risk_label"] == "bad") == (
            model.version,
            probability >= 0.2,
        )
    arrival_ids = {row["app_id"] for row in support.read_rows(small, "arrivals")}
    assert (
        collect_by_key(snapshot.read("quarantine"), "app_id").keys()
        == arrival_ids - valid_arrivals.keys()
    )


def test_scoring_trains_fallback_model_when_registry_is_missing(
    spark, small, tmp_path, caplog
):
    scores_df = serving.score_portfolio(
        spark, small, registry_dir=str(tmp_path), settings=FAST_BOOSTING_SETTINGS
    )
    assert scores_df.where("version IS NULL").count() == len(
        support.load_valid_arrivals(small)
    )
    assert "freshly trained" in caplog.text


def test_row_with_single_nan_is_quarantined(spark, tmp_path):
    row = APPLICANT | {"app_id": 1, "branch_id": 1}
    arrivals = [row, row, row | {"app_id": 2, "credit_amount": math.nan}]
    data_dir = make_data_folder(tmp_path / "in", arrivals=arrivals)
    output_dir = str(tmp_path / "out")
    assert collect_rows(
        quality.quarantine_applicants(spark, data_dir, output_dir=output_dir)
    ) == [{"app_id": 2, "branch_id": 1, "reasons": ["credit_amount:missing"]}]
    assert [
        row.app_id
        for row in get_latest_snapshot(spark, output_dir).read("valid").collect()
    ] == [1]


def test_stress_shifts_are_gaussian_deterministic_and_applied_exactly(
    spark, small, awkward
):
    model = load_model(spark, awkward, "boosted")
    valid_arrivals = support.load_valid_arrivals(awkward)
    stressed = collect_by_key(serving.stress_scores(spark, awkward), "app_id")
    assert stressed.keys() == valid_arrivals.keys()
    fields = ["duration", "credit_amount", "installment_rate", "residence_since", "age"]
    for app_id, row in stressed.items():
        shifts = dict(zip(fields, row["shifts"]))
        values = support.input_values(model.inputs, valid_arrivals[app_id])
        shifted = [
            value + shifts.get(item.feature, 0)
            for item, value in zip(model.inputs, values)
        ]
        assert row["probability"] == pytest.approx(
            support.reference_probability(model, valid_arrivals[app_id])
        )
        assert row["stressed_probability"] == pytest.approx(
            1 / (1 + math.exp(-support.reference_margin(model, shifted)))
        )
    samples = np.array([row["shifts"] for row in stressed.values()])
    std_error = len(valid_arrivals) ** -0.5
    assert samples.mean(axis=0) == pytest.approx(1.5, abs=2.5 * std_error)
    assert samples.std(axis=0) == pytest.approx(0.5, abs=2 * std_error)
    assert np.corrcoef(samples.T) == pytest.approx(np.eye(5), abs=4 * std_error)
    subset_scores = collect_rows(serving.stress_scores(spark, small))
    assert all(row == stressed[row["app_id"]] for row in subset_scores)


def test_decision_audit_uses_model_version_as_of_application_time(
    spark, small, tmp_path
):
    versions = [
        r
        for r in support.read_rows(small, "model_versions")
        if r["model_name"] == "boosted"
    ]
    models = {
        row["version"]: load_model(spark, small, "boosted", row["version"])
        for row in versions
    }
    rows = [
        row for row in support.read_rows(small, "applications") if support.is_valid(row)
    ][:400]
    for row, version in zip(rows, versions):
        row["applied_at"] = version["registered_at"]
    rows[-1]["applied_at"] = datetime(2001, 1, 1)
    audit_df = serving.decision_audit(
        spark, make_data_folder(tmp_path, small, applications=rows)
    )
    expected = []
    for row in rows:
        available_versions = [
            v["version"] for v in versions if v["registered_at"] <= row["applied_at"]
        ]
        as_of_decision, latest_probability = [None] * 4, support.reference_probability(
            models[max(models)], row
        )
        change = "no_model"
        if available_versions:
            probability = support.reference_probability(
                models[max(available_versions)], row
            )
            label, latest_label = (
                "bad" if p >= 0.5 else "good" for p in (probability, latest_probability)
            )
            as_of_decision = (
                max(available_versions),
                models[max(available_versions)].run_id,
                probability,
                label,
            )
            change = "same" if label == latest_label else f"now_{latest_label}"
        expected.append(
            dict(
                zip(
                    audit_df.columns,
                    [row["app_id"], *as_of_decision, latest_probability, change],
                )
            )
        )
    support.assert_same_rows(collect_rows(audit_df), expected)
    assert {row["change"] for row in expected} == {
        "no_model",
        "same",
        "now_bad",
        "now_good",
    }


@pytest.mark.parametrize(
    ("written", "age"),
    [("41.0", 41), ("4.1e1", 41), ('"41.00"', 41), ("41.00000000000000001", None)]
    + [('"41.000000000000000000000000000000000000000001"', None)],
)
def test_integer_field_rejects_fraction_below_double_precision(
    spark, tmp_path, written, age
):
    body = json.dumps(APPLICANT).replace('"age": 41', f'"age": {written}')
    request = {"request_id": 1, "endpoint": "/predict", "body": body}
    parsed_df = serving.parse_requests(
        spark, make_data_folder(tmp_path, score_requests=[request])
    )
    assert [row.age for row in parsed_df.collect()] == ([age] if age else [])
