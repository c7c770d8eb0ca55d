import math
from datetime import datetime

import pytest

from riskloom.runtime import build_session
from tests.support import APPLICANT, make_data_folder, read_rows, sample_folder

# Synthetic invalid and edge-case values.
EDGE_CASE_VALUES = [
    {"credit_amount": math.nan},
    {"credit_amount": math.inf},
    {"credit_amount": -math.inf, "duration": 0},
    {"credit_amount": 0.0, "age": 0},
    {"credit_amount": 1e9},
    {"duration": -3, "age": 101, "installment_rate": 5},
    {"age": 18, "purpose": ""},
    {"age": 100, "purpose": 'it\'s \\ "odd"; ${x} --'},
    {"job": "\U0001f600"},
    {"job": "Ａ172"},
    {"job": " A172", "housing": "a151"},
    dict.fromkeys(APPLICANT),
]


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small():
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium():
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def registry(small):
    return {name: read_rows(small, name) for name in ("model_versions", "model_trees")}


def _make_edge_case_applications(first_id, timestamp):
    timestamps = {"applied_at": timestamp, "received_at": timestamp}
    return [
        APPLICANT
        | overrides
        | timestamps
        | {"app_id": first_id - i, "branch_id": -1, "target": i % 3}
        for i, overrides in enumerate(EDGE_CASE_VALUES)
    ]


@pytest.fixture(scope="session")
def awkward(spark, small, tmp_path_factory):
    """The small dataset with a short history, edge cases, and hot keys on a third of the rows."""
    history = read_rows(small, "applications")[:900] + _make_edge_case_applications(
        -1, datetime(2023, 5, 1)
    )
    *edge_cases, null_row = _make_edge_case_applications(
        -100, datetime(2024, 2, 29, 23, 59, 59, 999999)
    )
    also_in_history = edge_cases[4] | {"app_id": history[0]["app_id"]}
    edge_cases += [null_row | {"applied_at": datetime(2025, 3, 1)}, also_in_history]
    june = datetime(2024, 6, 1)
    reports = [
        {
            "outcome_id": -3 * i - n,
            "app_id": row["app_id"],
            "outcome": code,
            "reported_at": timestamp,
        }
        for i, row in enumerate(edge_cases)
        for n, (code, timestamp) in enumerate(
            [(1, june), (2, june.replace(day=1 + i % 2)), (9, june.replace(year=2025))]
        )
    ]
    tables = {
        "arrivals": read_rows(small, "arrivals") + edge_cases,
        "outcomes": read_rows(small, "outcomes") + reports,
        "score_requests": read_rows(small, "score_requests"),
        "run_metrics": read_rows(small, "run_metrics"),
    }
    tables = {name: rows + rows[:1] * (len(rows) // 2) for name, rows in tables.items()}
    scores = read_rows(small, "holdout_scores")
    runs = read_rows(small, "runs")
    return make_data_folder(
        tmp_path_factory.mktemp("awkward"),
        small,
        applications=history,
        holdout_scores=[
            row if i % 3 else row | {"case_id": 0} for i, row in enumerate(scores)
        ],
        runs=[
            row if i % 3 else row | {"experiment_id": 0} for i, row in enumerate(runs)
        ],
        **tables,
    )
