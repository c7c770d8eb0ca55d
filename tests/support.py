"""Test data builders, assertion helpers and naive reference implementations of the jobs."""

import math
import os
from collections import Counter, defaultdict
from contextlib import suppress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.definitions import load_definition
from riskloom.model import BoostingSettings
from riskloom.runtime import create_small_dataframe
from riskloom.sources.tables import SCHEMAS, table_path

# A few trees with a high learning rate are enough for tests that don't check model quality.
FAST_BOOSTING_SETTINGS = BoostingSettings(
    n_estimators=12, learning_rate=0.3, max_depth=3
)

# Synthetic applicant record.
APPLICANT = {
    "checking_account": "A12",
    "duration": 18,
    "credit_history": "A34",
    "purpose": "A410",
    "credit_amount": 2750.5,
    "savings_account": "A62",
    "employment_since": "A74",
    "installment_rate": 3,
    "personal_status": "A92",
    "other_debtors": "A101",
    "residence_since": 4,
    "property": "A123",
    "age": 41,
    "other_installments": "A141",
    "housing": "A151",
    "existing_credits": 2,
    "job": "A172",
    "num_dependents": 0,
    "telephone": "A191",
    "foreign_worker": "A201",
}
AGES = range(1, 101)
CATEGORICAL = [field for field, value in APPLICANT.items() if isinstance(value, str)]
NUMERIC = [field for field in APPLICANT if field not in CATEGORICAL]


def sample_folder(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def measure_row_io(spark, action):
    """Run an action and return the number of rows its tasks read, wrote and shuffled."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    row_counts = Counter()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        # In long sessions the status store evicts skipped stages first; they processed no rows.
        with suppress(Py4JJavaError):
            stage = context.statusStore().lastStageAttempt(stage_id)
            row_counts.update(
                read=stage.inputRecords(),
                written=stage.outputRecords(),
                shuffled=stage.shuffleWriteRecords(),
            )
    assert row_counts.total()
    return row_counts


def collect_rows(df):
    return df.toArrow().to_pylist()


def collect_by_key(df, *keys):
    rows = collect_rows(df)
    by_key = {
        tuple(row[k] for k in keys) if len(keys) > 1 else row[keys[0]]: row
        for row in rows
    }
    assert len(by_key) == len(rows), "a key occurs twice"
    return by_key


def make_table_df(spark, name, rows):
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return create_small_dataframe(
        spark, [[row.get(c) for c in columns] for row in rows], SCHEMAS[name]
    )


def read_rows(folder, name):
    return pq.read_table(table_path(folder, name)).to_pylist()


def add_parquet_file(folder, name, rows):
    """Atomically append a Parquet file to a table, so streams never read a partial file."""
    table_dir = Path(table_path(folder, name))
    table_dir.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"part-{part_number}.parquet")


def make_data_folder(folder, source=None, **tables):
    """Write the given tables to a data folder; copy the rest from ``source`` or leave them empty."""
    for name in SCHEMAS.keys() - {"winners"}:
        rows = (
            tables[name]
            if name in tables
            else read_rows(source, name) if source else []
        )
        add_parquet_file(folder, name, rows)
    return str(folder)


def run_sql(folder, statement):
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(table_path(folder, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    result = connection.execute(statement)
    columns = [column[0] for column in result.description]
    return [dict(zip(columns, row)) for row in result.fetchall()]


def _mask_float(value):
    if isinstance(value, dict):
        return [_mask_float(item) for item in value.values()]
    if isinstance(value, list):
        return [_mask_float(item) for item in value]
    return None if isinstance(value, float) else value


def _is_close(actual, expected):
    if isinstance(expected, dict) and isinstance(actual, dict):
        return _is_close(*([*row, *row.values()] for row in (actual, expected)))
    if isinstance(expected, list) and isinstance(actual, list):
        return len(actual) == len(expected) and all(map(_is_close, actual, expected))
    if isinstance(expected, float) and isinstance(actual, float):
        return math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-11)
    return type(actual) is type(expected) and actual == expected


def assert_same_rows(actual, expected):
    """Assert equal columns, types and values, ignoring row order and floating-point error."""
    assert len(actual) == len(expected)
    actual, expected = (
        sorted(rows, key=lambda row: repr(_mask_float(row)))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_returns(df, expected):
    """Assert that the DataFrame has exactly the expected rows, given as values in column order."""
    native_rows = (
        [v.item() if isinstance(v, np.generic) else v for v in row] for row in expected
    )
    rows = [dict(zip(df.columns, row, strict=True)) for row in native_rows]
    assert rows
    assert_same_rows(collect_rows(df), rows)


def assert_same_model(actual, expected):
    """Assert that two models have equal inputs and trees, within floating-point tolerance."""
    for actual_item, expected_item in zip(
        actual.inputs + actual.trees, expected.inputs + expected.trees, strict=True
    ):
        assert _is_close(
            list(actual_item), list(expected_item)
        ), f"{actual_item} != {expected_item}"


def assert_matches_definition(df, name, folder):
    assert_same_rows(collect_rows(df), run_sql(folder, load_definition(name)))


def is_valid(row):
    return (
        all(row[field] is not None for field in APPLICANT)
        and 0 < row["credit_amount"] < math.inf
        and 18 <= row["age"] <= 100
        and {row["installment_rate"], row["residence_since"]} <= {1, 2, 3, 4}
        and min(row["duration"], row["existing_credits"], row["num_dependents"] + 1)
        >= 1
    )


def load_training_rows(folder):
    return [
        r
        for r in read_rows(folder, "applications")
        if is_valid(r) and r["target"] in (0, 1)
    ]


def load_valid_arrivals(folder):
    return {
        row["app_id"]: row for row in read_rows(folder, "arrivals") if is_valid(row)
    }


def load_baseline_and_current(folder, labelled=False):
    """Return baseline and deduplicated production rows by dataset, optionally labelled rows only."""
    history = read_rows(folder, "applications")
    arrivals = list(
        {row["app_id"]: row for row in read_rows(folder, "arrivals")}.values()
    )
    if labelled:
        labels = reported_labels(read_rows(folder, "outcomes"))
        history = [row for row in history if row["target"] in (0, 1)]
        arrivals = [
            r | {"target": labels[r["app_id"]]}
            for r in arrivals
            if r["app_id"] in labels
        ]
    return {"reference": history, "current": arrivals}


def get_field_value(row, field):
    """Return a stored or derived field of an unvalidated row, or None if null, NaN or infinite."""
    if field == "age_group":
        return (
            with_derived_features(APPLICANT | {"age": row["age"]})[field]
            if row["age"] in AGES
            else None
        )
    if field == "credit_per_month":
        operands = get_field_value(row, "credit_amount"), row["duration"]
        return None if None in operands else operands[0] / max(operands[1], 1)
    return (
        row[field]
        if not isinstance(row[field], float) or math.isfinite(row[field])
        else None
    )


def get_field_values(rows, field):
    return [value for row in rows if (value := get_field_value(row, field)) is not None]


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row) if callable(key) else row[key]].append(row)
    return groups


def month_of(row):
    return row["applied_at"].date().replace(day=1)


def reported_labels(outcomes):
    ordered = sorted(outcomes, key=lambda row: (row["reported_at"], row["outcome_id"]))
    return {
        row["app_id"]: row["outcome"] - 1 for row in ordered if row["outcome"] in (1, 2)
    }


def with_derived_features(row):
    group = ("young", "adult", "middle", "senior")[
        sum(row["age"] > bound for bound in (25, 35, 50))
    ]
    return row | {
        "credit_per_month": row["credit_amount"] / row["duration"],
        "age_group": group,
    }


def input_values(inputs, row):
    row = with_derived_features(row)
    return [
        (
            (row[i.field] - i.mean) / i.scale
            if i.level is None
            else float(row[i.field] == i.level)
        )
        for i in inputs
    ]


def find_leaf(tree, values):
    node = 0
    while tree.leaf[node] is None:
        below_threshold = values[tree.feature[node]] < tree.threshold[node]
        node = tree.yes_node[node] if below_threshold else tree.no_node[node]
    return node


def reference_margin(model, values):
    linear = sum(item.weight * value for item, value in zip(model.inputs, values))
    return (
        model.intercept
        + linear
        + sum(tree.leaf[find_leaf(tree, values)] for tree in model.trees)
    )


def reference_probability(model, row):
    return 1 / (1 + math.exp(-reference_margin(model, input_values(model.inputs, row))))


def compute_roc_auc(rows):
    """Compute ROC AUC as the fraction of correctly ranked bad-good pairs, counting ties as half."""
    good, bad = (
        np.array([r["probability"] for r in rows if r["target"] == t]) for t in (0, 1)
    )
    if not (len(good) and len(bad)):
        return None
    return float(np.sign(bad[:, None] - good).mean() + 1) / 2
