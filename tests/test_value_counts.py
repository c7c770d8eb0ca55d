"""Check that value counts and their running totals do not shuffle redundant, derivable columns."""

import math
import re

from riskloom.operators import drift
from riskloom.operators.values import count_values
from riskloom.plans.drift import drift_by_branch
from riskloom.runtime import create_small_dataframe
from tests.support import assert_returns

SCHEMA = "branch_id bigint, job string, credit_amount double"


def get_shuffled_columns(df, capsys):
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


def compute_value_counts(spark, *datasets):
    dfs = (create_small_dataframe(spark, rows, SCHEMA) for rows in datasets)
    return count_values(*dfs, ["job", "credit_amount"], ["branch_id"])


def test_field_names_are_not_shuffled(spark, capsys):
    columns = get_shuffled_columns(
        compute_value_counts(spark, [(1, "A171", 1.0)], [(1, "A172", 2.0)]), capsys
    )
    assert "level" in columns and "field" not in columns


def test_running_totals_shuffle_numeric_values_in_single_column(spark, small, capsys):
    columns = get_shuffled_columns(drift_by_branch(spark, small), capsys)
    assert columns & {"place", "value", "mass"} == {"place"}


def test_counts_null_keys_missing_values_and_duplicates(spark):
    counts_df = compute_value_counts(
        spark, [(None, "", 0.0), (None, "", -0.0)], [(None, None, None)]
    )
    assert counts_df.columns == [
        "branch_id",
        "field",
        "value",
        "level",
        "n_reference",
        "n_current",
    ]
    expected = [
        (None, "job", None, "", 2, 0),
        (None, "job", None, None, 0, 1),
        (None, "credit_amount", 0.0, None, 2, 0),
        (None, "credit_amount", None, None, 0, 1),
    ]
    assert_returns(counts_df, expected)


def test_numeric_strings_stay_categorical_and_non_finite_values_are_dropped(spark):
    baseline_rows = [(None, "1", 1.0), (None, "", 3.0), (None, None, math.nan)]
    counts_df = compute_value_counts(
        spark, baseline_rows, [(None, "1", 3.0), (None, "1", math.inf), (7, "1", 1.0)]
    )
    stats_df = drift.two_sample_statistics(counts_df, ["branch_id"])
    assert_returns(
        stats_df.select("branch_id", "field", "is_numeric", "n_current", "wasserstein"),
        [(None, "job", False, 2, 0.0), (None, "credit_amount", True, 1, 1.0)],
    )
