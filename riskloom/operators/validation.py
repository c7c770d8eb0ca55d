"""Input validation and data quality checks for application DataFrames."""

from pyspark.sql import DataFrame

from riskloom.functions.applicant import (
    NUMERIC_FIELDS,
    validation_errors,
    is_above_range,
    is_below_range,
    is_missing,
    is_out_of_range,
    is_valid,
    count_missing_fields,
)
from riskloom.functions.sql import aggregate, stack, text

LATE_AFTER_HOURS = 24

# SQL expressions for each delivered application's contribution to the data quality counters.
QUALITY_COUNTERS = {
    "n_applications": "1",
    "n_late": f"received_at > applied_at + INTERVAL {LATE_AFTER_HOURS} HOURS",
    "n_missing_cells": count_missing_fields(),
    "n_out_of_range": " OR ".join(
        f"NOT {is_missing(field)} AND {is_out_of_range(field)}"
        for field in NUMERIC_FIELDS
    ),
    "n_invalid": f"NOT {is_valid()}",
}


def quarantine(applications: DataFrame) -> DataFrame:
    """Return the invalid applications, with all of their validation errors in ``reasons``."""
    # Parquet statistics ignore NaN, so predicate pushdown could skip those rows without isnan.
    invalid_df = applications.where(f"NOT {is_valid()} OR isnan(credit_amount)")
    return invalid_df.selectExpr("*", f"{validation_errors()} AS reasons")


def count_violations(applications: DataFrame) -> DataFrame:
    """Count the missing, below-range and above-range values of each numeric field."""
    agg_exprs = ["count(*) AS n_rows"]
    for field in NUMERIC_FIELDS:
        agg_exprs += [
            f"count_if({is_missing(field)}) AS {field}_missing",
            f"count_if({is_below_range(field)}) AS {field}_below",
            f"count_if({is_above_range(field)} AND NOT {is_missing(field)}) AS {field}_above",
        ]
    unpivot_expr = stack(
        ((text(f), f"{f}_missing", f"{f}_below", f"{f}_above") for f in NUMERIC_FIELDS),
        ["field", "n_missing", "n_below", "n_above"],
    )
    counts_df = aggregate(applications, [], *agg_exprs).selectExpr(
        "n_rows", unpivot_expr
    )
    return counts_df.selectExpr(
        "field",
        "* EXCEPT (field)",
        "try_divide(n_below + n_above, n_rows - n_missing) AS violation_share",
    )
