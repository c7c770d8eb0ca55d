"""Applicant schema, validation rules and derived fields."""

import math
import sys

from riskloom.functions.sql import array, finite_or_null, number

# Applicant fields and their types, in the column order of the raw files.
FIELD_TYPES = {
    "checking_account": "string",
    "duration": "int",
    "credit_history": "string",
    "purpose": "string",
    "credit_amount": "double",
    "savings_account": "string",
    "employment_since": "string",
    "installment_rate": "int",
    "personal_status": "string",
    "other_debtors": "string",
    "residence_since": "int",
    "property": "string",
    "age": "int",
    "other_installments": "string",
    "housing": "string",
    "existing_credits": "int",
    "job": "string",
    "num_dependents": "int",
    "telephone": "string",
    "foreign_worker": "string",
}

# Inclusive (min, max) bounds per numeric field. The credit amount must be positive and finite.
RANGES = {
    "duration": (1, None),
    "credit_amount": (math.ulp(0.0), sys.float_info.max),
    "installment_rate": (1, 4),
    "residence_since": (1, 4),
    "age": (18, 100),
    "existing_credits": (1, None),
    "num_dependents": (0, None),
}

# Inclusive (min, max) bounds per age group.
AGE_GROUPS = {
    "young": (1, 25),
    "adult": (26, 35),
    "middle": (36, 50),
    "senior": (51, 100),
}

FIELDS = tuple(FIELD_TYPES)
FIELDS_SCHEMA = ", ".join(f"{field} {dtype}" for field, dtype in FIELD_TYPES.items())
NUMERIC_FIELDS = tuple(RANGES)
CATEGORICAL_FIELDS = tuple(field for field in FIELDS if field not in RANGES)
NUMERIC_FEATURES = (*NUMERIC_FIELDS, "credit_per_month")
CATEGORICAL_FEATURES = (*CATEGORICAL_FIELDS, "age_group")

IS_LABELLED = "target IN (0, 1)"

_AGE_CASES = " ".join(
    f"WHEN age BETWEEN {min_age} AND {max_age} THEN '{group}'"
    for group, (min_age, max_age) in AGE_GROUPS.items()
)
DERIVED_FIELDS = {
    "credit_per_month": f"({finite_or_null('credit_amount')} / IF(duration < 1, 1, duration))",
    "age_group": f"(CASE {_AGE_CASES} END)",
}


def field_expr(field: str) -> str:
    """Return the SQL expression for a stored or derived field."""
    return DERIVED_FIELDS.get(field) or f"`{field.replace('`', '``')}`"


def is_missing(field: str) -> str:
    """Build a predicate that is true if the field is null or NaN."""
    if FIELD_TYPES[field] == "double":
        return f"({field} IS NULL OR isnan({field}))"
    return f"({field} IS NULL)"


def _bound_literal(value: float) -> str:
    return str(value) if isinstance(value, int) else number(value)


def is_below_range(field: str, value: str | None = None) -> str:
    """Build a predicate for ``value`` (default: the field) being below the field's minimum."""
    return f"({value or field} < {_bound_literal(RANGES[field][0])})"


def is_above_range(field: str, value: str | None = None) -> str:
    """Build a predicate for ``value`` (default: the field) being above the field's maximum.

    NaN compares greater than any maximum.
    """
    upper_bound = RANGES[field][1]
    return (
        "false"
        if upper_bound is None
        else f"({value or field} > {_bound_literal(upper_bound)})"
    )


def is_out_of_range(field: str, value: str | None = None) -> str:
    """Build a predicate for out-of-range values. Always false for categorical fields."""
    if field not in RANGES:
        return "false"
    return f"({is_below_range(field, value)} OR {is_above_range(field, value)})"


def is_valid(prefix: str = "") -> str:
    """Build a predicate that is true if all applicant fields are present and in range.

    It never evaluates to null and can be pushed down to Parquet scans.
    """
    not_null_checks = [f"{prefix}{field} IS NOT NULL" for field in FIELDS]
    range_checks = [
        f"NOT {is_out_of_range(field, prefix + field)}" for field in NUMERIC_FIELDS
    ]
    return f"({' AND '.join(not_null_checks + range_checks)})"


def validation_errors() -> str:
    """Build a sorted SQL array of an applicant's ``field:missing`` and ``field:range`` errors."""
    errors = array(
        f"CASE WHEN {is_missing(field)} THEN '{field}:missing' "
        f"WHEN {is_out_of_range(field)} THEN '{field}:range' END"
        for field in sorted(FIELDS)
    )
    return f"array_compact({errors})"


def count_missing_fields() -> str:
    """Build an expression that counts an applicant's missing fields."""
    return f"({' + '.join(f'int({is_missing(field)})' for field in FIELDS)})"
