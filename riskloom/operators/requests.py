"""Validation and scoring of JSON requests containing one applicant or a batch.

Validation is row-level, so it needs no shuffle and works on streaming DataFrames.
"""

from pyspark.sql import DataFrame

from riskloom.functions.applicant import FIELD_TYPES, FIELDS, is_out_of_range, is_valid
from riskloom.functions.decisions import DECISION_COLUMNS
from riskloom.functions.sql import aggregate, array, with_column_computed_once
from riskloom.functions.strict_json import (
    exact_int,
    json_number,
    json_string,
    with_parsed_json,
)
from riskloom.model import Model
from riskloom.operators.scoring import with_decision

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"
MAX_BATCH_SIZE = 500

# HTTP response status codes.
STATUS_ACCEPTED = 200
STATUS_TOO_LARGE = 400
STATUS_INVALID = 422

_IS_SINGLE = f"endpoint = '{SINGLE_ENDPOINT}'"
_ENTRY_TYPE = f"struct<{', '.join(f'{field}: variant' for field in FIELDS)}>"

# A request's entries with their raw values. Entries that are not JSON objects become null.
_ENTRIES = (
    f"IF({_IS_SINGLE}, array(try_cast(document AS {_ENTRY_TYPE})), "
    f"try_variant_get(document, '$.applicants', 'array<{_ENTRY_TYPE}>'))"
)


def _transform_entries_expr(entries_expr: str, field_exprs: list[str]) -> str:
    return f"transform({entries_expr}, entry -> IF(entry IS NULL, NULL, struct({', '.join(field_exprs)})))"


def _typed_applicants_expr() -> str:
    """Build an expression that casts entry fields, using null for missing or wrongly typed values."""
    parse_exprs, cast_exprs = [], []
    for field, data_type in FIELD_TYPES.items():
        value = f"entry.{field}"
        parsed_value = (
            json_string(value)
            if data_type == "string"
            else json_number(value, allow_quoted=True)
        )
        parse_exprs.append(f"{parsed_value} AS {field}")
        if data_type == "int":
            parse_exprs.append(f"{value} AS {field}_written")
            value = exact_int(value, f"{value}_written")
        cast_exprs.append(f"{value} AS {field}")
    return _transform_entries_expr(
        _transform_entries_expr(_ENTRIES, parse_exprs), cast_exprs
    )


def _error_struct_expr(position: str, field: str, error: str) -> str:
    return f"named_struct('position', {position}, 'field', '{field}', 'error', {error})"


def _entry_errors_expr() -> str:
    """Build an expression listing validation errors for the applicant ``entry`` at index ``place``."""
    field_checks = []
    for field in FIELDS:
        value = f"applicants[place].{field}"
        error = (
            f"CASE WHEN entry.{field} IS NULL THEN 'missing' WHEN {value} IS NULL THEN 'type' "
            f"WHEN {is_out_of_range(field, value)} THEN 'range' END"
        )
        field_checks.append(_error_struct_expr("place", field, error))
    non_object_error = _error_struct_expr("place", "applicant", "'type'")
    field_errors = (
        f"filter({array(field_checks)}, verdict -> verdict.error IS NOT NULL)"
    )
    return f"IF(entry IS NULL, array({non_object_error}), {field_errors})"


def with_request_validation(requests_df: DataFrame) -> DataFrame:
    """Validate requests to known endpoints, adding ``status`` and either ``applicants`` or ``faults``.

    One invalid applicant fails the whole batch. This takes precedence over the batch size limit.
    """
    supported_df = requests_df.where(
        f"endpoint IN ('{SINGLE_ENDPOINT}', '{BATCH_ENDPOINT}')"
    )
    is_malformed = (
        f"(applicants IS NULL OR {_IS_SINGLE} AND get(applicants, 0) IS NULL)"
    )
    status_expr = (
        f"CASE WHEN {is_malformed} OR exists(applicants, a -> NOT {is_valid('a.')}) THEN {STATUS_INVALID} "
        f"WHEN size(applicants) > {MAX_BATCH_SIZE} THEN {STATUS_TOO_LARGE} ELSE {STATUS_ACCEPTED} END"
    )
    size_error, malformed_error = (
        _error_struct_expr("-1", "body", error)
        for error in ("'too_many'", "'malformed'")
    )
    typed_df = with_column_computed_once(
        with_parsed_json(supported_df), "applicants", _typed_applicants_expr()
    )
    return with_column_computed_once(typed_df, "status", status_expr).selectExpr(
        "* EXCEPT (body, document, applicants)",
        f"IF(status = {STATUS_ACCEPTED}, applicants, NULL) AS applicants",
        f"CASE WHEN status = {STATUS_ACCEPTED} THEN NULL WHEN status = {STATUS_TOO_LARGE} THEN array({size_error}) "
        f"WHEN {is_malformed} THEN array({malformed_error}) "
        f"ELSE flatten(transform({_ENTRIES}, (entry, place) -> {_entry_errors_expr()})) END AS faults",
    )


def _explode_applicants(validated_df: DataFrame) -> DataFrame:
    """Explode to one row per accepted applicant; requests with none get one row with a null position."""
    request_cols = ("request_id", "received_at", "status", "faults")
    exploded_df = validated_df.selectExpr(
        *request_cols, "posexplode_outer(applicants) AS (position, applicant)"
    )
    return exploded_df.selectExpr(*request_cols, "position", "applicant.*")


def accepted_applicants(validated_df: DataFrame) -> DataFrame:
    """Return the applicants of accepted requests as typed rows, with their position in the request."""
    accepted_df = _explode_applicants(validated_df).where("position IS NOT NULL")
    return accepted_df.selectExpr("request_id", "position", "received_at", *FIELDS)


def rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return rejected requests with their status and validation errors."""
    return validated_df.where(f"status != {STATUS_ACCEPTED}").select(
        "request_id", "status", "faults"
    )


def build_responses(
    validated_df: DataFrame, model: Model, threshold: float
) -> DataFrame:
    """Build a response per request: ``status`` plus either ``faults`` or ``total`` and ``predictions``.

    Requests must be deduplicated. Only decisions are shuffled, and the batch size limit bounds
    each request's group.
    """
    decisions_df = with_decision(
        _explode_applicants(validated_df),
        model,
        threshold,
        only_if="position IS NOT NULL",
    )
    indexed_decision = (
        f"struct(position, struct({', '.join(DECISION_COLUMNS)}) AS decision)"
    )
    responses_df = aggregate(
        decisions_df,
        ["request_id", "status", "faults"],
        f"sort_array(collect_list(IF(position IS NULL, NULL, {indexed_decision}))) AS placed",
    )
    return responses_df.selectExpr(
        "request_id",
        "status",
        "faults",
        f"IF(status = {STATUS_ACCEPTED}, size(placed), NULL) AS total",
        f"IF(status = {STATUS_ACCEPTED}, placed.decision, NULL) AS predictions",
    )
