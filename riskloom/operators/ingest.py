"""Validate and parse raw application lines: twenty fields and a label, delimited by single spaces."""

from pyspark.sql import DataFrame

from riskloom.functions.applicant import FIELD_TYPES, FIELDS, NUMERIC_FIELDS
from riskloom.functions.sql import aggregate, with_column_computed_once

REJECT_COLUMNS = ("line_id", "file_name", "reason", "n_tokens", "field")
FILE_COUNT_COLUMNS = ("n_lines", "n_rejected", "n_good", "n_bad", "n_unlabelled")

# Empty tokens and NA are parsed as null in any field.
_NULL_TOKENS = "('', 'NA')"
_INTEGER_TOKEN = r"r'^(-?[0-9]+|NA|)\z'"
_DECIMAL_TOKEN = r"r'^(-?[0-9]+(\.[0-9]+)?|NA|)\z'"

# The source files label good credit 1 and bad credit 2.
_TARGET = f"CASE get(tokens, {len(FIELDS)}) WHEN '1' THEN 0 WHEN '2' THEN 1 END"


def _token_expr(field: str) -> str:
    return f"get(tokens, {FIELDS.index(field)})"


def _is_parsable(field: str) -> str:
    token = _token_expr(field)
    if FIELD_TYPES[field] == "double":
        return f"({token} RLIKE {_DECIMAL_TOKEN})"
    in_int_range = f"octet_length({token}) < 10 OR try_cast({token} AS int) IS NOT NULL"
    return f"({token} RLIKE {_INTEGER_TOKEN} AND ({in_int_range}))"


def _cast_tokens(validated_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Select ``passthrough_cols``, then the typed fields and target (null for malformed lines).

    Null tokens are replaced in a single transform. Doing so per field makes the generated method
    too large for the JVM to JIT-compile, so it runs several times slower.
    """
    nullified_tokens = (
        f"transform(tokens, token -> IF(token IN {_NULL_TOKENS}, NULL, token))"
    )
    tokens = f"IF(reason IS NULL, {nullified_tokens}, NULL) AS tokens"
    fields = (
        f"try_cast({_token_expr(name)} AS {dtype}) AS {name}"
        for name, dtype in FIELD_TYPES.items()
    )
    return validated_df.selectExpr("* EXCEPT (tokens)", tokens).selectExpr(
        *passthrough_cols, *fields, f"{_TARGET} AS target"
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Split each line into ``tokens`` and add a rejection ``reason`` if it is malformed."""
    content = (
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), coalesce(line, ''))"
    )
    parse_error_cases = " ".join(
        f"WHEN NOT {_is_parsable(name)} THEN '{name}'" for name in NUMERIC_FIELDS
    )
    expected_tokens = len(FIELDS) + 1
    return (
        with_column_computed_once(lines, "tokens", f"split({content}, ' ')")
        .selectExpr(
            "line_id",
            "file_name",
            "tokens",
            "IF(tokens = array(''), 0, size(tokens)) AS n_tokens",
            f"IF(size(tokens) = {expected_tokens}, CASE {parse_error_cases} END, NULL) AS field",
        )
        .selectExpr(
            "*",
            f"CASE WHEN n_tokens = 0 THEN 'blank' WHEN n_tokens != {expected_tokens} THEN 'token_count' "
            "WHEN field IS NOT NULL THEN 'bad_number' END AS reason",
        )
    )


def parse_valid_lines(validated_df: DataFrame) -> DataFrame:
    """Parse well-formed lines into typed applicant rows with a 0/1 target."""
    return _cast_tokens(validated_df.where("reason IS NULL"), "line_id")


def parse_all_lines(validated_df: DataFrame) -> DataFrame:
    """Return :func:`parse_valid_lines` and :func:`rejected_lines` rows with an ``accepted`` flag."""
    return _cast_tokens(validated_df, "reason IS NULL AS accepted", *REJECT_COLUMNS)


def rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return malformed lines with the first rejection reason that applies."""
    return validated_df.where("reason IS NOT NULL").select(*REJECT_COLUMNS)


def count_lines_by_file(validated_df: DataFrame) -> DataFrame:
    """Count total, rejected, good, bad and unlabelled lines per file."""
    return aggregate(
        validated_df.selectExpr(
            "file_name", "reason IS NULL AS accepted", f"{_TARGET} AS target"
        ),
        ["file_name"],
        "count(*) AS n_lines",
        "count_if(NOT accepted) AS n_rejected",
        "count_if(accepted AND target = 0) AS n_good",
        "count_if(accepted AND target = 1) AS n_bad",
        "count_if(accepted AND target IS NULL) AS n_unlabelled",
    )
