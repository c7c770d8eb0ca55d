"""Strict JSON parsing using Spark's VARIANT type, which preserves each value's JSON type."""

from pyspark.sql import DataFrame

from riskloom.functions.sql import with_column_computed_once

PLAIN_DECIMAL = r"r'^-?[0-9]+(\.[0-9]+)?\z'"
_HAS_FRACTION = r"r'\.0*[1-9][0-9]*\z'"


def with_parsed_json(df: DataFrame, json_col: str = "body") -> DataFrame:
    """Parse ``json_col`` into a ``document`` variant, null unless it is exactly one JSON value.

    Enables ``spark.sql.variant.allowDuplicateKeys`` on the session; duplicate keys keep the last value.
    The parser ignores trailing content, so the input is wrapped in a two-element array with
    its own hash as a sentinel, which trailing content cannot forge.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped_json = f"concat('[', {json_col}, ',', string(xxhash64({json_col})), ']')"
    parsed_df = with_column_computed_once(
        df, "_parts", f"try_cast(try_parse_json({wrapped_json}) AS array<variant>)"
    )
    is_valid = f"size(_parts) = 2 AND try_cast(get(_parts, 1) AS bigint) = xxhash64({json_col})"
    return parsed_df.selectExpr(
        "* EXCEPT (_parts)", f"IF({is_valid}, get(_parts, 0), NULL) AS document"
    )


def json_string(variant: str) -> str:
    """Cast a variant to string if it is a JSON string, otherwise return null."""
    return f"IF(schema_of_variant({variant}) = 'STRING', try_cast({variant} AS string), NULL)"


def json_boolean(variant: str) -> str:
    """Cast a variant to boolean if it is a JSON boolean, otherwise return null."""
    return f"IF(schema_of_variant({variant}) = 'BOOLEAN', try_cast({variant} AS boolean), NULL)"


def json_number(variant: str, allow_quoted: bool = False) -> str:
    """Cast a variant to double if it is a JSON number or, if allowed, a quoted plain decimal."""
    is_numeric = f"schema_of_variant({variant}) NOT IN ('STRING', 'BOOLEAN')"
    if allow_quoted:
        is_numeric += f" OR try_cast({variant} AS string) RLIKE {PLAIN_DECIMAL}"
    return f"IF({is_numeric}, try_cast({variant} AS double), NULL)"


def exact_int(double_expr: str, variant: str) -> str:
    """Cast a variant's double value to int if it is an exact 32-bit integer, otherwise return null.

    The variant's original digits are also checked, since a double can lose a tiny fractional part.
    """
    is_integer = f"{double_expr} = try_cast({double_expr} AS int)"
    has_fraction = f"try_cast({variant} AS string) RLIKE {_HAS_FRACTION}"
    has_no_fraction = f"schema_of_variant({variant}) = 'BIGINT' OR NOT {has_fraction}"
    return f"IF({is_integer} AND ({has_no_fraction}), try_cast({double_expr} AS int), NULL)"


def json_integer(variant: str) -> str:
    """Cast a variant to int if it is an integral JSON number within 32 bits, otherwise return null."""
    return exact_int(json_number(variant), variant)
