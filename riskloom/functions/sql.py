"""Helpers for building Spark SQL expression strings.

An expression over twenty fields or fifty features takes one JVM call as a SQL string, whereas
the equivalent tree of ``Column`` objects takes thousands.
"""

import math
import re
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ :/.-]*")


def text(value: str) -> str:
    """Return a string literal, hex-encoded if it has special characters to prevent SQL injection."""
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def number(value: float | None) -> str:
    """Return a full-precision double literal."""
    if value is None:
        return "double(NULL)"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def int_literal(value: int | None) -> str:
    """Return an int literal."""
    return "int(NULL)" if value is None else f"int({value:d})"


def day(value: date | None) -> str:
    """Return a date literal."""
    return "date(NULL)" if value is None else f"DATE'{value.isoformat()}'"


def string_literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals."""
    return ", ".join(map(text, values))


def array(expressions: Iterable[str]) -> str:
    """Build a SQL array from the given expressions."""
    return f"array({', '.join(expressions)})"


def finite_or_null(value: str) -> str:
    """Cast a value to double, replacing NaN and infinity with null."""
    return f"IF(abs(double({value})) < double('inf'), double({value}), NULL)"


def ratio_or_zero(numerator: str, denominator: str) -> str:
    """Build a division that returns 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def month_start(timestamp: str) -> str:
    """Truncate a timestamp to the first day of its calendar month."""
    return f"trunc(date({timestamp}), 'month')"


def stack(rows: Iterable[Sequence[str]], columns: Sequence[str]) -> str:
    """Build a ``stack`` generator that unpivots each input row into the given rows of expressions."""
    rows = [", ".join(row) for row in rows]
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({', '.join(columns)})"


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with grouping keys and aggregates given as SQL strings."""
    return df.groupBy(*map(F.expr, keys)).agg(*map(F.expr, agg_exprs))


def with_column_computed_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add an expensive column via ``explode`` so Spark does not re-evaluate it downstream."""
    return df.selectExpr("*", f"explode(array({expression})) AS {name}")
