"""Long-format helpers that aggregate all fields of a table in one scan and one shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.applicant import CATEGORICAL_FEATURES, field_expr
from riskloom.functions.sql import aggregate, array, finite_or_null, string_literals

# The two sides of a comparison: the training baseline and production.
SIDES = ("reference", "current")
SIDE_COUNTS = tuple(f"count_if(side = '{side}') AS n_{side}" for side in SIDES)

VALUE_KEY_COLUMNS = ("field", "value", "level")
IS_USABLE = f"(level IS NOT NULL OR {finite_or_null('value')} IS NOT NULL)"


def _pack_numeric_fields(
    df: DataFrame, keep_cols: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    numeric_exprs = (
        f"double({field_expr(f)})" for f in fields if f not in CATEGORICAL_FEATURES
    )
    categorical_exprs = (
        f"{field_expr(f)} AS _{f}" for f in fields if f in CATEGORICAL_FEATURES
    )
    return df.selectExpr(
        *keep_cols,
        f"CAST({array(numeric_exprs)} AS array<double>) AS _numbers",
        *categorical_exprs,
    )


def _sort_numeric_first(fields: Sequence[str]) -> list[str]:
    return sorted(fields, key=lambda field: field in CATEGORICAL_FEATURES)


def _field_name_expr(fields: Sequence[str]) -> str:
    return f"array({string_literals(_sort_numeric_first(fields))})[_place] AS field"


def _explode_fields(
    packed_df: DataFrame, fields: Sequence[str], named: bool = True
) -> DataFrame:
    keep_cols = packed_df.columns[: packed_df.columns.index("_numbers")]
    levels = (
        f"_{f}" if f in CATEGORICAL_FEATURES else "string(NULL)"
        for f in _sort_numeric_first(fields)
    )
    return packed_df.selectExpr(
        "*", f"posexplode({array(levels)}) AS (_place, level)"
    ).selectExpr(
        *keep_cols,
        _field_name_expr(fields) if named else "_place",
        "get(_numbers, _place) AS value",
        "level",
    )


def melt(df: DataFrame, keep_cols: Sequence[str], fields: Sequence[str]) -> DataFrame:
    """Unpivot ``fields`` into rows of ``field``, numeric ``value`` and categorical ``level``."""
    return _explode_fields(_pack_numeric_fields(df, keep_cols, fields), fields)


def union_sides(baseline_df: DataFrame, current_df: DataFrame) -> DataFrame:
    """Union two DataFrames with the same columns, tagging each row with its ``side``."""
    tagged_baseline_df, tagged_current_df = (
        df.selectExpr(f"'{side}' AS side", "*")
        for side, df in zip(SIDES, (baseline_df, current_df))
    )
    return tagged_baseline_df.unionByName(tagged_current_df)


def melt_sides(
    baseline_df: DataFrame,
    current_df: DataFrame,
    fields: Sequence[str],
    keep_cols: Sequence[str] = (),
    *,
    named: bool = True,
) -> DataFrame:
    """Union and unpivot both DataFrames, tagging each row with its ``side``.

    If ``named`` is false, the field index ``_place`` is returned instead of ``field``.
    """
    packed_dfs = (
        _pack_numeric_fields(df, keep_cols, fields) for df in (baseline_df, current_df)
    )
    return _explode_fields(union_sides(*packed_dfs), fields, named)


def count_melted_values(melted_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the value counts ``n`` of one melted DataFrame."""
    return aggregate(melted_df, [*keys, *VALUE_KEY_COLUMNS], "count(*) AS n")


def count_values(
    baseline_df: DataFrame,
    current_df: DataFrame,
    fields: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_reference`` and ``n_current`` per field and value, including missing values."""
    # Resolve field names after the aggregation to avoid shuffling a name with every count.
    melted_df = melt_sides(baseline_df, current_df, fields, keys, named=False)
    counts_df = aggregate(melted_df, [*keys, "level", "_place", "value"], *SIDE_COUNTS)
    count_cols = (f"n_{side}" for side in SIDES)
    return counts_df.selectExpr(
        *keys, _field_name_expr(fields), "value", "level", *count_cols
    )


def merge_counts(count_dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Merge count DataFrames by summing all non-key columns per key."""
    sum_exprs = (
        f"sum({name}) AS {name}" for name in count_dfs[0].columns if name not in keys
    )
    return aggregate(reduce(DataFrame.unionByName, count_dfs), keys, *sum_exprs)


def with_totals(
    counts_df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Add ``<column>_total`` per side or field. Low key cardinality allows a broadcast join."""
    if not set(keys) <= {"side", "field"}:
        raise ValueError("Totals can be broadcast only by side and field.")
    totals_df = aggregate(
        counts_df, keys, *(f"sum({name}) AS {name}_total" for name in sum_cols)
    )
    return counts_df.join(F.broadcast(totals_df), list(keys))


def fill_missing_combinations(
    df: DataFrame, zero_fill_cols: Sequence[str] = (), **dimensions: Sequence[str]
) -> DataFrame:
    """Return a row for every combination of values of the key columns in ``dimensions``.

    Added rows have 0 in ``zero_fill_cols`` and null elsewhere. The number of combinations
    bounds the size of ``df``, so it can be broadcast.
    """
    grid_df = df.sparkSession.range(0, 1, 1, 1)
    for name, values in dimensions.items():
        grid_df = grid_df.selectExpr(
            "*", f"explode(array({string_literals(values)})) AS {name}"
        )
    return grid_df.join(F.broadcast(df), list(dimensions), "left").selectExpr(
        *(
            f"coalesce({name}, 0) AS {name}" if name in zero_fill_cols else name
            for name in df.columns
        )
    )
