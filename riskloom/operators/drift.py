"""Distances and statistical tests comparing each field's baseline and production distributions.

All statistics derive from value counts (``field``, ``value`` or ``level``, ``n_reference``,
``n_current``). These allow map-side aggregation, and one pass over them gives exact results.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.functions.gaps import PARTIAL_STATS_SCHEMA, compute_monthly_partial_stats
from riskloom.functions.sql import aggregate, day, number, stack, text
from riskloom.functions.tails import p_value
from riskloom.model import INPUT_SCHEMA, InputFeature
from riskloom.operators.ordered import (
    RangePartitions,
    partition_into_ranges,
    running_totals,
)
from riskloom.operators.values import (
    VALUE_KEY_COLUMNS,
    IS_USABLE,
    SIDES,
    count_values,
    fill_missing_combinations,
    with_totals,
)
from riskloom.runtime import materialize, create_small_dataframe

# Drift detection uses a p-value for fields with up to this many baseline values, else a distance.
SMALL_BASELINE_MAX_ROWS = 1_000
SIGNIFICANCE_LEVEL = 0.05
DRIFT_DISTANCE_THRESHOLD = 0.1
# A numeric field with up to this many distinct values is treated as categorical.
MAX_DISCRETE_CARDINALITY = 5
MIN_STDDEV = 0.001

MONTHS_SIDE_BY_SIDE = 24

IS_CONTINUOUS = f"(is_numeric AND n_levels > {MAX_DISCRETE_CARDINALITY})"
_IS_SIGNIFICANT = f"(p_value < {number(SIGNIFICANCE_LEVEL)})"


def exceeds_drift_threshold(distance: str) -> str:
    """Return a SQL predicate that is true when ``distance`` reaches the drift threshold."""
    return f"({distance} >= {number(DRIFT_DISTANCE_THRESHOLD)})"


def js_divergence_term(p: str, q: str) -> str:
    """Return SQL for the Jensen-Shannon divergence term of a value with shares ``p`` and ``q``."""
    kl_terms = (f"IF({s} > 0, {s} * ln(2 * {s} / ({p} + {q})), 0D)" for s in (p, q))
    return f"(({' + '.join(kl_terms)}) / 2)"


def z_score(successes_a: str, size_a: str, successes_b: str, size_b: str) -> str:
    """Return SQL for the pooled two-proportion z-score of b vs. a; 0 if all or no rows succeed."""
    pooled = f"(({successes_a} + {successes_b}) / ({size_a} + {size_b}))"
    std_error = f"sqrt({pooled} * (1 - {pooled}) * (1 / {size_a} + 1 / {size_b}))"
    return f"coalesce(try_divide({successes_b} / {size_b} - {successes_a} / {size_a}, {std_error}), 0D)"


_LEVEL_Z = z_score("n_reference", "n_reference_total", "n_current", "n_current_total")
_HAS_BOTH_SIDES = "n_reference_total > 0 AND n_current_total > 0"

# Categorical levels need no order; hashing spreads high-cardinality fields across range partitions.
_SORT_KEY_EXPR = "coalesce(value, double(xxhash64(level))) AS place"


def _cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str], current_cols: Sequence[str]
) -> DataFrame:
    keyed_df = counts.where(IS_USABLE).selectExpr(
        "* EXCEPT (value, level)", "value IS NULL AS is_code", _SORT_KEY_EXPR
    )
    # Recover numeric values from the sort key to avoid shuffling both columns.
    value_expr = "IF(is_code, NULL, place)"
    derived_exprs = [f"{value_expr} AS value", f"{value_expr} * n_reference AS mass"]
    return running_totals(
        keyed_df,
        group_cols,
        "place",
        ["n_reference", "mass", *current_cols],
        derived_exprs,
    )


def _compute_cdf_steps(cumulative_df: DataFrame) -> DataFrame:
    """Add the ``gap`` between the empirical CDFs, and each value's ``area`` and ``variance``."""
    gap = "abs(n_reference_before / n_reference_total - n_current_before / n_current_total)"
    centred = "(value - mass_total / n_reference_total)"
    return cumulative_df.where(_HAS_BOTH_SIDES).selectExpr(
        "*",
        "value IS NOT NULL AS is_numeric",
        "1L AS n_values",
        f"{gap} AS gap",
        f"{gap} * (value - previous) AS area",
        f"n_reference / n_reference_total * {centred} * {centred} AS variance",
    )


def _aggregate_cdf_steps(steps: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate CDF steps, each representing ``n_values`` values with the same counts."""
    proportions_df = steps.selectExpr(
        "*", "n_reference / n_reference_total AS p", "n_current / n_current_total AS q"
    )
    stddev = f"greatest(sqrt(sum(variance)), {number(MIN_STDDEV)})"
    chi_square_term = "n_values * (n_current_total * (q - p) * (q - p) / p)"
    return aggregate(
        proportions_df,
        group_cols,
        "sum(n_values * n_reference) AS n_reference",
        "sum(n_values * n_current) AS n_current",
        "any(is_numeric) AS is_numeric",
        "sum(IF(p + q > 0, n_values, 0)) AS n_levels",
        "sum(IF(p = 0 AND q > 0, n_values, 0)) AS n_new",
        "max(gap) AS ks",
        f"coalesce(sum(area), 0D) / {stddev} AS wasserstein",
        f"sqrt(greatest(sum(n_values * {js_divergence_term('p', 'q')}), 0D)) AS jensen_shannon",
        f"sum(CASE WHEN p > 0 THEN {chi_square_term} WHEN q > 0 THEN double('inf') END) AS chi_square",
        f"max(abs({_LEVEL_Z})) AS z",
    )


def two_sample_statistics(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute all drift statistics for each group and field with usable values in both samples.

    ``wasserstein`` is normalised by the baseline's standard deviation. Neither it nor ``ks`` is
    meaningful for categorical fields.
    """
    group_cols = [*keys, "field"]
    return _aggregate_cdf_steps(
        _compute_cdf_steps(_cumulative_counts(counts, group_cols, ["n_current"])),
        group_cols,
    )


def _with_p_value(statistics: DataFrame, test_expr: str) -> DataFrame:
    """Add the ``p_value`` of the test named by ``test_expr``, or null for any other name."""
    statistic = (
        f"CASE {test_expr} "
        "WHEN 'ks' THEN ks * sqrt(n_reference / (n_reference + n_current) * n_current) "
        "WHEN 'chi_square' THEN chi_square WHEN 'z' THEN z END"
    )
    return statistics.withColumn(
        "p_value", p_value(test_expr, statistic, "n_levels - 1")
    )


def detect_drift_by_test(statistics: DataFrame, test: str) -> DataFrame:
    """Add ``p_value`` and ``drifted`` using the 'ks', 'chi_square' or 'z' test."""
    return _with_p_value(statistics, text(test)).selectExpr(
        "*", f"{_IS_SIGNIFICANT} AS drifted"
    )


def detect_drift_by_distance(
    statistics: DataFrame, is_continuous: str = IS_CONTINUOUS
) -> DataFrame:
    """Add ``method``, ``score`` and ``drifted`` using a distance, regardless of sample size."""
    return statistics.selectExpr(
        "*",
        f"IF({is_continuous}, 'wasserstein', 'jensen_shannon') AS method",
        f"IF({is_continuous}, wasserstein, jensen_shannon) AS score",
    ).selectExpr("*", f"{exceeds_drift_threshold('score')} AS drifted")


def detect_drift(statistics: DataFrame) -> DataFrame:
    """Add ``method``, ``score`` and ``drifted``, choosing the method by sample size and field type.

    Large baselines use a distance, since a p-value would flag even negligible differences.
    """
    method = (
        f"CASE WHEN n_reference > {SMALL_BASELINE_MAX_ROWS} "
        f"THEN IF({IS_CONTINUOUS}, 'wasserstein', 'jensen_shannon') "
        f"WHEN {IS_CONTINUOUS} THEN 'ks' WHEN n_levels > 2 THEN 'chi_square' ELSE 'z' END"
    )
    distance = f"IF({IS_CONTINUOUS}, wasserstein, jensen_shannon)"
    return _with_p_value(
        statistics.selectExpr("*", f"{method} AS method"), "method"
    ).selectExpr(
        "*",
        f"coalesce(p_value, {distance}) AS score",
        f"coalesce({_IS_SIGNIFICANT}, {exceeds_drift_threshold(distance)}) AS drifted",
    )


def detect_field_drift(counts: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Run :func:`detect_drift` per field. A field is not flagged if either sample has no values."""
    drift_df = detect_drift(two_sample_statistics(counts)).select(
        "field", "method", "score", "drifted"
    )
    return fill_missing_combinations(drift_df, field=fields).fillna({"drifted": False})


def level_tests(counts: DataFrame) -> DataFrame:
    """Run a two-proportion z-test for every level of every categorical field."""
    levels_df = with_totals(
        counts.where(IS_USABLE), ["field"], ["n_reference", "n_current"]
    )
    return (
        levels_df.where(_HAS_BOTH_SIDES)
        .selectExpr(
            "field",
            "level",
            "n_reference / n_reference_total AS reference_share",
            "n_current / n_current_total AS current_share",
            f"{_LEVEL_Z} AS z",
        )
        .withColumn("p_value", p_value("'z'", "z"))
        .selectExpr("*", f"{_IS_SIGNIFICANT} AS drifted")
    )


def count_input_values(
    baseline: DataFrame, current: DataFrame, inputs: Sequence[InputFeature]
) -> DataFrame:
    """Return value counts for a model's inputs, with the feature name as ``field``.

    Raw fields are counted first, so only the counts are encoded rather than every row.
    """
    fields = list(dict.fromkeys(feature.field for feature in inputs))
    inputs_df = create_small_dataframe(baseline.sparkSession, inputs, INPUT_SCHEMA)
    counts = count_values(baseline, current, fields).withColumnRenamed("level", "code")
    encoded_expr = (
        "IF(level IS NULL, (value - mean) / scale, double(code <=> level)) AS value"
    )
    return aggregate(
        counts.join(F.broadcast(inputs_df), "field"),
        ["feature AS field", encoded_expr, "string(NULL) AS level"],
        *(f"sum(n_{side}) AS n_{side}" for side in SIDES),
    )


def _compute_cdf_steps_by_range(
    ranges: RangePartitions, months: Mapping[str, date]
) -> DataFrame:
    """Monthly :func:`_compute_cdf_steps`, with a few rows per range, not one per value and month."""

    def compute_range_stats(range_counts: pa.Table, offsets: pa.Table) -> pa.Table:
        return compute_monthly_partial_stats(
            range_counts, offsets.to_pylist()[0], months
        )

    counts = ranges.rows.selectExpr(
        *ranges.within, "place", "month", f"n * {ranges.copies} AS n"
    )
    # Both sides derive from one DataFrame; re-alias the columns to avoid ambiguous references.
    offsets_df = ranges.carried.toDF(*ranges.carried.columns)
    left, right = (
        df.repartition(ranges.n_tasks, *ranges.within).groupBy(*ranges.within)
        for df in (counts, offsets_df)
    )
    return left.cogroup(right).applyInArrow(
        compute_range_stats, from_arrow_schema(PARTIAL_STATS_SCHEMA)
    )


def _compute_month_batch_statistics(
    counts: DataFrame, months: Sequence[date | None], few_ties: bool
) -> DataFrame:
    month_by_col = {f"n_{index}": month for index, month in enumerate(months)}
    count_exprs = {"n_reference": "IF(month IS NULL, n, 0)"}
    count_exprs |= {
        name: f"IF(month = {day(month)}, n, 0)" for name, month in month_by_col.items()
    }
    if few_ties:
        keyed_df = counts.where(IS_USABLE).selectExpr(
            "* EXCEPT (level)", _SORT_KEY_EXPR
        )
        sum_exprs = count_exprs | {"mass": f"value * {count_exprs['n_reference']}"}
        if ranges := partition_into_ranges(keyed_df, ["field"], "place", sum_exprs):
            return _aggregate_cdf_steps(
                _compute_cdf_steps_by_range(ranges, month_by_col), ["month", "field"]
            )
    pivoted_df = aggregate(
        counts,
        VALUE_KEY_COLUMNS,
        *(f"sum({expr}) AS {name}" for name, expr in count_exprs.items()),
    )
    unpivot_expr = stack(
        (
            (day(month), name, f"{name}_before", f"{name}_total")
            for name, month in month_by_col.items()
        ),
        ["month", "n_current", "n_current_before", "n_current_total"],
    )
    cumulative_df = _cumulative_counts(
        pivoted_df, ["field"], list(month_by_col)
    ).selectExpr("*", unpivot_expr)
    return _aggregate_cdf_steps(_compute_cdf_steps(cumulative_df), ["month", "field"])


def monthly_statistics(
    baseline_counts: DataFrame,
    monthly_counts: DataFrame,
    months: Sequence[date],
    *,
    few_ties: bool = False,
) -> DataFrame:
    """Compute :func:`two_sample_statistics` for each month against the baseline, from counts ``n``.

    Months are pivoted into columns, so the baseline is not shuffled once per month.
    Set ``few_ties`` for mostly distinct numeric values, such as unrounded scores. It gives the same
    statistics with a single shuffle by processing each value range as arrays.
    """
    counts = baseline_counts.unionByName(monthly_counts, allowMissingColumns=True)
    if few_ties or len(months) > MONTHS_SIDE_BY_SIDE:
        counts = materialize(counts)
    month_batches = batched(months or [None], MONTHS_SIDE_BY_SIDE)
    return reduce(
        DataFrame.unionByName,
        (
            _compute_month_batch_statistics(counts, batch, few_ties)
            for batch in month_batches
        ),
    )
