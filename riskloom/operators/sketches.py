"""Approximate statistics with known error bounds, computed from bounded-size sketches."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.applicant import field_expr
from riskloom.functions.sql import (
    aggregate,
    array,
    with_column_computed_once,
    finite_or_null,
    number,
    text,
)
from riskloom.operators.drift import (
    MAX_DISCRETE_CARDINALITY,
    MIN_STDDEV,
    two_sample_statistics,
)
from riskloom.operators.profile import QUARTILES
from riskloom.operators.values import (
    IS_USABLE,
    SIDE_COUNTS,
    SIDES,
    fill_missing_combinations,
    melt_sides,
    union_sides,
    with_totals,
)

# Snapping moves a value with baseline z-score z by at most (1 + |z|) * GRID_STEP / 2,
# which changes a normalized Wasserstein distance W by at most (4 + W) * GRID_STEP / 2.
GRID_STEP = 0.004

# 400 quantiles, each with a rank error of at most 1 / 1000, approximate the CDF to within 0.0023.
SKETCH_QUANTILES = 400
SKETCH_ACCURACY = 1_000

# HyperLogLog distinct counts have a standard error of 0.8% at this precision.
DISTINCT_SKETCH_BITS = 14


def baseline_moments(
    baseline_df: DataFrame, fields: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the mean and lower-bounded population stddev of each field with finite values."""
    value_exprs = [finite_or_null(field_expr(field)) for field in fields]
    min_stddev = number(MIN_STDDEV)
    moment_exprs = (
        f"array(avg({expr}), greatest(stddev_pop({expr}), {min_stddev}))"
        for expr in value_exprs
    )
    moments = baseline_df.selectExpr(*moment_exprs).first()
    return {
        field: tuple(pair)
        for field, pair in zip(fields, moments)
        if pair[0] is not None
    }


def continuous_field_moments(counts_df: DataFrame) -> DataFrame:
    """Compute each continuous field's mean and lower-bounded stddev from one side's value counts."""
    with_totals_df = with_totals(
        counts_df.where("value IS NOT NULL").selectExpr("*", "value * n AS mass"),
        ["field"],
        ["n", "mass"],
    )
    variance = "sum(n * pow(value - mass_total / n_total, 2)) / sum(n)"
    moments_df = aggregate(
        with_totals_df,
        ["field"],
        "sum(mass) / sum(n) AS mean",
        f"greatest(sqrt({variance}), {number(MIN_STDDEV)}) AS deviation",
        "count(*) AS n_levels",
    )
    return moments_df.where(f"n_levels > {MAX_DISCRETE_CARDINALITY}").drop("n_levels")


def snap_to_grid(
    melted_df: DataFrame, moments: Mapping[str, tuple[float, float]]
) -> DataFrame:
    """Quantize the given fields' values to a log-spaced grid centered on the baseline mean.

    The resulting value counts are mergeable and stay at a few thousand per field at any data size.
    """
    if not moments:
        return melted_df
    map_entries = ", ".join(
        f"{text(f)}, {array(map(number, pair))}" for f, pair in moments.items()
    )
    step = number(GRID_STEP)
    mean = "_moments[0]"
    stddev = "_moments[1]"
    distance = (
        f"exp(rint(ln(1 + abs(value - {mean}) / {stddev}) / {step}) * {step}) - 1"
    )
    snapped = f"{mean} + IF(value < {mean}, -1, 1) * ({distance}) * {stddev}"
    return with_column_computed_once(
        melted_df, "_moments", f"map({map_entries})[field]"
    ).selectExpr("* EXCEPT (value, _moments)", f"coalesce({snapped}, value) AS value")


def _quantile_points(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    probabilities = array(
        number((k + 0.5) / SKETCH_QUANTILES) for k in range(SKETCH_QUANTILES)
    )
    quantile_exprs = (
        f"percentile_approx({finite_or_null(field_expr(field))}, {probabilities}, {SKETCH_ACCURACY}) AS {field}"
        for field in fields
    )
    quantiles_df = df.selectExpr(*quantile_exprs).unpivot(
        [], list(fields), "field", "points"
    )
    return quantiles_df.selectExpr("field", "explode(points) AS value")


def approx_drift_statistics(
    baseline_df: DataFrame, current_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Estimate ``ks`` and ``wasserstein`` per numeric field from fixed-size summaries.

    KS is rank-based, so it uses quantile sketches. Wasserstein is distance-based and can be
    dominated by outliers, so it uses value counts on the grid.
    """
    melted_df = melt_sides(baseline_df, current_df, fields).where(IS_USABLE)
    summaries = {
        "ranks": union_sides(
            _quantile_points(baseline_df, fields), _quantile_points(current_df, fields)
        ),
        "grid": snap_to_grid(melted_df, baseline_moments(baseline_df, fields)),
    }
    rank_counts_df, grid_counts_df = (
        aggregate(points_df, [f"'{kind}' AS summary", "field", "value"], *SIDE_COUNTS)
        for kind, points_df in summaries.items()
    )
    counts_df = rank_counts_df.union(grid_counts_df).selectExpr(
        "*", "string(NULL) AS level"
    )
    metric_sources = {
        "n_reference": "grid",
        "n_current": "grid",
        "ks": "ranks",
        "wasserstein": "grid",
    }
    return aggregate(
        two_sample_statistics(counts_df, ["summary"]),
        ["field"],
        *(
            f"max(IF(summary = '{kind}', {name}, NULL)) AS {name}"
            for name, kind in metric_sources.items()
        ),
    )


def sketch_numeric_fields(
    baseline_df: DataFrame, current_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts and quartiles. Only sketches are shuffled, never raw values."""
    quartiles = array(map(number, QUARTILES.values()))
    estimates_df = aggregate(
        melt_sides(baseline_df, current_df, fields).where(IS_USABLE),
        ["side", "field"],
        "count(*) AS n_values",
        f"hll_sketch_estimate(hll_sketch_agg(xxhash64(value), {DISTINCT_SKETCH_BITS})) "
        "AS distinct_estimate",
        f"percentile_approx(value, {quartiles}, {SKETCH_ACCURACY}) AS quartiles",
    ).selectExpr(
        "* EXCEPT (quartiles)",
        *(f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)),
    )
    return fill_missing_combinations(
        estimates_df, ["n_values", "distinct_estimate"], side=SIDES, field=fields
    )
