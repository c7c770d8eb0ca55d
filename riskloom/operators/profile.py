"""Data quality profiles and class distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.applicant import (
    FIELDS,
    IS_LABELLED,
    is_missing,
    count_missing_fields,
)
from riskloom.functions.sql import (
    aggregate,
    finite_or_null,
    number,
    stack,
    string_literals,
)
from riskloom.operators.ordered import running_totals
from riskloom.operators.values import (
    IS_USABLE,
    SIDES,
    fill_missing_combinations,
    melt,
    melt_sides,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
HISTOGRAM_BINS = 30


def _unpivot_sides(counts_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    stack_expr = stack(((f"'{side}'", f"n_{side}") for side in SIDES), ["side", "n"])
    filtered_df = counts_df.where(f"field IN ({string_literals(fields)})")
    return filtered_df.selectExpr("field", "value", "level", stack_expr).where("n > 0")


def _quantile_expr(quantile: float) -> str:
    """Build a quantile expression that interpolates linearly between adjacent sorted values."""
    position = f"{number(quantile)} * (n_total - 1)"
    lower, upper = (
        f"max(IF(n_before <= {round_fn}({position}), x, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * max({position} - floor({position}))"


def profile_numeric_fields(counts_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute exact counts, moments, mode and quartiles per side and field.

    ``counts_df`` holds the baseline and current value counts.
    """
    values_df = _unpivot_sides(counts_df, fields).selectExpr(
        "*", f"{finite_or_null('value')} AS x"
    )
    measures_df = values_df.selectExpr(
        "side",
        "field",
        "x",
        "coalesce(x, 0D) AS place",
        "IF(x IS NULL, 0, n) AS n",
        "IF(value IS NULL OR isnan(value), n, 0) AS n_missing",
        "IF(abs(value) = double('inf'), n, 0) AS n_infinite",
        "x * n AS mass",
    )
    sum_of_squares = "sum(n * pow(x - try_divide(mass_total, n_total), 2))"
    profile_df = aggregate(
        running_totals(measures_df, ["side", "field"], "place", ["n", "mass"]),
        ["side", "field"],
        "sum(n) AS n_values",
        "sum(n_missing) AS n_missing",
        "sum(n_infinite) AS n_infinite",
        "count(x) AS n_distinct",
        "min_by(x, struct(-n, x)) AS most_common",
        "min(x) AS minimum",
        "max(x) AS maximum",
        "try_divide(sum(mass), sum(n)) AS mean",
        f"sqrt(try_divide(IF(count(x) = 1, 0D, {sum_of_squares}), sum(n) - 1)) AS deviation",
        *(
            f"{_quantile_expr(quantile)} AS {name}"
            for name, quantile in QUARTILES.items()
        ),
    )
    zero_fill_cols = ["n_values", "n_missing", "n_infinite", "n_distinct"]
    return fill_missing_combinations(
        profile_df, zero_fill_cols, side=SIDES, field=fields
    )


def profile_categorical_fields(
    counts_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compute missing, empty and distinct counts and the mode per side and field.

    ``counts_df`` holds the baseline and current value counts.
    """
    non_null_count = "IF(level IS NULL, 0, n)"
    profile_df = aggregate(
        _unpivot_sides(counts_df, fields),
        ["side", "field"],
        f"sum({non_null_count}) AS n_values",
        f"sum(n - {non_null_count}) AS n_missing",
        "sum(IF(level = '', n, 0)) AS n_empty",
        "count(level) AS n_distinct",
        f"min_by(level, struct(-{non_null_count}, level)) AS most_common",
        f"try_divide(max({non_null_count}), sum({non_null_count})) AS most_common_share",
    )
    zero_fill_cols = ["n_values", "n_missing", "n_empty", "n_distinct"]
    return fill_missing_combinations(
        profile_df, zero_fill_cols, side=SIDES, field=fields
    )


def summarise_table(raw_df: DataFrame, ids_are_unique: bool = False) -> DataFrame:
    """Return one row of counts: rows, redeliveries, missing values, duplicates, constant and empty fields."""
    cleaned_df = raw_df.selectExpr(
        "app_id",
        *(f"IF({is_missing(field)}, NULL, {field}) AS {field}" for field in FIELDS),
    )
    count_expr = "count(*)" if ids_are_unique else "count(DISTINCT app_id)"
    applicants_df = aggregate(
        cleaned_df, FIELDS, f"{count_expr} AS n", "count(*) AS n_stored"
    )
    # Detect constant fields by their 64-bit hash; min/max on strings would prevent hash aggregation.
    hash_exprs = {
        f"{f}_hash": f"IF({f} IS NULL, NULL, xxhash64({f})) AS {f}_hash" for f in FIELDS
    }
    hashed_df = applicants_df.selectExpr(
        "*", f"{count_missing_fields()} AS gaps", *hash_exprs.values()
    )
    summary_df = hashed_df.selectExpr(
        "sum(n) AS n_rows",
        "sum(n_stored - n) AS n_redelivered",
        "sum(n * gaps) AS n_missing_cells",
        "sum(IF(gaps > 0, n, 0)) AS n_incomplete_rows",
        "sum(n - 1) AS n_duplicate_rows",
        " + ".join(f"IF(min({h}) = max({h}), 1, 0)" for h in hash_exprs)
        + " AS n_constant_fields",
        " + ".join(f"IF(min({h}) IS NULL, 1, 0)" for h in hash_exprs)
        + " AS n_empty_fields",
    )
    return summary_df.fillna(0)


def find_new_and_missing_levels(
    baseline_df: DataFrame, current_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return levels that are 'new' in production or 'missing' from it, with first and last seen times."""
    levels_df = aggregate(
        melt_sides(baseline_df, current_df, fields, ["applied_at"]).where(
            "level IS NOT NULL"
        ),
        ["field", "level"],
        "count_if(side = 'current') AS n_current",
        "count(*) AS n_rows",
        "min(applied_at) AS first_seen",
        "max(applied_at) AS last_seen",
    )
    return levels_df.where("n_current IN (0, n_rows)").selectExpr(
        "field",
        "level",
        "IF(n_current = 0, 'missing', 'new') AS change",
        "n_rows",
        "first_seen",
        "last_seen",
    )


def compute_class_balance(df: DataFrame) -> DataFrame:
    """Compute the count, proportion and training weights of each observed class."""
    counts_df = df.selectExpr(
        "count_if(target = 0) AS good",
        "count_if(target = 1) AS bad",
        "count(*) AS n_all",
    )
    return (
        counts_df.selectExpr(
            "*", stack([("0", "good"), ("1", "bad")], ["target", "n_rows"])
        )
        .where("n_rows > 0")
        .selectExpr(
            "target",
            "n_rows",
            "n_rows / (good + bad) AS share",
            "(good + bad) / (2 * n_rows) AS balanced_weight",
            "good / n_rows AS boost_weight",
            "n_all - good - bad AS n_unlabelled",
        )
    )


def histograms_by_class(
    df: DataFrame, fields: Sequence[str], n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute equal-width histograms over each class's own value range, including empty bins."""
    keys = ["field", "target"]
    values_df = melt(df.where(IS_LABELLED), ["target"], fields).where(IS_USABLE)
    padding = "IF(min(value) = max(value), 0.5D, 0D)"
    bound_exprs = f"min(value) - {padding} AS lo", f"max(value) + {padding} AS hi"
    # The bounds are safe to broadcast: there are only two rows per field.
    bounded_df = values_df.join(
        F.broadcast(aggregate(values_df, keys, *bound_exprs)), keys
    )
    bin_expr = f"int(least(floor(try_divide({n_bins} * (value - lo), hi - lo)), {n_bins - 1})) AS bin"
    counts_df = aggregate(bounded_df, [*keys, "lo", "hi", bin_expr], "count(*) AS n")
    histograms_df = aggregate(
        counts_df,
        [*keys, "lo", "hi"],
        "map_from_entries(collect_list(struct(bin, n))) AS counts",
    )
    return histograms_df.selectExpr(
        "*", f"explode(sequence(0, {n_bins - 1})) AS bin"
    ).selectExpr(
        *keys,
        "bin",
        f"lo + bin * (hi - lo) / {n_bins} AS bin_low",
        f"lo + (bin + 1) * (hi - lo) / {n_bins} AS bin_high",
        "coalesce(try_element_at(counts, bin), 0) AS n_rows",
    )
