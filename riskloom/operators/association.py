"""Association between fields and the default label in labelled baseline and production data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import aggregate, number
from riskloom.operators.drift import (
    SMALL_BASELINE_MAX_ROWS,
    js_divergence_term,
    exceeds_drift_threshold,
    z_score,
)
from riskloom.operators.ordered import running_totals
from riskloom.operators.values import (
    IS_USABLE,
    SIDES,
    fill_missing_combinations,
    melt_sides,
    with_totals,
)

# Two-sided critical value of the standard normal distribution at the 5% significance level.
CRITICAL_Z = 1.959964

_GROUP_KEYS = ("side", "field")

# The sum of squares of a 0/1 label about its mean.
_LABEL_SUM_OF_SQUARES = "(sum(bad) * (1 - sum(bad) / sum(n)))"


def _class_counts(
    baseline: DataFrame, current: DataFrame, fields: Sequence[str]
) -> DataFrame:
    melted = melt_sides(baseline, current, fields, ["target"]).where(IS_USABLE)
    return aggregate(
        melted, [*_GROUP_KEYS, "value", "level"], "count(*) AS n", "sum(target) AS bad"
    )


def default_rates(
    baseline: DataFrame, current: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compute the baseline and current row count and default rate for each level."""
    agg_exprs = []
    for side in SIDES:
        agg_exprs += [
            f"count_if(side = '{side}') AS n_{side}",
            f"avg(IF(side = '{side}', target, NULL)) AS {side}_bad_rate",
        ]
    melted = melt_sides(baseline, current, fields, ["target"]).where(IS_USABLE)
    return aggregate(melted, ["field", "level"], *agg_exprs)


def correlations(
    baseline: DataFrame, current: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compute the Pearson and Spearman correlation of each numeric field with the label.

    Average ranks are derived from the cumulative count of smaller values, which avoids ranking
    individual rows. The ranks of a 0/1 label are linear in the label, so it is not ranked either.
    """
    counts = _class_counts(baseline, current, fields).selectExpr(
        "*", "value * n AS mass"
    )
    centred = running_totals(
        counts, _GROUP_KEYS, "value", ["n", "bad", "mass"]
    ).selectExpr(
        "*",
        "bad - n * (bad_total / n_total) AS excess",
        "value - mass_total / n_total AS by_value",
        "n_before + (n - n_total) / 2 AS by_rank",
    )
    agg_exprs = (
        f"IF(count(*) > 1, try_divide(sum(excess * {x}), "
        f"sqrt(sum(n * {x} * {x}) * {_LABEL_SUM_OF_SQUARES})), NULL) AS {name}"
        for name, x in (("pearson", "by_value"), ("spearman", "by_rank"))
    )
    stats = aggregate(centred, _GROUP_KEYS, "sum(n) AS n_values", *agg_exprs)
    return fill_missing_combinations(stats, ["n_values"], side=SIDES, field=fields)


def cramers_v(
    baseline: DataFrame, current: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compute Cramer's V between each categorical field and the label."""
    counts = with_totals(
        _class_counts(baseline, current, fields), _GROUP_KEYS, ["n", "bad"]
    )
    between_level_ss = "sum(pow(bad - n * (bad_total / n_total), 2) / n)"
    stats = aggregate(
        counts,
        _GROUP_KEYS,
        "sum(n) AS n_values",
        "count(*) AS n_levels",
        f"CASE WHEN count(*) > 1 AND {_LABEL_SUM_OF_SQUARES} > 0 "
        f"THEN least(sqrt({between_level_ss} / {_LABEL_SUM_OF_SQUARES}), 1D) END AS cramers_v",
    )
    return fill_missing_combinations(
        stats, ["n_values", "n_levels"], side=SIDES, field=fields
    )


def default_rate_shift(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Detect drift in the default rate from the ``n_<side>`` and ``bad_<side>`` counts."""
    rates = counts.where("n_reference > 0 AND n_current > 0").selectExpr(
        "*",
        "bad_reference / n_reference AS reference_rate",
        "bad_current / n_current AS current_rate",
        f"{z_score('bad_reference', 'n_reference', 'bad_current', 'n_current')} AS z",
    )
    divergence = (
        f"{js_divergence_term('reference_rate', 'current_rate')} "
        f"+ {js_divergence_term('(1 - reference_rate)', '(1 - current_rate)')}"
    )
    is_significant = f"abs(z) > {number(CRITICAL_Z)}"
    drifted = f"IF(n_reference > {SMALL_BASELINE_MAX_ROWS}, {exceeds_drift_threshold('distance')}, {is_significant})"
    return rates.selectExpr(
        "*", f"sqrt(greatest({divergence}, 0D)) AS distance"
    ).selectExpr(
        *keys,
        "n_current",
        "reference_rate",
        "current_rate",
        "z",
        "distance",
        f"{drifted} AS drifted",
    )
