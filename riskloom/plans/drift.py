"""Drift between the training baseline and production in fields, model inputs, scores and target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.applicant import (
    CATEGORICAL_FEATURES,
    CATEGORICAL_FIELDS,
    FIELDS,
    NUMERIC_FEATURES,
    NUMERIC_FIELDS,
)
from riskloom.functions.decisions import RISK_THRESHOLD, is_declined
from riskloom.functions.sql import aggregate
from riskloom.model import BOOSTED
from riskloom.operators import association, drift, sketches
from riskloom.operators.labels import with_labels
from riskloom.operators.scoring import score_unique_applications, with_probability
from riskloom.operators.values import count_melted_values, count_values, melt
from riskloom.runtime import local_copy, materialize
from riskloom.sources import tables
from riskloom.sources.registry import load_model

__all__ = [
    "approx_drift",
    "drift_by_branch",
    "drift_chi_square",
    "drift_distances",
    "drift_ks",
    "drift_model_inputs",
    "drift_monthly",
    "drift_z_test",
    "score_drift",
    "target_association",
    "target_by_level",
    "target_correlation",
    "target_drift",
]

_DRIFT_RESULT_COLUMNS = ("method", "score", "drifted")


def read_labelled_sides(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Read the labelled history, and ``columns`` of the arrivals that have a reported label."""
    arrivals_df = tables.read_unique_arrivals(spark, data_dir, columns)
    outcomes_df = tables.read_table(spark, data_dir, "outcomes")
    return tables.read_labelled_history(spark, data_dir), with_labels(
        arrivals_df, outcomes_df
    )


def _count_categorical_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_values(
        *tables.read_baseline_and_current(spark, data_dir, CATEGORICAL_FIELDS),
        CATEGORICAL_FIELDS,
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-sample Kolmogorov-Smirnov test on each numeric feature."""
    counts_df = count_values(
        *tables.read_baseline_and_current(spark, data_dir, NUMERIC_FIELDS),
        NUMERIC_FEATURES,
    )
    return drift.detect_drift_by_test(
        drift.two_sample_statistics(counts_df), "ks"
    ).selectExpr(
        "field", "n_reference", "n_current", "ks AS statistic", "p_value", "drifted"
    )


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test of production counts against baseline proportions per categorical field.

    A level missing from the baseline makes the statistic unbounded, so it is reported as null.
    """
    stats_df = drift.two_sample_statistics(_count_categorical_values(spark, data_dir))
    statistic_expr = "IF(n_new = 0, chi_square, NULL) AS statistic"
    return drift.detect_drift_by_test(stats_df, "chi_square").selectExpr(
        "field", "n_levels", "n_new", statistic_expr, "p_value", "drifted"
    )


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a two-proportion z-test on each categorical level to find changes in its frequency."""
    return drift.level_tests(_count_categorical_values(spark, data_dir))


def drift_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all exact distances per field to show how much the choice of metric matters."""
    counts_df = count_values(
        *tables.read_baseline_and_current(spark, data_dir, FIELDS), FIELDS
    )
    return drift.two_sample_statistics(counts_df).selectExpr(
        "field",
        "n_reference",
        "n_current",
        "n_levels",
        "IF(is_numeric, ks, NULL) AS ks",
        "IF(is_numeric, wasserstein, NULL) AS wasserstein",
        "jensen_shannon",
    )


def approx_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate drift distances for the numeric features from bounded-size sketches."""
    side_dfs = tables.read_baseline_and_current(spark, data_dir, NUMERIC_FIELDS)
    stats_df = sketches.approx_drift_statistics(*side_dfs, NUMERIC_FEATURES)
    return stats_df.selectExpr(
        "*", f"{drift.exceeds_drift_threshold('wasserstein')} AS drifted"
    )


def drift_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each branch's drift from its own history, choosing the test by sample size and field."""
    side_dfs = tables.read_baseline_and_current(spark, data_dir, ["branch_id", *FIELDS])
    counts_df = count_values(*side_dfs, FIELDS, ["branch_id"])
    drift_df = drift.detect_drift(drift.two_sample_statistics(counts_df, ["branch_id"]))
    return drift_df.select("branch_id", "field", *_DRIFT_RESULT_COLUMNS)


def drift_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's monthly distance from the baseline to show when drift began."""
    baseline_df, current_df = tables.read_baseline_and_current(
        spark, data_dir, [tables.MONTH, *FIELDS]
    )
    stats_df = drift.monthly_statistics(
        count_melted_values(melt(baseline_df, [], FIELDS)),
        count_melted_values(melt(current_df, ["month"], FIELDS), ["month"]),
        tables.list_arrival_months(spark, data_dir),
    )
    return drift.detect_drift_by_distance(stats_df).select(
        "month", "field", "n_current", *_DRIFT_RESULT_COLUMNS
    )


def drift_model_inputs(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
) -> DataFrame:
    """Detect drift in the encoded and scaled model inputs, returning one row per input."""
    inputs = load_model(spark, registry_dir or data_dir, model_name).inputs
    side_dfs = tables.read_valid_history(spark, data_dir), tables.read_valid_arrivals(
        spark, data_dir
    )
    stats_df = drift.two_sample_statistics(drift.count_input_values(*side_dfs, inputs))
    # The unpartitioned window holds only one row per input.
    return drift.detect_drift_by_distance(stats_df).selectExpr(
        "field AS feature",
        *_DRIFT_RESULT_COLUMNS,
        "avg(int(drifted)) OVER () AS drift_share",
    )


def score_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
    threshold: float = RISK_THRESHOLD,
) -> DataFrame:
    """Compare monthly model scores with the baseline to detect drift before outcomes are known."""
    model = load_model(spark, registry_dir or data_dir, model_name)
    baseline_df = with_probability(tables.read_valid_history(spark, data_dir), model)
    deliveries_df = tables.read_valid_deliveries(spark, data_dir)
    current_df = materialize(
        score_unique_applications(deliveries_df, model, [tables.MONTH])
    )
    metrics_df = aggregate(
        current_df,
        ["month"],
        "count(*) AS n_current",
        "avg(probability) AS mean_probability",
        f"avg(int({is_declined(threshold=threshold)})) AS declined_share",
    )
    metrics_df = local_copy(metrics_df, tables.MAX_MONTHS, "months")
    stats_df = drift.monthly_statistics(
        melt(baseline_df, ["1L AS n"], ["probability"]),
        melt(current_df, ["month", "1L AS n"], ["probability"]),
        [row.month for row in metrics_df.collect()],
        few_ties=True,
    )
    distances_df = stats_df.selectExpr(
        "month",
        "wasserstein AS score",
        f"{drift.exceeds_drift_threshold('wasserstein')} AS drifted",
    )
    return metrics_df.join(distances_df, "month", "left")


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each month's default rate has drifted from the baseline."""
    baseline_df, current_df = read_labelled_sides(spark, data_dir, [tables.MONTH])
    monthly_df = aggregate(
        current_df, ["month"], "count(*) AS n_current", "sum(target) AS bad_current"
    )
    baseline_totals_df = baseline_df.selectExpr(
        "struct(count(*) AS n_reference, sum(target) AS bad_reference)"
    )
    counts_df = monthly_df.withColumn("baseline", baseline_totals_df.scalar()).select(
        "*", "baseline.*"
    )
    return association.default_rate_shift(counts_df, ["month"])


def target_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare baseline and production default rates per level to show where risk has changed."""
    side_dfs = read_labelled_sides(spark, data_dir, [*CATEGORICAL_FIELDS, "age"])
    return association.default_rates(*side_dfs, CATEGORICAL_FEATURES)


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's Pearson and Spearman correlation with default, per side."""
    side_dfs = read_labelled_sides(spark, data_dir, NUMERIC_FIELDS)
    return association.correlations(*side_dfs, NUMERIC_FEATURES)


def target_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorical field's association with default (Cramer's V), per side."""
    return association.cramers_v(
        *read_labelled_sides(spark, data_dir, CATEGORICAL_FIELDS), CATEGORICAL_FIELDS
    )
