"""Data quality checks for the training baseline ('reference') and production data ('current')."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.applicant import (
    CATEGORICAL_FIELDS,
    NUMERIC_FEATURES,
    NUMERIC_FIELDS,
    is_valid,
)
from riskloom.operators import profile, sketches
from riskloom.operators.validation import count_violations, quarantine
from riskloom.operators.values import count_values, union_sides
from riskloom.sources import tables
from riskloom.sources.editions import publish

__all__ = [
    "approx_profile",
    "coded_profile",
    "dataset_summary",
    "level_changes",
    "numeric_profile",
    "quarantine_applicants",
    "range_violations",
]


def quarantine_applicants(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Quarantine production applications that fail validation, listing every violated rule.

    Each application is written exactly once, to either ``valid`` or ``quarantine``.
    """
    arrivals_df = tables.read_table(spark, data_dir, "arrivals").distinct()
    outputs = {
        "valid": arrivals_df.where(is_valid()),
        "quarantine": quarantine(arrivals_df),
    }
    quarantined_df = publish(spark, output_dir, **outputs).read("quarantine")
    return quarantined_df.select("app_id", "branch_id", "reasons")


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and out-of-range values per numeric field in both datasets."""
    return union_sides(
        *map(
            count_violations,
            tables.read_baseline_and_current(spark, data_dir, NUMERIC_FIELDS),
        )
    )


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact counts, moments, mode and quartiles per numeric field in both datasets."""
    counts_df = count_values(
        *tables.read_baseline_and_current(spark, data_dir, NUMERIC_FIELDS),
        NUMERIC_FIELDS
    )
    return profile.profile_numeric_fields(counts_df, NUMERIC_FIELDS)


def coded_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null, empty and distinct counts and mode per categorical field in both datasets."""
    counts_df = count_values(
        *tables.read_baseline_and_current(spark, data_dir, CATEGORICAL_FIELDS),
        CATEGORICAL_FIELDS
    )
    return profile.profile_categorical_fields(counts_df, CATEGORICAL_FIELDS)


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts and quartiles with sketches when exact profiling is too costly."""
    datasets = tables.read_baseline_and_current(spark, data_dir, NUMERIC_FIELDS)
    return sketches.sketch_numeric_fields(*datasets, NUMERIC_FEATURES)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each table: size, missing values, duplicates, and constant and empty fields."""
    history_df = tables.read_table(spark, data_dir, "applications")
    arrivals_df = tables.read_table(spark, data_dir, "arrivals")
    return union_sides(
        profile.summarise_table(history_df, ids_are_unique=True),
        profile.summarise_table(arrivals_df),
    )


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category levels that are new or missing in production. New ones encode as all zeros."""
    datasets = tables.read_baseline_and_current(
        spark, data_dir, ["applied_at", *CATEGORICAL_FIELDS]
    )
    return profile.find_new_and_missing_levels(*datasets, CATEGORICAL_FIELDS)
