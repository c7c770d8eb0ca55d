"""Run log reports and model registry maintenance. ``data_dir`` can be any tracking directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.decisions import RISK_THRESHOLD
from riskloom.operators import runs
from riskloom.runtime import resolve_output_folder
from riskloom.sources.editions import get_latest_snapshot, publish
from riskloom.sources.tables import read_table

__all__ = [
    "best_run",
    "best_trial",
    "latest_model_info",
    "register_versions",
    "run_leaderboard",
    "run_log_long",
]


def _read(spark: SparkSession, data_dir: str, *table_names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in table_names]


def run_log_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's parameters and final metric values in long format."""
    return runs.build_long_format_log(*_read(spark, data_dir, "runs", "run_metrics"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of parameters and metrics per training run, ranked within its experiment."""
    return runs.leaderboard(*_read(spark, data_dir, "runs", "run_metrics"))


def best_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each experiment's best model and runner-up by ROC AUC."""
    return runs.select_best_runs(*_read(spark, data_dir, "runs", "run_metrics"))


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best trial of each hyperparameter search by mean cross-validated ROC AUC."""
    return runs.select_best_trials(*_read(spark, data_dir, "runs", "run_metrics"))


def register_versions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Assign each finished, unregistered training run the next version number for its model name.

    The merged table is written to ``versions``. Reruns build on it, so no run is registered twice
    and existing version numbers never change.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    registry_df, runs_df = _read(spark, data_dir, "model_versions", "runs")
    existing_df = registry_df.select("model_name", "version", "run_id")
    if snapshot := get_latest_snapshot(spark, output_dir):
        existing_df = existing_df.unionByName(
            snapshot.read("versions").drop("is_new")
        ).distinct()
    return publish(
        spark, output_dir, versions=runs.merge_versions(existing_df, runs_df)
    ).read("versions")


def latest_model_info(
    spark: SparkSession, data_dir: str, *, threshold: float = RISK_THRESHOLD
) -> DataFrame:
    """Return the version of each model that scoring loads, with its size and logged metrics."""
    registry_dfs = _read(
        spark, data_dir, "model_versions", "model_trees", "run_metrics"
    )
    return runs.describe_latest_versions(*registry_dfs, threshold)
