"""Table schemas and readers. Each table is a ``<name>.parquet`` file or folder in a data folder."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.applicant import FIELDS, FIELDS_SCHEMA, IS_LABELLED, is_valid
from riskloom.functions.sql import month_start
from riskloom.runtime import collect_bounded

MONTH = f"{month_start('applied_at')} AS month"
MAX_MONTHS = 12_000
MAX_REPARTITION_TASKS = 32

SCHEMAS = {
    "application_lines": "line_id bigint, file_name string, line string",
    "applications": (
        f"app_id bigint, branch_id bigint, applied_at timestamp_ntz, {FIELDS_SCHEMA}, target int"
    ),
    "arrivals": (
        "app_id bigint, branch_id bigint, applied_at timestamp_ntz, received_at timestamp_ntz, "
        f"{FIELDS_SCHEMA}"
    ),
    "outcomes": "outcome_id bigint, app_id bigint, reported_at timestamp_ntz, outcome int",
    "score_requests": (
        "request_id bigint, branch_id bigint, received_at timestamp_ntz, endpoint string, "
        "body string"
    ),
    "holdout_scores": (
        "score_id bigint, case_id bigint, model_name string, branch_id bigint, "
        "scored_at timestamp_ntz, probability double, target int"
    ),
    "runs": (
        "run_id bigint, experiment_id bigint, run_name string, status string, "
        "started_at timestamp_ntz, ended_at timestamp_ntz, "
        "params array<struct<key: string, value: string>>"
    ),
    "run_metrics": "run_id bigint, metric string, step int, value double, logged_at timestamp_ntz",
    "drift_reports": "report_id bigint, branch_id bigint, created_at timestamp_ntz, body string",
    "model_versions": (
        "model_id bigint, model_name string, version int, run_id bigint, "
        "registered_at timestamp_ntz, intercept double, inputs array<struct<feature: string, "
        "field: string, level: string, mean: double, scale: double, weight: double>>"
    ),
    "model_trees": (
        "tree_id bigint, model_id bigint, tree_no int, nodes array<struct<feature: string, "
        "threshold: double, yes_node: int, no_node: int, leaf: double, cover: double, "
        "gain: double>>"
    ),
    "winners": "experiment_id bigint, run_id bigint, model_name string, roc_auc double",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a data folder."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with enough partitions for expensive per-row processing.

    A table with one or two file splits would leave the other cores idle, so it is repartitioned
    by id, which later steps on that key reuse. Larger tables are left as is to avoid hot-key skew.
    """
    df = read_table(spark, folder, name)
    if df.select().rdd.getNumPartitions() > 2:
        return df
    n_partitions = min(spark.sparkContext.defaultParallelism, MAX_REPARTITION_TASKS)
    return df.repartition(n_partitions, df.columns[0])


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read a table's files as a stream, using its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A glob pattern lets the path match a single file as well as a folder.
    return reader.parquet(table_path(folder, "{" + name + "}"))


def read_labelled_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read historical applications that are labelled good or bad."""
    return read_table(spark, folder, "applications").where(IS_LABELLED)


def read_valid_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read historical applications that are valid for scoring, regardless of target."""
    return read_repartitioned(spark, folder, "applications").where(is_valid())


def read_training_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read labelled, valid historical applications for training."""
    return read_labelled_history(spark, folder).where(is_valid())


def read_unique_arrivals(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> DataFrame:
    """Read the id and ``columns`` of production applications, deduplicated.

    Duplicates are exact copies, so ``distinct`` removes them, mostly before the shuffle.
    """
    return (
        read_repartitioned(spark, folder, "arrivals")
        .selectExpr("app_id", *columns)
        .distinct()
    )


def read_baseline_and_current(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Read the id and ``columns`` of the full baseline and of deduplicated production data."""
    baseline = read_repartitioned(spark, folder, "applications").selectExpr(
        "app_id", *columns
    )
    return baseline, read_unique_arrivals(spark, folder, columns)


def read_valid_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read valid production applications with duplicates, for jobs that deduplicate later."""
    return read_repartitioned(spark, folder, "arrivals").where(is_valid())


def read_valid_arrivals(
    spark: SparkSession, folder: str, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Read the id, fields and ``extra_columns`` of valid production applications, deduplicated."""
    return (
        read_valid_deliveries(spark, folder)
        .selectExpr("app_id", *FIELDS, *extra_columns)
        .distinct()
    )


def list_months(applications: DataFrame) -> list[date]:
    """Return the distinct application months in order, enforcing the ``MAX_MONTHS`` limit."""
    months = collect_bounded(
        applications.selectExpr(MONTH).distinct(), MAX_MONTHS, "months"
    )
    return sorted(row.month for row in months)


def list_arrival_months(spark: SparkSession, folder: str) -> list[date]:
    """Return the distinct months of production applications in order."""
    return list_months(read_table(spark, folder, "arrivals"))


def read_valid_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Read labelled holdout scores with a probability between 0 and 1."""
    scores = read_table(spark, folder, "holdout_scores")
    return scores.where(f"{IS_LABELLED} AND probability BETWEEN 0 AND 1")
