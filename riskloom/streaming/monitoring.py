"""Streaming monitoring of drift, data quality and live performance, using additive counts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.applicant import FIELDS, NUMERIC_FIELDS, is_valid
from riskloom.functions.decisions import RISK_THRESHOLD, is_declined
from riskloom.functions.sql import string_literals
from riskloom.model import BOOSTED
from riskloom.operators import alerts, drift, sketches
from riskloom.operators.labels import all_verdicts
from riskloom.operators.scoring import with_probability
from riskloom.operators.validation import QUALITY_COUNTERS
from riskloom.operators.values import (
    VALUE_KEY_COLUMNS,
    IS_USABLE,
    merge_counts,
    count_melted_values,
    melt,
)
from riskloom.runtime import cached, collect_bounded, local_copy, resolve_output_folder
from riskloom.sources.editions import Snapshot, get_or_build_snapshot, new_edition
from riskloom.sources.registry import load_model
from riskloom.sources.tables import MAX_MONTHS, MONTH, read_table, stream_table
from riskloom.streaming.batches import FILES_PER_BATCH, deduplicate_stream, run_stream
from riskloom.streaming.cases import stream_confusion_deltas
from riskloom.streaming.outputs import Outputs

__all__ = ["stream_drift", "stream_live_performance", "stream_quality"]

DRIFT_SCHEMA = (
    "month date, field string, n_current bigint, method string, score double, drifted boolean, "
    "alert boolean"
)
QUALITY_SCHEMA = "day date, n_deliveries bigint, " + ", ".join(
    f"{name} bigint" for name in QUALITY_COUNTERS
)
CONFUSION_SCHEMA = (
    "month date, n_scored bigint, tp bigint, fp bigint, fn bigint, tn bigint"
)


def _write_baseline_summary(baseline: DataFrame, folder: str) -> Snapshot:
    """Write the continuous fields' binning ``grids`` and the baseline's binned ``counts``."""
    exact_counts = count_melted_values(melt(baseline, [], FIELDS).where(IS_USABLE))
    with cached(exact_counts), new_edition(baseline.sparkSession, folder) as snapshot:
        grids = local_copy(
            sketches.continuous_field_moments(exact_counts),
            len(NUMERIC_FIELDS),
            "fields",
        )
        binned = sketches.snap_to_grid(
            exact_counts, {field: grid for field, *grid in grids.collect()}
        )
        snapshot.write(grids=grids, counts=merge_counts([binned], VALUE_KEY_COLUMNS))
    return snapshot


def stream_drift(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    alert_threshold: float = alerts.ALERT_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain monthly ``drift`` scores against the baseline, and the resulting ``alerts``.

    Continuous fields are binned, which keeps the counts table small and changes their distance
    by less than 0.01 plus 2%. The baseline is summarised once, on the first run.
    """
    folder = resolve_output_folder(spark, output_dir)
    history = read_table(spark, data_dir, "applications")
    baseline = get_or_build_snapshot(
        spark, f"{folder}/baseline", partial(_write_baseline_summary, history)
    )
    grids = {field: grid for field, *grid in baseline.read("grids").collect()}
    is_continuous = f"field IN ({string_literals(grids)})" if grids else "false"

    def write_batch(batch: DataFrame, previous: Outputs, snapshot: Snapshot) -> None:
        melted = melt(batch, [MONTH], FIELDS).where(IS_USABLE)
        batch_counts = count_melted_values(
            sketches.snap_to_grid(melted, grids), ["month"]
        )
        previous_counts = previous.current("counts", batch_counts.schema)
        snapshot.write(
            counts=merge_counts(
                [previous_counts, batch_counts], ["month", *VALUE_KEY_COLUMNS]
            )
        )
        counts = snapshot.read("counts")
        months = collect_bounded(
            counts.select("month").distinct(), MAX_MONTHS, "months"
        )
        statistics = drift.monthly_statistics(
            baseline.read("counts"), counts, sorted(row.month for row in months)
        )
        drift_scores = drift.detect_drift_by_distance(statistics, is_continuous).select(
            "month", "field", "n_current", "method", "score", "drifted"
        )
        drift_scores = local_copy(
            drift_scores, len(months) * len(FIELDS), "monthly distances"
        )
        summaries = alerts.summarise_drift(drift_scores, ["month"], len(FIELDS))
        alert_status = alerts.with_alert(summaries, alert_threshold)
        snapshot.write(
            drift=drift_scores.join(alert_status.select("month", "alert"), "month"),
            alerts=alert_status.where("alert"),
        )

    deliveries = stream_table(spark, data_dir, "arrivals", files_per_batch)
    arrivals = deduplicate_stream(deliveries.drop("branch_id", "received_at"), "app_id")
    return run_stream(arrivals, write_batch, folder, every).current(
        "drift", DRIFT_SCHEMA
    )


def stream_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Maintain daily ``counters`` of duplicates, late rows, and missing and invalid values."""

    def write_batch(batch: DataFrame, previous: Outputs, snapshot: Snapshot) -> None:
        previous_counts = previous.current("counters", QUALITY_SCHEMA)
        snapshot.write(counters=merge_counts([previous_counts, batch], ["day"]))

    deliveries = stream_table(spark, data_dir, "arrivals", files_per_batch).selectExpr(
        "app_id",
        "date(applied_at) AS day",
        *(f"bigint({counter}) AS {name}" for name, counter in QUALITY_COUNTERS.items()),
    )
    applications = deduplicate_stream(deliveries, "app_id")
    increments = deliveries.selectExpr("day", "1L AS n_deliveries").unionByName(
        applications.select("day", *QUALITY_COUNTERS), allowMissingColumns=True
    )
    outputs = run_stream(increments.fillna(0), write_batch, output_dir, every)
    return outputs.current("counters", QUALITY_SCHEMA)


def stream_live_performance(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    registry_dir: str | None = None,
    model_name: str = BOOSTED,
    threshold: float = RISK_THRESHOLD,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Join decisions with outcomes as they arrive, and maintain monthly ``confusion`` counts.

    Either side may arrive first, with any delay, so the join uses keyed state that never expires.
    """
    model = load_model(spark, registry_dir or data_dir, model_name)

    def write_batch(batch: DataFrame, previous: Outputs, snapshot: Snapshot) -> None:
        previous_counts = previous.current("confusion", CONFUSION_SCHEMA)
        snapshot.write(confusion=merge_counts([previous_counts, batch], ["month"]))

    valid_arrivals = stream_table(spark, data_dir, "arrivals", files_per_batch).where(
        is_valid()
    )
    decisions = with_probability(valid_arrivals, model).selectExpr(
        "app_id", MONTH, f"{is_declined(threshold=threshold)} AS declined"
    )
    outcomes = all_verdicts(stream_table(spark, data_dir, "outcomes", files_per_batch))
    deltas = stream_confusion_deltas(decisions, outcomes)
    return run_stream(deltas, write_batch, output_dir, every).current(
        "confusion", CONFUSION_SCHEMA
    )
