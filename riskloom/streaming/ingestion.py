"""Streaming ingestion of raw application lines and repayment reports."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import ingest
from riskloom.operators.labels import latest_verdicts, standing_verdicts
from riskloom.operators.values import merge_counts
from riskloom.runtime import cached
from riskloom.sources.editions import Snapshot
from riskloom.sources.tables import stream_table
from riskloom.streaming.batches import FILES_PER_BATCH, run_stream
from riskloom.streaming.outputs import Outputs

__all__ = ["stream_ingest", "stream_outcome_upsert"]

FILE_COUNTS_SCHEMA = "file_name string, " + ", ".join(
    f"{name} bigint" for name in ingest.FILE_COUNT_COLUMNS
)
LABELS_SCHEMA = (
    "app_id bigint, target int, outcome_id bigint, reported_at timestamp_ntz"
)


def _merge_file_counts(tallies: DataFrame) -> DataFrame:
    return merge_counts([tallies], ["file_name"])


def read_file_counts(outputs: Outputs) -> DataFrame:
    """Read the line counts maintained by :func:`stream_ingest`, one row per file."""
    return outputs.upserted("tally", FILE_COUNTS_SCHEMA, _merge_file_counts)


def read_labels(outputs: Outputs) -> DataFrame:
    """Read the labels maintained by :func:`stream_outcome_upsert`, one row per application."""
    return outputs.upserted("labels", LABELS_SCHEMA, latest_verdicts)


def stream_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Ingest raw lines as they arrive, and maintain per-file line counts in ``tally``.

    Valid lines are appended to ``applications`` and rejected lines to ``quarantine``.
    """

    def write_batch(batch: DataFrame, previous: Outputs, snapshot: Snapshot) -> None:
        with cached(ingest.validate_lines(batch)) as validated:
            snapshot.write(
                applications=ingest.parse_valid_lines(validated),
                quarantine=ingest.rejected_lines(validated),
                tally=ingest.count_lines_by_file(validated),
            )

    lines = stream_table(spark, data_dir, "application_lines", files_per_batch)
    incremental_tables = {
        "applications": None,
        "quarantine": None,
        "tally": _merge_file_counts,
    }
    return read_file_counts(
        run_stream(lines, write_batch, output_dir, every, incremental_tables)
    )


def stream_outcome_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Upsert outcomes into ``labels``. A correction replaces a label only if it is newer."""

    def write_batch(batch: DataFrame, previous: Outputs, snapshot: Snapshot) -> None:
        snapshot.write(labels=standing_verdicts(batch))

    reports = stream_table(spark, data_dir, "outcomes", files_per_batch)
    return read_labels(
        run_stream(reports, write_batch, output_dir, every, {"labels": latest_verdicts})
    )
