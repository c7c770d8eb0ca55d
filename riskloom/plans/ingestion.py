"""Ingestion of raw application files into the typed table read by downstream jobs."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.applicant import FIELDS
from riskloom.operators.ingest import validate_lines, rejected_lines, parse_all_lines
from riskloom.runtime import run_in_parallel
from riskloom.sources.editions import Snapshot, get_or_build_snapshot, new_edition
from riskloom.sources.raw_files import (
    read_application_lines,
    read_ingested,
    write_ingested,
)

__all__ = ["ingest_raw_lines", "ingest_rejects"]

log = logging.getLogger(__name__)


def read_accepted_rows(edition: Snapshot) -> DataFrame:
    """Read the accepted applications from Parquet, which is splittable and already parsed."""
    return edition.read("lines").where("accepted").select("line_id", *FIELDS, "target")


def ingest(lines: DataFrame, output_dir: str) -> Snapshot:
    """Parse ``lines`` once, writing valid records as CSV and malformed ones to ``rejects``."""
    observation = Observation()
    with new_edition(lines.sparkSession, output_dir) as snapshot:
        snapshot.write(lines=parse_all_lines(validate_lines(lines)))
        accepted_df = read_accepted_rows(snapshot).observe(
            observation, F.count("*").alias("rows")
        )
        write_actions = [
            partial(write_ingested, accepted_df, snapshot.path),
            partial(snapshot.write, rejects=rejected_lines(snapshot.read("lines"))),
        ]
        run_in_parallel(lines.sparkSession, write_actions)
    log.info("Saved %d applications", observation.get["rows"])
    return snapshot


def ingest_raw_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Parse raw space-delimited lines into a typed, labelled CSV table and return it.

    A committed snapshot is reused; incomplete output is rebuilt.
    """
    lines = read_application_lines(spark, data_dir)
    return read_ingested(
        spark, get_or_build_snapshot(spark, output_dir, partial(ingest, lines)).path
    )


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed line with its rejection reason so it can be fixed upstream."""
    return rejected_lines(validate_lines(read_application_lines(spark, data_dir)))
