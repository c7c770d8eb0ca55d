"""Atomic, versioned outputs that make jobs safe to interrupt and rerun.

Each run writes its tables to a new numbered directory, a *snapshot*, then writes a commit marker.
Readers use the latest committed snapshot, so they never see partial output.
Nothing is overwritten or deleted; expiring old snapshots is left to the storage retention policy.
"""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import run_in_parallel, resolve_output_folder
from riskloom.sources import files
from riskloom.sources.tables import table_path

log = logging.getLogger(__name__)

_COMMIT_MARKER = "_COMPLETE"

# Parquet compresses each page independently, so large pages are needed to compress values that
# repeat thousands of rows apart.
_COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.size": 2 << 20,
    "parquet.page.row.count.limit": 1 << 18,
    "parquet.block.size": 32 << 20,
}


class Snapshot:
    """The output tables of a single run, with the same layout as a data directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.number = int(path.rpartition("/")[2].partition("-")[0])
        self._schemas = {}

    def write(self, **tables: DataFrame) -> None:
        """Write tables as Parquet in parallel."""
        run_in_parallel(
            self.spark, [partial(self._write_table, *table) for table in tables.items()]
        )

    def write_compact(self, **tables: DataFrame) -> None:
        """Write with slower but much stronger compression, for tables larger than their input."""
        for name, df in tables.items():
            self._write_table(name, df, **_COMPACT_WRITE_OPTIONS)

    def _write_table(self, name: str, df: DataFrame, **options: object) -> None:
        df.write.options(**options).parquet(table_path(self.path, name))
        self._schemas[name] = df.schema

    def write_by(self, partition_col: str, **tables: DataFrame) -> None:
        """Write tables partitioned by ``partition_col`` to allow partition pruning."""
        for name, df in tables.items():
            df.write.partitionBy(partition_col).parquet(table_path(self.path, name))
            self._schemas[name] = df.schema
            # An empty DataFrame writes no partitions, so save the schema in a separate empty table.
            df.limit(0).write.parquet(table_path(self.path, f"{name}_columns"))

    def read_by(self, name: str) -> DataFrame:
        """Read a table written by :meth:`write_by`, restoring the original column order."""
        if name not in self._schemas:
            self._schemas[name] = self.read(f"{name}_columns").schema
        return self.read(name).select(self._schemas[name].names)

    def read(self, name: str) -> DataFrame:
        """Read a table from this snapshot."""
        reader = self.spark.read
        if name in self._schemas:
            reader = reader.schema(self._schemas[name])
        return reader.parquet(table_path(self.path, name))


def list_committed_snapshots(spark: SparkSession, folder: str) -> list[Snapshot]:
    """List committed snapshots, oldest first, keeping only the latest for each snapshot number."""
    markers = files.glob_paths(spark, f"{folder}/[0-9]*/{_COMMIT_MARKER}")
    snapshots = [
        Snapshot(spark, marker.removesuffix(f"/{_COMMIT_MARKER}")) for marker in markers
    ]
    return list({snapshot.number: snapshot for snapshot in snapshots}.values())


def get_latest_snapshot(spark: SparkSession, folder: str) -> Snapshot | None:
    """Return the latest committed snapshot, or None if no run has finished."""
    snapshots = list_committed_snapshots(spark, folder)
    return snapshots[-1] if snapshots else None


@contextmanager
def new_edition(
    spark: SparkSession, folder: str | None, number: int | None = None
) -> Iterator[Snapshot]:
    """Yield a new snapshot and commit it only if the block exits without an exception."""
    if number is None:
        latest = get_latest_snapshot(spark, folder) if folder else None
        number = latest.number + 1 if latest else 0
    dir_name = f"{number:08d}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
    snapshot = Snapshot(spark, f"{resolve_output_folder(spark, folder)}/{dir_name}")
    yield snapshot
    files.touch(spark, f"{snapshot.path}/{_COMMIT_MARKER}")
    log.info("Published %s", snapshot.path)


def publish(spark: SparkSession, folder: str | None, **tables: DataFrame) -> Snapshot:
    """Atomically publish ``tables`` as a new snapshot that supersedes the previous output."""
    with new_edition(spark, folder) as snapshot:
        snapshot.write(**tables)
    return snapshot


def get_or_build_snapshot(
    spark: SparkSession, folder: str | None, build: Callable[[str], Snapshot]
) -> Snapshot:
    """Return the latest committed snapshot in ``folder``, falling back to ``build(folder)``."""
    folder = resolve_output_folder(spark, folder)
    if snapshot := get_latest_snapshot(spark, folder):
        log.info("Keeping the finished output in %s", snapshot.path)
        return snapshot
    return build(folder)


def append_new_rows(df: DataFrame, folder: str, name: str, key: str) -> None:
    """Append only rows whose key is not already in the table, so reruns are idempotent."""
    spark = df.sparkSession
    path = table_path(folder, name)
    if files.exists(spark, path):
        df = df.join(spark.read.schema(df.schema).parquet(path), key, "left_anti")
    df.write.mode("append").parquet(path)
