"""Streaming output tables whose maintenance cost scales with the batch, not the full history.

An incremental table is a list of parts, recorded in each snapshot's manifest. Each batch adds one
part. Compaction is size-tiered: parts of similar size are merged once there are several. A row is
thus rewritten each time the table grows by that factor, and readers open a few parts per tier.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.runtime import run_in_parallel, create_small_dataframe
from riskloom.sources import files
from riskloom.sources.editions import Snapshot, list_committed_snapshots
from riskloom.sources.tables import table_path

PARTS_PER_MERGE = 8

# Compacting append-only tables only reduces the file count, so parts this large are skipped.
FULL_PART_ROWS = 50_000_000

# Snapshots are grouped into subfolders to keep directory listings small as batches accumulate.
BATCHES_PER_SUBFOLDER = 1_000

_MANIFEST = "_parts.json"

Schema = str | StructType

# Reduces a table to one row per key. Append-only tables use None instead.
MergeFunction = Callable[[DataFrame], DataFrame]


class TablePart(NamedTuple):
    """Part of a table stored in one snapshot, with its path relative to the output folder."""

    path: str
    n_rows: int


def batch_subfolder(folder: str, batch_id: int) -> str:
    """Return the subfolder for a micro-batch's snapshot."""
    return f"{folder}/batches-{batch_id // BATCHES_PER_SUBFOLDER:06d}"


def _find_compaction_start(parts: Sequence[TablePart], is_append_only: bool) -> int:
    """Return the index of the oldest part with enough newer rows to compact, or ``len(parts)``."""
    start, n_newer_rows = len(parts), 0
    for index, part in reversed(list(enumerate(parts))):
        if is_append_only and part.n_rows >= FULL_PART_ROWS:
            break
        if n_newer_rows >= (PARTS_PER_MERGE - 1) * part.n_rows:
            start = index
        n_newer_rows += part.n_rows
    return start


class Outputs(NamedTuple):
    """A stream's output tables as of one snapshot. Reading an empty table requires a ``schema``."""

    spark: SparkSession
    folder: str
    edition: Snapshot | None
    parts: Mapping[str, Sequence[TablePart]]

    @classmethod
    def of(
        cls, spark: SparkSession, output_dir: str, before: float = float("inf")
    ) -> "Outputs":
        """Load the latest committed outputs, or those ``before`` a batch, even of a live stream."""
        for subfolder in reversed(files.glob_paths(spark, f"{output_dir}/batches-*")):
            if snapshots := [
                s
                for s in list_committed_snapshots(spark, subfolder)
                if s.number < before
            ]:
                manifest = json.loads(
                    files.read_text(spark, f"{snapshots[-1].path}/{_MANIFEST}")
                )
                parts = {
                    name: [TablePart(*part) for part in entries]
                    for name, entries in manifest.items()
                }
                return cls(spark, output_dir, snapshots[-1], parts)
        return cls(spark, output_dir, None, {})

    @property
    def n_batches(self) -> int:
        """The number of micro-batches these tables cover."""
        return self.edition.number + 1 if self.edition else 0

    def _read(self, paths: Sequence[str], schema: Schema | None) -> DataFrame:
        if schema and not paths:
            return create_small_dataframe(self.spark, [], schema)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )

    def _paths(self, parts: Sequence[TablePart]) -> list[str]:
        return [f"{self.folder}/{part.path}" for part in parts]

    def current(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read a table that every batch rewrites in full."""
        return self._read(
            [table_path(self.edition.path, name)] if self.edition else [], schema
        )

    def appended(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read a table that every batch appends to."""
        return self._read(self._paths(self.parts.get(name, [])), schema)

    def upserted(self, name: str, schema: Schema, merge: MergeFunction) -> DataFrame:
        """Read an upserted table, merging its parts into one row per key."""
        df = self.appended(name, schema)
        return merge(df) if len(self.parts.get(name, [])) > 1 else df

    def paths_in_use(self) -> set[str]:
        """Return paths needed by readers or a last-batch replay. Other snapshot data may expire."""
        retained = self, Outputs.of(self.spark, self.folder, self.n_batches - 1)
        parts = [
            part
            for outputs in retained
            for entries in outputs.parts.values()
            for part in entries
        ]
        return {
            *self._paths(parts),
            *(outputs.edition.path for outputs in retained if outputs.edition),
        }

    def _grown(
        self, snapshot: Snapshot, name: str, merge: MergeFunction | None
    ) -> list[TablePart]:
        def make_part(table: str) -> TablePart:
            relative_path = "/".join(table_path(snapshot.path, table).split("/")[-3:])
            return TablePart(relative_path, snapshot.read(table).count())

        parts = [
            part for part in (*self.parts.get(name, []), make_part(name)) if part.n_rows
        ]
        start = _find_compaction_start(parts, merge is None)
        if start == len(parts):
            return parts
        df = self._read(self._paths(parts[start:]), snapshot.read(name).schema)
        snapshot.write(**{f"{name}_merged": merge(df) if merge else df})
        return [*parts[:start], make_part(f"{name}_merged")]

    def extended(
        self, snapshot: Snapshot, incremental_tables: Mapping[str, MergeFunction | None]
    ) -> "Outputs":
        """Add the next snapshot's rows to ``incremental_tables``, and write its manifest."""
        tasks = [
            partial(self._grown, snapshot, *table)
            for table in incremental_tables.items()
        ]
        parts = dict(zip(incremental_tables, run_in_parallel(self.spark, tasks)))
        files.write_text(self.spark, f"{snapshot.path}/{_MANIFEST}", json.dumps(parts))
        return self._replace(edition=snapshot, parts=parts)
