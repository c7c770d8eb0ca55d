"""Run streaming queries with exactly-once output.

Micro-batch n writes snapshot n, computed only from that batch and the snapshots before n. Writes
are therefore idempotent: a batch replayed after a restart overwrites its snapshot with equal data.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from riskloom.runtime import resolve_output_folder
from riskloom.sources.editions import Snapshot, new_edition
from riskloom.streaming.outputs import MergeFunction, Outputs, batch_subfolder

FILES_PER_BATCH = 1_000

# Keyed state outgrows the heap, so it is stored in RocksDB.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row per key. Duplicates can arrive arbitrarily late, so state never expires.

    Each task deduplicates locally before the shuffle, so a hot key cannot overload a single task.
    """

    @F.arrow_udf(BooleanType())
    def is_first_in_arrow_batch(keys: pa.Array) -> pa.Array:
        return pa.array(~keys.to_pandas().duplicated())

    return stream.where(
        is_first_in_arrow_batch.asNondeterministic()(key)
    ).dropDuplicates([key])


@contextmanager
def _default_state_store_settings(spark: SparkSession) -> Iterator[None]:
    """Apply defaults for unset state store settings to queries started within the block."""
    unset_keys = [name for name in STATE_SETTINGS if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, STATE_SETTINGS[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, Outputs, Snapshot], None],
    output_dir: str | None,
    every: str | None,
    incremental_tables: Mapping[str, MergeFunction | None] | None = None,
) -> Outputs:
    """Call ``write_batch(batch, previous outputs, new snapshot)`` for each micro-batch.

    ``every`` is a trigger interval such as '1 minute'. Without it the stream stops once it has
    caught up. For ``incremental_tables``, ``write_batch`` writes only the current batch's rows.
    """
    spark = stream.sparkSession
    folder = resolve_output_folder(spark, output_dir)
    outputs = Outputs.of(spark, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        nonlocal outputs
        previous = (
            outputs
            if outputs.n_batches == batch_id
            else Outputs.of(spark, folder, batch_id)
        )
        with new_edition(
            batch.sparkSession, batch_subfolder(folder, batch_id), batch_id
        ) as snapshot:
            write_batch(batch, previous._replace(spark=batch.sparkSession), snapshot)
            updated = previous.extended(snapshot, incremental_tables or {})
        outputs = updated

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{folder}/progress")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    with _default_state_store_settings(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return outputs
