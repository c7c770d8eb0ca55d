"""Training rows as cached NumPy blocks, for iterative algorithms.

This is the only place where the library uses the RDD API: a pass over a cached RDD needs no query
planning and no row conversion. Lost blocks are recomputed from their lineage.
"""

import gc
import math
import pickle
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from riskloom.functions.inputs import Block, NumericColumnPacker, concat_blocks

BATCHES_PER_BLOCK = 8
ROWS_PER_COMPACT_BLOCK = 80_000

# A table with fewer rows per core than this has too few file splits to balance the tasks. It is
# repartitioned evenly instead, while avoiding very small partitions.
REPARTITION_ROWS_PER_CORE = 1_000_000
MIN_ROWS_PER_TASK = 5_000
MAX_ROWS_PER_TASK = 16_000_000

# Blocks are already pickled. This level avoids serialising and copying them again on each pass.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER

# Target number of partial sums merged at each node of the tree reduction.
FAN_IN = 16


class SerializedTask:
    """A task function with bound arguments, serialised once and reused across passes."""

    def __init__(self, function: Callable, *bound_args: object):
        self._function = partial(function, *bound_args)
        self._pickled = cloudpickle.dumps(self._function)

    def __call__(self, *args: object) -> object:
        return self._function(*args)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def label_columns(cohorts: Iterable[str]) -> list[str]:
    """Return select expressions for ``target`` and one membership flag per cohort condition."""
    memberships = (
        f"({condition}) AS cohort_{index}" for index, condition in enumerate(cohorts)
    )
    return ["tinyint(target) AS target", *memberships]


def get_cohort_mask(block: Block, index: int) -> np.ndarray:
    """Return the mask that :func:`label_columns` stored for the cohort at ``index``."""
    return block[f"cohort_{index}"]


def _map_blocks(
    df: DataFrame, convert: Callable[[Block], pa.RecordBatch], schema: str
) -> DataFrame:
    packer = NumericColumnPacker(df.dtypes)

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for group in batched(
            map(packer.to_block, filter(len, batches)), BATCHES_PER_BLOCK
        ):
            yield convert(concat_blocks(group))

    return df.selectExpr(*packer.columns).mapInArrow(convert_partition, schema)


def _balanced_task_count(df: DataFrame, n_rows: int) -> int:
    """Return a task count that is a multiple of the core count, unless tasks would be too small."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(n_rows / (cores * MAX_ROWS_PER_TASK))
    return max(1, min(tasks_per_core * cores, round(n_rows / MIN_ROWS_PER_TASK)))


def _deserialize_blocks(serialized_df: DataFrame) -> RDD:
    return serialized_df.rdd.map(lambda row: pickle.loads(row.block))


@contextmanager
def _persisted(blocks: RDD) -> Iterator[RDD]:
    try:
        yield blocks.persist(BLOCK_STORAGE_LEVEL)
    finally:
        blocks.unpersist()


def cached_blocks(
    df: DataFrame, n_rows: int, prepare: Callable[[Block], object] = dict
) -> AbstractContextManager[RDD]:
    """Cache about ``n_rows`` rows on the executors as blocks, applying ``prepare`` to each block."""

    def serialize_block(block: Block) -> pa.RecordBatch:
        return pa.record_batch({"block": [pickle.dumps(prepare(block))]})

    if (
        n_rows
        < df.sparkSession.sparkContext.defaultParallelism * REPARTITION_ROWS_PER_CORE
    ):
        df = df.repartition(_balanced_task_count(df, n_rows))
    return _persisted(
        _deserialize_blocks(_map_blocks(df, serialize_block, "block binary"))
    )


def _coalesce_blocks(pieces: Iterator[Block]) -> Iterator[Block]:
    for first in pieces:
        group, n_rows = [first], len(first["key"])
        while n_rows < ROWS_PER_COMPACT_BLOCK and (block := next(pieces, None)):
            group.append(block)
            n_rows += len(block["key"])
        yield concat_blocks(group)


def compact_blocks(
    df: DataFrame,
    n_rows: int,
    compress: Callable[[Block], Block],
    prepare: Callable[[Block], object],
) -> AbstractContextManager[RDD]:
    """Like :func:`cached_blocks`, but always rebalanced so that no core idles over many passes.

    Only the output of ``compress`` is shuffled: integer columns, including a hashed ``key``. A
    row's partition depends only on its own values, so partitioning is deterministic across retries.
    """
    n_tasks = _balanced_task_count(df, n_rows)

    def partition_block(block: Block) -> pa.RecordBatch:
        block = compress(block)
        partition_ids = (sum(block.values()) % n_tasks).astype(
            np.min_scalar_type(n_tasks)
        )
        order = partition_ids.argsort(kind="stable")
        sizes = np.bincount(partition_ids)
        nonempty_ids = np.flatnonzero(sizes)
        serialized_blocks = [
            pickle.dumps(
                {name: column.take(row_indices) for name, column in block.items()}
            )
            for row_indices in np.split(order, sizes[nonempty_ids].cumsum()[:-1])
        ]
        return pa.record_batch(
            {"task": nonempty_ids.astype(np.int32), "block": serialized_blocks}
        )

    partitioned_df = _map_blocks(
        df, partition_block, "task int, block binary"
    ).repartitionById(n_tasks, "task")
    return _persisted(
        _deserialize_blocks(partitioned_df).mapPartitions(_coalesce_blocks).map(prepare)
    )


def _freeze_loaded_modules() -> None:
    """Freeze a worker's loaded objects once, so garbage collection after each task skips them.

    Counting frozen objects would take as long as a small task, so this checks whether
    ``sys.modules`` is still unfrozen instead.
    """
    if any(tracked is sys.modules for tracked in gc.get_objects()):
        gc.freeze()


def sum_over_blocks(
    blocks: RDD, summarise: Callable[[Iterator[Block]], list[np.ndarray]]
) -> list[np.ndarray]:
    """Summarise each partition as a list of arrays and sum the lists element-wise, in one pass."""

    def summarise_partition(partition: Iterator[Block]) -> Iterator[list[np.ndarray]]:
        _freeze_loaded_modules()
        yield summarise(partition)

    depth = max(1, math.ceil(math.log(blocks.getNumPartitions(), FAN_IN)))
    partial_sums = blocks.mapPartitions(summarise_partition)
    return partial_sums.treeReduce(
        lambda left, right: list(map(np.add, left, right)), depth
    )
