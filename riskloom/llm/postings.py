"""Group (hash, document) pairs into posting lists at scale, shuffling them as per-shard arrays."""

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from riskloom.llm.hashing import mix64
from riskloom.llm.ragged import Ragged

SCHEMA = "shard int, hash array<long>, doc_id array<long>"

POSTINGS_PER_SHARD = 250_000


def choose_shard_count(spark: SparkSession, n_postings: int) -> int:
    """Choose enough shards to keep each well within task memory and balance load across tasks."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(8 * n_partitions, n_postings // POSTINGS_PER_SHARD)


def assign_shards(doc_ids: np.ndarray, n_shards: int) -> np.ndarray:
    """Hash-partition documents into shards, so that patterns in the ids do not cause skew."""
    return mix64(doc_ids.view(np.uint64)).view(np.int64) % n_shards


def group_by_shard(
    shard_ids: np.ndarray, hashes: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    """Return one :data:`SCHEMA` row per non-empty shard."""
    order = np.argsort(shard_ids, kind="stable")
    distinct_shards, starts = np.unique(
        shard_ids[order].astype(np.int32), return_index=True
    )
    offsets = np.append(starts, len(order))
    list_columns = (
        Ragged(values[order], offsets).to_lists() for values in (hashes, doc_ids)
    )
    return pa.record_batch([distinct_shards, *list_columns], SCHEMA.split()[::2])


def flatten(shard: pa.Table) -> list[np.ndarray]:
    """Flatten a shard's rows into arrays of hashes and document ids."""
    return [
        shard[name].combine_chunks().flatten().to_numpy() for name in ("hash", "doc_id")
    ]


def build_posting_lists(hashes: np.ndarray, doc_ids: np.ndarray) -> Ragged:
    """Return the document ids for each distinct hash."""
    order = np.argsort(hashes)
    starts = np.flatnonzero(np.diff(hashes[order])) + 1
    return Ragged(doc_ids[order], np.concatenate([[0], starts, [len(order)]]))


def names(posting_lists: Ragged) -> np.ndarray:
    """Return an order-independent hash of each posting list."""
    return posting_lists.sums(mix64(~mix64(posting_lists.values.view(np.uint64)))).view(
        np.int64
    )
