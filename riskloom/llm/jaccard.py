"""Exact Jaccard similarity self-join and clustering on word shingles, using PartEnum signatures.

1. The first pass fingerprints each set to find exact duplicates, and counts frequent shingles.
2. The second pass shuffles signatures (about one per two words) and drops those unique to one set.
3. Sets that share a signature form a candidate bucket, verified by :mod:`riskloom.llm.buckets`.

Shingles are 64-bit hashes, and fingerprints are 128 bits.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import aggregate
from riskloom.llm import postings
from riskloom.llm.buckets import resolve_buckets
from riskloom.llm.components import with_root
from riskloom.llm.frames import (
    BLOCK_BYTES,
    chunks,
    filter_by_ids,
    select_id_and_text,
    join_aggregate,
    join_skewed,
    checkpoint_to_parquet,
)
from riskloom.llm.hashing import (
    SHINGLE_WORDS,
    to_sorted_sets,
    mix64,
    shingles,
    word_hashes,
)
from riskloom.llm.partenum import PartEnum
from riskloom.llm.ragged import Ragged, sizes_to_offsets, slices_by_budget

# Number of most frequent shingles ranked last in the signature order. Does not affect results.
COMMON_SHINGLES = 1 << 18
_FREQUENCY_SKETCH_SIZE = 1 << 23

# A signature is a potential hot key if all its shingles have at least this log2 repeat count.
HOT_COMMONNESS = 9

# Maximum number and minimum size of hot buckets, which are merged without shuffling their members.
HOT_BUCKETS, HOT_MEMBERS = 200_000, 64

_FINGERPRINT_COLUMNS = ["size", "sum", "mixed_sum"]
_BLOCK_STATS_SCHEMA = (
    "doc_id array<long>, size array<long>, sum array<long>, mixed_sum array<long>, "
    "parities array<array<long>>, cell array<int>, n array<int>"
)


def _shingle_sets(rows: pa.RecordBatch, width: int) -> Ragged:
    text_chunks = (chunk["text"] for chunk in chunks([rows], budget=1 << 18))
    return Ragged.joined(
        [to_sorted_sets(shingles(word_hashes(texts), width)) for texts in text_chunks]
    )


def _fingerprints(sets: Ragged) -> np.ndarray:
    sums = sets.sums(sets.values), sets.sums(mix64(sets.values))
    return np.array([sets.sizes, *(total.view(np.int64) for total in sums)])


def _deduplicate_sets(block: pa.RecordBatch, fingerprints: np.ndarray) -> np.ndarray:
    """Return the index of the row with the smallest id for each distinct set in a block."""
    id_order = np.argsort(block["doc_id"].to_numpy())
    return id_order[
        np.sort(np.unique(fingerprints[:, id_order], axis=1, return_index=True)[1])
    ]


def _parities(sets: Ragged) -> Ragged:
    """Return a bitmap per set with the parity of its counts in a power-of-two number of hash bins."""
    n_bits = np.maximum(1 << np.frexp(sets.sizes)[1].astype(int), 64)
    bit_offsets = sizes_to_offsets(n_bits)
    bit_idx = sets.values.view(int) & np.repeat(n_bits - 1, sets.sizes)
    counts = np.bincount(
        bit_idx + np.repeat(bit_offsets[:-1], sets.sizes), minlength=bit_offsets[-1]
    )
    return Ragged(np.packbits(counts & 1).view(np.int64), bit_offsets // 64)


def _compute_block_stats(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block with document fingerprints, parities and repeated shingle counts."""
    for block in chunks(batches, budget=BLOCK_BYTES):
        sets = _shingle_sets(block, width)
        fingerprints = _fingerprints(sets)
        distinct_sets = sets.take(_deduplicate_sets(block, fingerprints))
        hashes, counts = np.unique(distinct_sets.values, return_counts=True)
        sketch_entries = (hashes[counts > 1] % _FREQUENCY_SKETCH_SIZE).astype(
            np.int32
        ), counts[counts > 1].astype(np.int32)
        columns = (
            block["doc_id"],
            *fingerprints,
            _parities(sets).to_lists(),
            *sketch_entries,
        )
        yield pa.record_batch(
            [Ragged.of_one(x).to_lists() for x in columns],
            _BLOCK_STATS_SCHEMA.split()[::2],
        )


def _compute_signatures(
    scheme: PartEnum,
    width: int,
    common: pa.Table,
    n_shards: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the signatures of each block's distinct sets, grouped by shard.

    Potential hot keys are salted by document id across negative shard ids to avoid skew.
    """
    frequency_tiers = np.zeros(_FREQUENCY_SKETCH_SIZE, np.uint8)
    frequency_tiers[common["cell"].to_numpy()] = np.log2(common["n"].to_numpy())
    for block in chunks(batches, budget=BLOCK_BYTES):
        sets, signature_chunks = _shingle_sets(block, width), []
        distinct_idx = _deduplicate_sets(block, _fingerprints(sets))
        for rows in (
            distinct_idx[span]
            for span in slices_by_budget(
                sizes_to_offsets(sets.sizes[distinct_idx]), 1 << 14
            )
        ):
            set_idx, signatures, tiers = scheme.signatures(
                sets.take(rows), frequency_tiers
            )
            signature_chunks.append(
                (
                    block["doc_id"].to_numpy()[rows[set_idx]],
                    signatures.view(np.int64),
                    tiers,
                )
            )
        doc_ids, signatures, tiers = map(np.concatenate, zip(*signature_chunks))
        salted_shard_ids = ~postings.assign_shards(doc_ids, n_shards)
        shard_ids = np.where(
            tiers >= HOT_COMMONNESS, salted_shard_ids, signatures % n_shards
        )
        yield postings.group_by_shard(shard_ids, signatures, doc_ids)


def _bucket_shared_signatures(shard: pa.Table) -> pa.Table:
    """Bucket documents by shared signature, deduplicating buckets with identical members.

    Salted (negative) shards have incomplete posting lists, so they pass through unfiltered.
    """
    signatures, doc_ids = postings.flatten(shard)
    if shard["shard"][0].as_py() < 0:
        return pa.table({"bucket": signatures, "doc_id": doc_ids})
    posting_lists = postings.build_posting_lists(signatures, doc_ids)
    shared_lists = posting_lists.take(np.flatnonzero(posting_lists.sizes > 1))
    bucket_ids, first_idx = np.unique(postings.names(shared_lists), return_index=True)
    distinct_lists = shared_lists.take(first_idx)
    return pa.table(
        {"bucket": bucket_ids[distinct_lists.owners], "doc_id": distinct_lists.values}
    )


def _bucket_members(
    rows: DataFrame, block_stats: DataFrame, scheme: PartEnum, width: int
) -> DataFrame:
    sketch_counts = aggregate(
        block_stats.selectExpr("inline(arrays_zip(cell, n))"), ["cell"], "sum(n) AS n"
    )
    common = (
        sketch_counts.where("n > 2")
        .orderBy(F.desc("n"), "cell")
        .limit(COMMON_SHINGLES)
        .toArrow()
    )
    n_shingles = (
        block_stats.selectExpr("explode(size) AS size").agg(F.sum("size")).first()[0]
        or 0
    )
    n_shards = postings.choose_shard_count(rows.sparkSession, n_shingles // 2)
    signatures = rows.mapInArrow(
        partial(_compute_signatures, scheme, width, common, n_shards), postings.SCHEMA
    )
    return signatures.groupBy("shard").applyInArrow(
        _bucket_shared_signatures, "bucket long, doc_id long"
    )


def _merge_buckets(members: DataFrame) -> DataFrame:
    """Merge buckets with the same minimum id, since near-duplicates share hundreds of signatures."""
    bucket_stats = aggregate(
        members, ["bucket"], "count(*) AS total", "min(doc_id) AS least"
    )
    buckets = checkpoint_to_parquet(bucket_stats.where("total > 1"))
    largest_buckets = buckets.where(f"total >= {HOT_MEMBERS}").orderBy(
        F.desc("total"), "bucket"
    )
    hot_keys = checkpoint_to_parquet(
        largest_buckets.limit(HOT_BUCKETS).select("bucket")
    )
    return (
        join_skewed(members, buckets, hot_keys)
        .selectExpr("least AS bucket", "doc_id")
        .distinct()
    )


def _fetch_shingle_sets(rows: DataFrame, width: int, ids: DataFrame) -> DataFrame:
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            values, offsets = _shingle_sets(chunk, width)
            shingle_lists = Ragged(values.view(np.int64), offsets).to_lists()
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "shingles": shingle_lists}
            )

    requested_rows = filter_by_ids(rows, ids, "left_semi")
    return checkpoint_to_parquet(
        requested_rows.mapInArrow(compute_shingles, "doc_id long, shingles array<long>")
    )


def cluster_by_jaccard(
    docs: DataFrame, scheme: PartEnum = PartEnum(), width: int = SHINGLE_WORDS
) -> DataFrame:
    """Cluster near-duplicates, returning ``n_shingles`` and ``component_id`` per ``doc_id``.

    Texts are split on ASCII whitespace, with A-Z lowercased. Each full text becomes a set of
    distinct ``width``-word shingles; a shorter text becomes a single shingle. Two sets are linked
    if their similarity meets the scheme's threshold, and ``component_id`` is the smallest id in
    the connected component. Null texts and texts without words have an empty set and never match.

    Rows with a null id are dropped. Rows sharing an id produce one output row, which counts them
    in ``n_rows``, is linked through all their texts and reports the largest set size. Other
    columns are ignored, and empty input produces empty output.
    """
    rows = select_id_and_text(docs)
    block_stats = checkpoint_to_parquet(
        rows.mapInArrow(partial(_compute_block_stats, width), _BLOCK_STATS_SCHEMA)
    )
    fingerprints = block_stats.select(
        F.inline(F.arrays_zip("doc_id", *_FINGERPRINT_COLUMNS))
    )
    canonical_ids = aggregate(
        fingerprints.where("size > 0"), _FINGERPRINT_COLUMNS, "min(doc_id) AS first"
    )
    doc_to_canonical = checkpoint_to_parquet(
        join_aggregate(fingerprints, canonical_ids, _FINGERPRINT_COLUMNS).select(
            "doc_id", "first", "size"
        )
    )

    members = _merge_buckets(
        checkpoint_to_parquet(_bucket_members(rows, block_stats, scheme, width))
    )
    roots = resolve_buckets(
        members.join(doc_to_canonical, "doc_id")
        .where("doc_id = first")
        .select("bucket", "doc_id", "size"),
        doc_to_canonical.select("doc_id", "first"),
        block_stats.selectExpr("inline(arrays_zip(doc_id, parities))"),
        partial(_fetch_shingle_sets, rows, width),
        scheme.percent,
    )
    doc_stats = aggregate(
        fingerprints, ["doc_id"], "max(size) AS n_shingles", "count(*) AS n_rows"
    )
    return with_root(doc_stats, roots, "doc_id", "component_id")


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one full row for the smallest id in each group, plus all rows with a null id.

    If several rows share that id, keep the one whose JSON sorts first. Only those rows are
    shuffled to break the tie.
    """
    duplicates = checkpoint_to_parquet(
        groups.where("doc_id != component_id OR n_rows > 1")
    )
    unique_docs = filter_by_ids(docs, duplicates.select("doc_id"), "left_anti")
    if not (
        repeated_ids := duplicates.where("doc_id = component_id").select("doc_id")
    ).count():
        return unique_docs
    rows = filter_by_ids(docs, repeated_ids, "left_semi").selectExpr(
        "doc_id", "struct(*) AS row"
    )
    deduplicated = aggregate(rows, ["doc_id"], "min_by(row, to_json(row)) AS row")
    return unique_docs.union(deduplicated.select("row.*"))
