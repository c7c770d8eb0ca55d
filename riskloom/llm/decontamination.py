"""Find short benchmark items inside long documents using size-partitioned MinHash containment.

MinHash estimates Jaccard similarity, which is near zero for a short item in a long text. As in LSH
Ensemble (Zhu et al., 2016), the items are therefore partitioned by size, and each partition
converts the containment threshold into its own Jaccard threshold. Documents are split into
overlapping windows of twice the partition's size, so any copied item falls entirely within one.
Candidates are verified against all shingles of the document, so there are no false positives.

The index is shipped to the executors, so documents are never shuffled. Large benchmarks are
processed in blocks.
"""

import math
import string
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.frames import chunks, filter_by_ids, select_id_and_text
from riskloom.llm.hashing import (
    SHINGLE_WORDS,
    WHITE_SPACE,
    to_sorted_sets,
    mix64,
    shingles,
    sorted_distinct,
    word_hashes,
)
from riskloom.llm.ragged import Ragged, concat_ranges
from riskloom.runtime import materialize

CONTAINMENT = 0.8

# Maximum false-negative probability for an item that just meets the threshold within one passage.
MISS_RATE = 1e-6

# Approximate amount of benchmark text indexed per pass over the documents.
BLOCK_BYTES = 16 << 20

_SEPARATORS = WHITE_SPACE + string.punctuation.encode()
_LEAKS_SCHEMA = "doc_id bigint, item_id bigint, containment double"


class _SizePartition:
    """MinHash buckets for the items whose shingle count is in ``(size / 2, size]``."""

    def __init__(self, sets: Ragged, members: np.ndarray, size: int, threshold: float):
        item_sets = sets.take(members)
        self._size = size
        self._least_shared = threshold * item_sets.sizes.min()
        jaccard = self._least_shared / (
            2 * size + item_sets.sizes.min() - self._least_shared
        )
        # At such low similarities, one hash per band needs by far the fewest hashes overall.
        n_hashes = math.ceil(math.log(MISS_RATE) / math.log1p(-jaccard))
        self._multipliers = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        hashes32 = item_sets.values.astype(np.uint32)
        starts = item_sets.offsets[:-1]
        minhashes = np.array(
            [np.minimum.reduceat(hashes32 * m, starts) for m in self._multipliers]
        )
        keys = (np.arange(n_hashes)[:, None] << 32 | minhashes).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._items = np.tile(members.astype(np.int32), n_hashes)[order]
        # This prefilter lets nearly all windows skip the binary search over the keys.
        self._may_occur = np.zeros(1 << min((32 * len(keys)).bit_length(), 24), bool)
        self._may_occur[minhashes & (len(self._may_occur) - 1)] = True

    def _window_minima(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return the MinHash values by hash function and window, and each window's text index."""
        n_halves = np.where(
            texts.sizes + 1 > self._least_shared, -(-texts.sizes // self._size), 0
        )
        text_idx = np.repeat(np.arange(len(n_halves)), n_halves)
        starts = texts.offsets[text_idx] + self._size * concat_ranges(0, n_halves)
        positions = np.minimum(
            starts + np.arange(self._size)[:, None], texts.offsets[text_idx + 1] - 1
        )
        halves = texts.values[positions].astype(np.uint32)
        minhashes = np.array(
            [(halves * multiplier).min(axis=0) for multiplier in self._multipliers]
        )
        next_half = np.arange(len(text_idx)) + (
            starts + self._size < texts.offsets[text_idx + 1]
        )
        return np.minimum(minhashes, minhashes.take(next_half, axis=1)), text_idx

    def candidates(self, texts: Ragged) -> np.ndarray:
        """Return text and item indices that share a bucket, packed as ``text << 32 | item``."""
        minhashes, text_idx = self._window_minima(texts)
        hits = np.flatnonzero(
            self._may_occur.take(minhashes & (len(self._may_occur) - 1))
        )
        band, window = np.divmod(hits, len(text_idx))
        keys = band << 32 | minhashes.take(hits)
        start, stop = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        n_items = stop - start
        return (
            np.repeat(text_idx[window], n_items) << 32
            | self._items[concat_ranges(start, n_items)]
        )


class _WidthIndex:
    """Item shingle sets for one shingle width, partitioned by power-of-two set size."""

    def __init__(self, words: Ragged, threshold: float, width: int):
        self._threshold, self._width = threshold, width
        self._sets = to_sorted_sets(shingles(words, width))
        non_empty = np.flatnonzero(self._sets.sizes)
        sizes = 1 << np.frexp(self._sets.sizes[non_empty] - 1)[1]
        self._partitions = [
            _SizePartition(self._sets, non_empty[sizes == size], size, threshold)
            for size in np.unique(sizes).tolist()
        ]

    def matches(self, words: Ragged) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the text index, item indices and exact containments for each matching text."""
        sequences = shingles(words, self._width)
        packed_pairs = [
            np.zeros(0, int),
            *(part.candidates(sequences) for part in self._partitions),
        ]
        text_indices, item_indices = np.divmod(
            sorted_distinct(np.concatenate(packed_pairs)), 1 << 32
        )
        candidates = Ragged(
            item_indices, np.searchsorted(text_indices, np.arange(len(words.offsets)))
        )
        for text_idx in np.flatnonzero(candidates.sizes):
            text_shingles = np.sort(sequences.row(text_idx))
            item_sets = self._sets.take(candidates.row(text_idx))
            in_text = (
                text_shingles.take(
                    np.searchsorted(text_shingles, item_sets.values), mode="clip"
                )
                == item_sets.values
            )
            containments = item_sets.sums(in_text) / item_sets.sizes
            if (is_match := containments >= self._threshold).any():
                yield text_idx, candidates.row(text_idx)[is_match], containments[
                    is_match
                ]


class ContainmentIndex:
    """Benchmark items indexed by shingle width: ``width``, or the item's word count if smaller."""

    def __init__(self, texts: pa.Array, threshold: float, width: int):
        words = word_hashes(texts, _SEPARATORS)
        widths = np.minimum(words.sizes, width)
        self._indexes = []
        for item_width in np.unique(widths[widths > 0]).tolist():
            members = np.flatnonzero(widths == item_width)
            self._indexes.append(
                (members, _WidthIndex(words.take(members), threshold, item_width))
            )

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield the text index, item indices and containments per width and matching text."""
        words = word_hashes(texts, _SEPARATORS)
        for members, index in self._indexes:
            for text_idx, item_indices, containments in index.matches(words):
                yield text_idx, members[item_indices], containments


def _search_index(
    docs: DataFrame, items: pa.Table, threshold: float, width: int
) -> DataFrame:
    index = ContainmentIndex(items["text"].combine_chunks(), threshold, width)
    item_ids = items["item_id"].to_numpy()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, budget=1 << 19):
            doc_ids = chunk["doc_id"].to_numpy()
            matches = [
                (
                    np.full(len(item_indices), doc_ids[text_idx]),
                    item_ids[item_indices],
                    containments,
                )
                for text_idx, item_indices, containments in index.matches(chunk["text"])
            ]
            if matches:
                yield pa.record_batch(
                    list(map(np.concatenate, zip(*matches))), _LEAKS_SCHEMA.split()[::2]
                )

    return materialize(docs.mapInArrow(search, _LEAKS_SCHEMA))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = CONTAINMENT,
    width: int = SHINGLE_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` for each item found in a document.

    Containment is the fraction of the item's distinct ``width``-word shingles found anywhere in the
    document; ``threshold`` is inclusive. ASCII case and punctuation are ignored. An item with fewer
    words matches any document that contains them consecutively. Null or empty texts and rows with a
    null id never match. Items are deduplicated, but duplicate documents are reported each time.
    Other columns are ignored, and the result is empty if either input is empty.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The containment threshold must be above 0 and at most 1.")
    doc_texts = select_id_and_text(docs)
    items = select_id_and_text(benchmark, "item_id").distinct()
    # An item's buckets use about as much memory as a few hundred bytes of its text.
    n_bytes = items.selectExpr("coalesce(sum(octet_length(text) + 500), 1)").first()[0]
    n_blocks = math.ceil(n_bytes / block_bytes)
    block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    blocks = (items.where(block_id == i).toArrow() for i in range(n_blocks))
    return reduce(
        DataFrame.union,
        (_search_index(doc_texts, block, threshold, width) for block in blocks),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Remove the documents flagged by :func:`find_leaks` from ``docs``, keeping all columns."""
    return filter_by_ids(docs, leaks.select("doc_id"), "left_anti")
