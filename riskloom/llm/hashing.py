"""Vectorized 64-bit hashing of words, word shingles and character n-grams over batches of texts."""

import string
import sys
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

SHINGLE_WORDS = 5
WHITE_SPACE = string.whitespace.encode()

# The increment and the two multipliers of the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SPACE_BYTE = ord(" ")


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Much faster than the equivalent hash-based ``np.unique``."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def word_bounds(
    texts: Ragged, separators: bytes = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words split on ``separators`` and text boundaries."""
    table = bytes(byte not in separators for byte in range(256))
    in_word = np.frombuffer(
        b"\0" + texts.values.tobytes().translate(table) + b"\0", bool
    )
    before, after = in_word[:-1], in_word[1:]
    is_boundary = before != after
    is_boundary[texts.offsets] = True
    return np.flatnonzero(is_boundary & after), np.flatnonzero(is_boundary & before)


def word_hashes(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Ragged:
    """Hash every word of each text after lowercasing A-Z."""
    lowered = Ragged.of_bytes(pc.ascii_lower(texts))
    starts, ends = word_bounds(lowered, separators)
    padded = np.append(lowered.values, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(lowered.values), "<u8", padded, strides=(1,))

    def hash_block(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - start
        return mix64(
            mix64(uint64_view[start] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64)
        )

    hashes = hash_block(starts, ends)
    long_words = np.flatnonzero(ends - starts > 8)
    n_extra_blocks = (ends[long_words] - starts[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_blocks)
    np.add.at(
        hashes,
        word_idx,
        hash_block(
            starts[word_idx] + 8 * concat_ranges(1, n_extra_blocks), ends[word_idx]
        ),
    )
    return Ragged(hashes, np.searchsorted(starts, lowered.offsets))


def _rolling_hash(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` values."""
    n_windows = max(len(values) - width + 1, 0)
    hashes = values[:n_windows] * _HASH_MULTIPLIER
    for shift in range(1, width):
        hashes += values[shift : shift + n_windows]
        hashes *= _HASH_MULTIPLIER
    return hashes


def shingles(words: Ragged, width: int = SHINGLE_WORDS) -> Ragged:
    """Hash every shingle of ``width`` words. A shorter, non-empty text yields one shingle."""
    sizes = words.sizes
    pad_sizes = np.maximum(width - sizes, 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_sizes), 0)
    counts = np.where(sizes > 0, sizes + pad_sizes - width + 1, 0)
    starts = concat_ranges(sizes_to_offsets(sizes + pad_sizes)[:-1], counts)
    return Ragged(mix64(_rolling_hash(padded, width)[starts]), sizes_to_offsets(counts))


def to_sorted_sets(lists: Ragged) -> Ragged:
    """Sort and deduplicate each list."""
    values = lists.values.copy()
    for start, stop in pairwise(lists.offsets.tolist()):
        values[start:stop].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[lists.offsets] = True
    return Ragged(values, lists.offsets).where(is_first[:-1])


def code_points(texts: pa.Array) -> Ragged:
    """Return the Unicode code points of each text."""
    utf32 = Ragged.of_bytes(texts).values.tobytes().decode().encode("utf-32-le")
    return Ragged(
        np.frombuffer(utf32, "<u4"), sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    )


@cache
def letter_table(also: str = "") -> np.ndarray:
    """Build a code point table mapping letters and ``also`` to lowercase, and the rest to spaces."""
    table = np.full(sys.maxunicode + 1, _SPACE_BYTE, np.uint32)
    for character in (*filter(str.isalpha, map(chr, range(len(table)))), *also):
        table[ord(character)] = ord(character.lower()[0])
    return table


def fold(texts: pa.Array, table: np.ndarray) -> Ragged:
    """Normalize each text with a :func:`letter_table`, leaving single spaces around its words."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    chars = code_points(pc.binary_join_element_wise(empty, texts, empty, space))
    folded = table.take(chars.values)
    keep_mask = folded != _SPACE_BYTE
    keep_mask[1:] |= folded[:-1] != _SPACE_BYTE
    keep_mask[chars.offsets[:-1]] = True
    return Ragged(folded, chars.offsets).where(keep_mask)


def char_ngram_hashes(folded: Ragged, orders: Sequence[int]) -> Iterator[Ragged]:
    """For each n-gram order, yield the n-gram hashes of each text. The high bits are best mixed."""
    char_hashes = mix64(folded.values.astype(np.uint64))
    for order in orders:
        counts = np.maximum(folded.sizes - order + 1, 0)
        is_valid_start = np.ones(len(char_hashes), bool)
        is_valid_start[
            concat_ranges(folded.offsets[:-1] + counts, folded.sizes - counts)
        ] = False
        hashes = _rolling_hash(char_hashes, order)
        yield Ragged(hashes[is_valid_start[: len(hashes)]], sizes_to_offsets(counts))
