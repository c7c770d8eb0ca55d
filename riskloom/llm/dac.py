"""A token id file format using directly addressable codes (Brisaboa, Ladra and Navarro, 2013).

Each id is split into chunks, least significant first. Level 0 holds the first chunk of every id,
level 1 the second chunk of the ids that have one, and so on. A level's bitmap marks the ids that
continue, and the rank of a set bit is the id's position in the next level. Random access to one id
therefore takes a few small reads per level.

All numbers are little-endian. A file contains, in order:

- the magic bytes, the number of documents (uint64) and the number of levels (uint64);
- per level, its chunk width in bits and its number of chunks (uint64 each);
- each document's id (int64), then each document's start offset and the final end offset (int64);
- per level, the packed chunks, low bits first; and on all levels but the last, the bitmap padded to
  512-bit blocks and the rank directory, which counts the set bits before each block (uint32).
"""

import struct
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.ragged import Ragged, sizes_to_offsets

MAGIC = b"TOKDAC01"

# Ids below 256 take one level, those below 4,096 two, and those below 65,536 three.
CHUNK_WIDTHS = (8, 4, 4, 8, 8)

_HEADER = "<8sQQ"
_HEADER_BYTES = struct.calcsize(_HEADER)
_BLOCK_BYTES = 64
_BLOCK_BITS = 8 * _BLOCK_BYTES


def validate_widths(widths: Sequence[int]) -> None:
    """Raise ``ValueError`` unless every chunk width divides a byte and they sum to 32 bits."""
    if not set(widths) <= {1, 2, 4, 8} or sum(widths) != 32:
        raise ValueError("Chunks must be 1, 2, 4 or 8 bits wide, and 32 bits in all.")


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    per_byte = 8 // width
    padded = np.pad(chunks, (0, -len(chunks) % per_byte))
    return sum(padded[slot::per_byte] << (slot * width) for slot in range(per_byte))


def _unpack(packed: np.ndarray, width: int, count: int) -> np.ndarray:
    slots = [(packed >> shift) & ((1 << width) - 1) for shift in range(0, 8, width)]
    return np.stack(slots, axis=1).ravel()[:count]


def encode_file(
    doc_ids: np.ndarray, tokens: Ragged, widths: Sequence[int] = CHUNK_WIDTHS
) -> Iterator[bytes]:
    """Encode the documents and yield the file's sections in order."""
    remaining, shapes, sections = tokens.values.astype(np.uint32), [], []
    for width in widths:
        shapes.append((width, len(remaining)))
        sections.append(_pack(remaining.astype(np.uint8) & ((1 << width) - 1), width))
        remaining >>= width
        has_next = remaining > 0
        if not has_next.any():
            break
        bitmap = np.packbits(
            np.pad(has_next, (0, -len(remaining) % _BLOCK_BITS)), bitorder="little"
        )
        popcounts = np.bitwise_count(bitmap).reshape(-1, _BLOCK_BYTES).sum(axis=1)
        sections += [bitmap, sizes_to_offsets(popcounts)[:-1].astype("<u4")]
        remaining = remaining[has_next]
    yield struct.pack(_HEADER, MAGIC, len(doc_ids), len(shapes))
    index = np.array(shapes, "<u8"), doc_ids.astype("<i8"), tokens.offsets.astype("<i8")
    yield from (section.tobytes() for section in (*index, *sections))


class _Level(NamedTuple):
    """A level's chunk width and count, and the file offsets of its three sections."""

    width: int
    count: int
    chunks: int
    bitmap: int
    ranks: int


class DacReader:
    """Reads individual token ids or all documents from an open DAC file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        magic, self._n_docs, n_levels = struct.unpack(
            _HEADER, file.read_at(_HEADER_BYTES, 0)
        )
        if magic != MAGIC:
            raise ValueError("This is not a token file.")
        shapes = self._read(_HEADER_BYTES, 2 * n_levels, "<u8")
        self._index = _HEADER_BYTES + shapes.nbytes
        self._levels, offset = [], self._index + 8 * (2 * self._n_docs + 1)
        for width, count in shapes.reshape(-1, 2).tolist():
            n_blocks = -(-count // _BLOCK_BITS)
            bitmap_offset = offset + -(-count * width // 8)
            ranks_offset = bitmap_offset + n_blocks * _BLOCK_BYTES
            self._levels.append(
                _Level(width, count, offset, bitmap_offset, ranks_offset)
            )
            offset = ranks_offset + 4 * n_blocks

    def _read(self, offset: int, count: int, dtype: str = "u1") -> np.ndarray:
        data = self._file.read_at(count * np.dtype(dtype).itemsize, offset)
        return np.frombuffer(data, dtype, count)

    def token(self, position: int) -> int:
        """Return the token id at ``position`` without decoding any other token."""
        if not 0 <= position < self._levels[0].count:
            raise IndexError(position)
        token = shift = 0
        for level in self._levels:
            byte, bit_offset = divmod(position * level.width, 8)
            chunk = self._read(level.chunks + byte, 1).item() >> bit_offset & (
                (1 << level.width) - 1
            )
            token = token | chunk << shift
            shift = shift + level.width
            if level is self._levels[-1]:
                break
            block, bit = divmod(position, _BLOCK_BITS)
            bits = self._file.read_at(_BLOCK_BYTES, level.bitmap + block * _BLOCK_BYTES)
            bits = int.from_bytes(bits, "little")
            if not bits >> bit & 1:
                break
            block_rank = self._read(level.ranks + 4 * block, 1, "<u4").item()
            position = block_rank + (bits & ((1 << bit) - 1)).bit_count()
        return token

    def documents(self) -> tuple[np.ndarray, Ragged]:
        """Return the id and decoded tokens of every document."""
        high_bits = None
        for level in reversed(self._levels):
            packed = self._read(level.chunks, level.bitmap - level.chunks)
            values = _unpack(packed, level.width, level.count).astype("<u4")
            if high_bits is not None:
                bitmap = self._read(level.bitmap, level.ranks - level.bitmap)
                has_next = np.unpackbits(
                    bitmap, count=level.count, bitorder="little"
                ).view(bool)
                values[np.flatnonzero(has_next)] |= high_bits << level.width
            high_bits = values
        index = self._read(self._index, 2 * self._n_docs + 1, "<i8")
        return index[: self._n_docs], Ragged(high_bits, index[self._n_docs :])
