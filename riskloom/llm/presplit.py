"""Pre-tokenize texts into words for byte-level BPE, and cache each word's encoding."""

import re
import sys
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from riskloom.llm.hashing import code_points
from riskloom.llm.ragged import Ragged

# Chunk size in bytes, large enough to amortize the word cache lookup.
ENCODING_BYTES = 1 << 21
REMEMBERED_BYTES = 6 << 20

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_PATTERNS = {_LETTER: r"\p{L}+", _NUMBER: r"\p{N}+", _SPACE: r"\s+"}
_CONTRACTION = re.compile("'s|'t|'re|'ve|'m|'ll|'d")
_SURROGATES = range(0xD800, 0xE000)


def _character_kinds() -> np.ndarray:
    """Return each code point's character class, using the tokenizers library's Unicode version."""
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    matchers = {
        char_class: Split(Regex(p), "removed", invert=True)
        for char_class, p in _PATTERNS.items()
    }
    for block_start in range(0, len(char_classes), len(_SURROGATES)):
        if block_start not in _SURROGATES:
            block = np.arange(block_start, block_start + len(_SURROGATES), dtype="<u4")
            characters = block.tobytes().decode("utf-32-le")
            for char_class, matcher in matchers.items():
                for _, (start, stop) in matcher.pre_tokenize_str(characters):
                    char_classes[block_start + start : block_start + stop] = char_class
    return char_classes


class WordSplitter:
    """Split texts into added tokens, contractions and runs of a single character class.

    When a whitespace run precedes other characters, its last character is split off. It is
    prepended to the next word if it is a space, and becomes a separate word otherwise.
    """

    def __init__(self, added_tokens: Mapping[str, int]):
        self._kinds = _character_kinds()
        self.added = dict(added_tokens)
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            "|".join(map(re.escape, longest_first)) or "(?!)"
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all words as a flat binary array, along with each text's offsets into it."""
        data, (codepoints, offsets) = Ragged.of_bytes(texts).values, code_points(texts)
        joined_text = data.tobytes().decode()
        char_classes = self._kinds.take(codepoints)
        is_boundary = np.zeros(len(codepoints) + 1, bool)
        is_boundary[offsets] = True
        added_spans = list(self._find_added(joined_text, is_boundary))
        is_boundary[[position for span in added_spans for position in span]] = True

        is_start = is_boundary.copy()
        is_start[1:-1] |= char_classes[1:] != char_classes[:-1]
        is_space = char_classes == _SPACE
        last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1])
        is_start[last_spaces] = True
        is_start[last_spaces[codepoints[last_spaces] == ord(" ")] + 1] = False
        for start, stop in (
            match.span() for match in _CONTRACTION.finditer(joined_text)
        ):
            if is_start[start] and not (
                is_boundary[start + 1] or is_boundary[stop - 1]
            ):
                is_start[start + 1], is_start[stop] = False, True
        for start, stop in added_spans:
            is_start[start + 1 : stop] = False

        starts = np.flatnonzero(is_start)
        byte_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        return Ragged(data, byte_offsets[starts]).to_binary(), np.searchsorted(
            starts, offsets
        )

    def _find_added(
        self, joined_text: str, is_boundary: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        position = 0
        while match := self._added_pattern.search(joined_text, position):
            position = match.start() + 1
            if not is_boundary[position : match.end()].any():
                position = match.end()
                yield match.span()


class TextEncoder:
    """Per-task text encoder with a word cache. ``encode_words`` is called only for cache misses."""

    def __init__(
        self, splitter: WordSplitter, encode_words: Callable[[pa.Array], Ragged]
    ):
        self._splitter = splitter
        self._encode_words = encode_words
        self._forget()

    def _forget(self) -> None:
        added_tokens = self._splitter.added
        self._words = pa.array([word.encode() for word in added_tokens], pa.binary())
        self._ids = Ragged(
            np.array(list(added_tokens.values()), np.int32),
            np.arange(len(added_tokens) + 1),
        )

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        if self._words.nbytes > REMEMBERED_BYTES:
            self._forget()
        words, offsets = self._splitter.split(texts)
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary
        # Build the hash table on the chunk's words (the smaller side) and probe it with the cache.
        match_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        if len(misses := np.flatnonzero(cache_idx < 0)):
            cache_idx[misses] = len(self._words) + np.arange(len(misses))
            self._words = pa.concat_arrays([self._words, distinct_words.take(misses)])
            self._ids = Ragged.joined(
                [self._ids, self._encode_words(distinct_words.take(misses))]
            )
        return (
            self._ids.take(cache_idx)
            .take(dict_encoded.indices.to_numpy())
            .regroup(offsets)
        )
