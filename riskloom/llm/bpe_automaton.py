"""A deterministic token automaton whose paths are exactly the valid BPE tokenizations.

Construction starts from a single state with a self-loop for every byte, then applies each merge of
``left`` and ``right`` (Berglund, Martens and van der Merwe, 2024). Every state with a ``left`` arc
gains an arc for the merged token to the target of ``right``, and the ``left`` arcs are redirected
to a copy of their target with no ``right`` arc. Each word matches exactly one path, its encoding.

All arcs with the same label share a target, so a state is stored as a bitmap row with one bit per
label. Columns are ordered so that each token is followed by the tokens later derived from its arcs.
A merge then clears one contiguous column range in a row, and rows share their unmodified pages.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from riskloom.llm.ragged import Ragged
from riskloom.llm.vocabulary import Vocabulary

_PAGE_BITS = 1_024
_START_STATE = 0
_NOWHERE, _TRIE_ROOT = 0, 1


class TokenAutomaton(NamedTuple):
    """The transition table and a nibble-indexed trie for matching arc labels within a word."""

    labels: Ragged
    column: np.ndarray
    target: np.ndarray
    rows: np.ndarray
    pages: np.ndarray
    trie: np.ndarray
    token_at: np.ndarray

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return whether each state has an arc for its token, leading to ``target[token]``."""
        page, bit = np.divmod(self.column[tokens], _PAGE_BITS)
        return (self.pages[self.rows[states, page], bit >> 3] >> (bit & 7)) & 1 == 1

    def encode(self, words: pa.Array) -> Ragged:
        """Tokenize non-empty words, vectorized across all words at one byte per step."""
        data, offsets = Ragged.of_bytes(words)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        # Every prefix has a unique encoding, so exactly one reachable arc ends at each byte.
        token_ending_at = np.empty(len(data), np.int32)
        pos = offsets[:-1]
        state = np.full(len(pos), _START_STATE)
        node = np.full(len(pos), _TRIE_ROOT)
        while len(pos):
            byte = data[pos]
            node = self.trie[self.trie[node, byte >> 4], byte & 15]
            token = self.token_at[node]
            matched = np.flatnonzero(token >= 0)
            matched = matched[self.has_arc(state[matched], token[matched])]
            token_ending_at[pos[matched]] = token[matched]
            pos = np.concatenate([pos, pos[matched]]) + 1
            state = np.concatenate([state, self.target[token[matched]]])
            node = np.concatenate([node, np.full(len(matched), _TRIE_ROOT)])
            active = np.flatnonzero((node != _NOWHERE) & ~is_boundary[pos])
            pos = pos[active]
            state = state[active]
            node = node[active]

        on_path = np.zeros(len(data), bool)
        lengths = self.labels.sizes
        pos = offsets[1:]
        while len(pos):
            on_path[pos - 1] = True
            pos = pos - lengths[token_ending_at[pos - 1]]
            pos = pos[~is_boundary[pos]]
        return Ragged(token_ending_at, offsets).where(on_path)


class _TransitionTableBuilder:
    """Builds the transition table, storing each row as indices into deduplicated bitmap pages."""

    def __init__(self, n_states: int, n_columns: int):
        self._rows = np.zeros((n_states, -(-n_columns // _PAGE_BITS)), np.int32)
        self._pages = [(1 << _PAGE_BITS) - 1]
        self._numbers = {self._pages[0]: 0}
        self._n_states = 1

    def has_arc(self, state: int, column: int) -> bool:
        page, bit = divmod(column, _PAGE_BITS)
        return bool(self._pages[self._rows[state, page]] >> bit & 1)

    def copy_without(self, state: int, start: int, stop: int) -> int:
        """Add a copy of ``state`` with columns ``[start, stop)`` cleared and return its index."""
        row = self._rows[self._n_states]
        row[:] = self._rows[state]
        for page in range(start // _PAGE_BITS, (stop - 1) // _PAGE_BITS + 1):
            offset = page * _PAGE_BITS
            mask = (1 << min(stop - offset, _PAGE_BITS)) - (1 << max(start - offset, 0))
            bits = self._pages[row[page]] & ~mask
            row[page] = self._numbers.setdefault(bits, len(self._pages))
            if len(self._numbers) > len(self._pages):
                self._pages.append(bits)
        self._n_states += 1
        return self._n_states - 1

    def arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows of page indices and the pages packed as bytes."""
        packed = b"".join(
            bits.to_bytes(_PAGE_BITS // 8, "little") for bits in self._pages
        )
        rows = self._rows[: self._n_states].astype(np.min_scalar_type(len(self._pages)))
        return rows, np.frombuffer(packed, np.uint8).reshape(len(self._pages), -1)


def _build_trie(spellings: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray]:
    children, terminals = {}, {}
    for token, spelling in spellings.items():
        node = _TRIE_ROOT
        for byte in spelling:
            node = children.setdefault(16 * node + (byte >> 4), len(children) + 2)
            node = children.setdefault(16 * node + (byte & 15), len(children) + 2)
        terminals[node] = token
    trie = np.full((len(children) + 2, 16), _NOWHERE, np.int32)
    trie.put(list(children), list(children.values()))
    token_at = np.full(len(trie), -1, np.int32)
    token_at[list(terminals)] = list(terminals.values())
    return trie, token_at


def arc_labels(vocabulary: Vocabulary) -> Ragged:
    """Return the bytes that label each token's arcs, indexed by token id."""
    return Ragged.of_bytes(pa.array(vocabulary.spellings, pa.binary()))


def compile_merges(vocabulary: Vocabulary) -> TokenAutomaton:
    """Apply the merges in order to build an automaton whose size depends only on the vocabulary."""
    spellings, merges, _ = vocabulary
    width = [1] * len(spellings)
    for left, _, merged in reversed(merges):
        width[left] += width[merged]
    # The range ``[column, stop)`` covers a token and all tokens later derived from its arcs.
    column = [0] * len(width)
    stop = [0] * len(width)
    target = {}
    n_columns = 0
    for token in (
        token for token, spelling in enumerate(spellings) if len(spelling) == 1
    ):
        column[token], target[token] = n_columns, _START_STATE
        stop[token] = n_columns = n_columns + width[token]
    if len(target) != 256:
        raise ValueError("The vocabulary needs exactly one token for each byte.")

    table = _TransitionTableBuilder(len(merges) + 1, n_columns)
    for left, right, merged in merges:
        if stop[merged] or not (stop[left] and stop[right]):
            raise ValueError("Every merge must make a new token from two earlier ones.")
        # If left == right, this range also covers the merged token: the leftmost pair merges first.
        excluded_range = column[right], stop[right]
        stop[merged] = stop[left]
        column[merged] = stop[left] = stop[left] - width[merged]
        if (
            left in target
            and right in target
            and table.has_arc(target[left], column[right])
        ):
            target[merged] = target[right]
            target[left] = table.copy_without(target[left], *excluded_range)

    targets = np.array(
        [target.get(token, _START_STATE) for token in range(len(width))], np.int32
    )
    trie = _build_trie({token: spellings[token] for token in target})
    columns = np.array(column, np.int32)
    return TokenAutomaton(
        arc_labels(vocabulary), columns, targets, *table.arrays(), *trie
    )
