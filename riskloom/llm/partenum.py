"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): similar sets always share a signature.

Two sets are compared in the larger set's size band, where the Jaccard threshold bounds their Hamming
distance ``k``. Each band partitions the hash domain into groups, and each group into parts. At least
one group then has at most ``slack`` differences, so two similar sets agree on one of the subsets
that omit ``slack`` of its parts. A signature is a hash of a set's elements in such a subset.

With the minimum number of groups, empty or boilerplate-only signatures would be shared by a fixed
fraction of any corpus. Each band therefore uses extra groups and prefix filtering: signatures are
globally ordered from rare to frequent, and a set emits the shortest prefix that ``k`` differences
cannot fully invalidate. The first signature shared by two similar sets is in both prefixes, so
there are no false negatives.
"""

from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np

from riskloom.llm.hashing import mix64
from riskloom.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

# Frequency tiers range from 0 for rare elements to this value for an empty signature.
EMPTY = 255


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme for a Jaccard similarity of at least ``percent``."""

    percent: int = 80
    parts: int = 3
    slack: int = 1
    surplus: int = 3

    def __post_init__(self):
        if not (
            0 < self.percent <= 100
            and 0 <= self.slack < self.parts
            and self.surplus >= 1
        ):
            raise ValueError(
                "Need a percent from 1 to 100, slack below parts, and a surplus."
            )

    def _differences(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the maximum Hamming distance between two similar sets of these sizes."""
        return (size + other_size) * (100 - self.percent) // (100 + self.percent)

    def _entries(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the set index, band upper bound and ``k`` for each applicable (set, band) pair."""
        max_match_sizes = sizes * 100 // self.percent
        first_band, last_band = (
            np.frexp(size - 1)[1].astype(int) for size in (sizes, max_match_sizes)
        )
        n_bands = np.where(sizes > 0, last_band - first_band + 1, 0)
        set_idx = np.repeat(np.arange(len(sizes)), n_bands)
        band_max = 1 << concat_ranges(first_band, n_bands)
        return (
            set_idx,
            band_max,
            self._differences(
                sizes[set_idx], np.minimum(band_max, max_match_sizes[set_idx])
            ),
        )

    def _spoiling_costs(self) -> np.ndarray:
        """Return the extra differences needed to invalidate each successive subset of a group."""
        subset_size = self.parts - self.slack
        n_intact = np.array(
            [
                comb(self.parts - n_changed, subset_size)
                for n_changed in range(self.slack + 2)
            ]
        )
        return np.diff(
            np.searchsorted(n_intact[0] - n_intact, np.arange(n_intact[0] + 1))
        )

    def signatures(
        self, sets: Ragged, frequency_tiers: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the set index, hash and frequency tier of each signature.

        ``frequency_tiers`` is indexed by the low bits of an element. Any lookup table finds all
        similar pairs, as long as all sets use the same one.
        """
        set_idx, band_max, max_distances = self._entries(sets.sizes)
        n_groups = self.surplus * (
            self._differences(band_max, band_max) // (self.slack + 1) + 1
        )
        group_offsets = sizes_to_offsets(n_groups)
        entries = sets.take(set_idx)
        elements = entries.values
        part_idx = (elements >> 32).view(int) * np.repeat(
            n_groups * self.parts, entries.sizes
        ) >> 32
        part_idx += np.repeat(group_offsets[:-1] * self.parts, entries.sizes)
        part_sums = np.zeros((group_offsets[-1], self.parts), np.uint64)
        np.add.at(part_sums.ravel(), part_idx, elements)
        min_tiers = np.full(part_sums.shape, EMPTY, np.uint8)
        np.minimum.at(
            min_tiers.ravel(),
            part_idx,
            frequency_tiers[elements.view(int) & (len(frequency_tiers) - 1)],
        )

        subsets = np.array(
            list(combinations(range(self.parts), self.parts - self.slack))
        )
        tiers = np.ascontiguousarray(min_tiers.T)[subsets].min(axis=1)
        entry_idx = np.repeat(np.arange(len(set_idx)), n_groups)
        group, subset = self._prefixes(tiers, entry_idx, max_distances, group_offsets)
        entry_idx = entry_idx[group]
        subset_keys = (
            band_max[entry_idx] << 32
            | (group - group_offsets[entry_idx]) * len(subsets) + subset
        )
        subset_sums = sum(part_sums[group, part] for part in subsets[subset].T)
        return (
            set_idx[entry_idx],
            mix64(subset_sums + mix64(subset_keys.view(np.uint64))),
            tiers[subset, group],
        )

    def _prefixes(
        self,
        tiers: np.ndarray,
        entry_idx: np.ndarray,
        max_distances: np.ndarray,
        group_offsets: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return group and subset indices of each entry's prefix, ordered by tier, group, subset."""
        n_subsets = len(tiers)
        ranks = np.zeros(tiers.shape, np.uint8)
        for earlier, later in combinations(range(n_subsets), 2):
            is_ordered = tiers[earlier] <= tiers[later]
            ranks[later] += is_ordered
            ranks[earlier] += ~is_ordered
        sort_keys = (entry_idx << 8 | tiers).T.ravel() << 36 | np.arange(tiers.size)
        order = np.sort(sort_keys) & ((1 << 36) - 1)
        cumulative_costs = sizes_to_offsets(
            self._spoiling_costs()[ranks.T.ravel()[order]]
        )
        starts = group_offsets[:-1] * n_subsets
        stops = np.searchsorted(
            cumulative_costs, cumulative_costs[starts] + max_distances, "right"
        )
        return np.divmod(order[concat_ranges(starts, stops - starts)], n_subsets)
