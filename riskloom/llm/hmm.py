"""A discrete hidden Markov model: scaled forward algorithm and Baum-Welch expected counts.

A batch's sequences are processed in lockstep, longest first, so each step is one matrix product.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from riskloom.llm.ragged import Ragged, concat_ranges

# Training splits sequences into windows of this length to bound the memory of the backward
# pass. Windows that continue a sequence use a separate initial state distribution.
WINDOW = 128

# Each state's emissions are smoothed with this many pseudocounts from the unigram distribution.
EMISSION_PRIOR = 500.0

_STARTS, _CONTINUES = 0, 1


class HiddenMarkovModel(NamedTuple):
    """Initial state, transition and emission probabilities, with one distribution per row."""

    entry: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        """Estimate a smoothed model from :meth:`expected_counts` summed over all sequences."""
        initial, transitions, emissions = np.split(counts, [2, 2 + counts.shape[1]])
        unigrams = emissions.sum(axis=1) + 0.01
        smoothed = (
            initial + 0.1,
            transitions + 0.1,
            emissions.T + EMISSION_PRIOR * unigrams / unigrams.sum(),
        )
        return cls(
            *(np.ascontiguousarray(p / p.sum(axis=1, keepdims=True)) for p in smoothed)
        )

    @classmethod
    def at_random(
        cls,
        frequencies: np.ndarray,
        n_states: int,
        seed: int,
        self_transition_odds: float = 0,
    ) -> "HiddenMarkovModel":
        """Initialize randomly, with jittered symbol frequencies and the given self-transition odds."""
        sample = np.random.default_rng(seed).exponential
        transitions = sample(
            size=(n_states, n_states)
        ) + self_transition_odds * n_states * np.eye(n_states)
        emissions = frequencies[:, None] * sample(size=(len(frequencies), n_states))
        return cls.from_counts(
            np.vstack([np.ones((2, n_states)), transitions, emissions])
        )

    def fitted(self, sequences: Ragged, iterations: int) -> "HiddenMarkovModel":
        """Run Baum-Welch on in-memory sequences in a single process and return the fitted model."""
        model = self
        for _ in range(iterations):
            model = self.from_counts(model.expected_counts(sequences))
        return model

    def _forward(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        entry_kinds: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's symbols, emission probabilities, scaled alphas and scaling factors.

        The sequences must be sorted by descending length.
        """
        prior = self.entry[entry_kinds].T
        transition_t = np.ascontiguousarray(self.transition.T)
        n_active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)))
        for step, n in enumerate(n_active.tolist()):
            observations = symbols[starts[:n] + step]
            emissions = self.emission.take(observations, axis=1)
            alpha = prior[:, :n] * emissions
            scale = alpha.sum(axis=0)
            alpha /= scale
            prior = transition_t @ alpha
            yield observations, emissions, alpha, scale

    def log10_likelihoods(self, sequences: Ragged) -> np.ndarray:
        """Return the exact log10 likelihood of each full sequence, marginalized over state paths."""
        order = np.argsort(-sequences.sizes)
        totals = np.zeros(len(sequences.sizes))
        forward_args = (
            sequences.offsets[order],
            sequences.sizes[order],
            np.full(len(order), _STARTS),
        )
        for *_, scale in self._forward(sequences.values, *forward_args):
            totals[: len(scale)] += np.log10(scale)
        return totals[np.argsort(order)]

    def expected_counts(self, sequences: Ragged) -> np.ndarray:
        """Return the expected counts as a matrix with one column per state.

        The rows hold initial counts (two), transitions (one per state) and emissions (one per symbol).
        """
        return self.expectation(sequences)[0]

    def expectation(self, sequences: Ragged) -> tuple[np.ndarray, float]:
        """Run the E-step: return :meth:`expected_counts` and the natural log-likelihood of all windows."""
        n_windows = -(-sequences.sizes // WINDOW)
        window_offsets = WINDOW * concat_ranges(0, n_windows)
        sizes = np.minimum(
            np.repeat(sequences.sizes, n_windows) - window_offsets, WINDOW
        )
        order = np.argsort(-sizes)
        starts = (np.repeat(sequences.offsets[:-1], n_windows) + window_offsets)[order]
        entry_kinds = np.where(window_offsets[order] > 0, _CONTINUES, _STARTS)
        steps = list(self._forward(sequences.values, starts, sizes[order], entry_kinds))

        transitions = np.zeros_like(self.transition)
        weighted_beta = np.zeros((len(self.transition), 0))
        for _, emissions, alpha, scale in reversed(steps):
            beta = np.ones_like(alpha)
            n_continuing = weighted_beta.shape[1]
            beta[:, :n_continuing] = self.transition @ weighted_beta
            transitions += alpha[:, :n_continuing] @ weighted_beta.T
            weighted_beta = emissions * beta / scale
            # Update alpha in place, so that `steps` now holds the state posteriors.
            alpha *= beta
        observations, _, posteriors, scales = zip(*steps)
        initial = [
            posteriors[0][:, entry_kinds == kind].sum(axis=1)
            for kind in (_STARTS, _CONTINUES)
        ]
        observations, n_symbols = (
            np.concatenate(observations, dtype=int),
            self.emission.shape[1],
        )
        emissions = np.array(
            [np.bincount(observations, row, n_symbols) for row in np.hstack(posteriors)]
        )
        counts = np.vstack([initial, transitions * self.transition, emissions.T])
        return counts, np.log(np.concatenate(scales)).sum()
