"""Batched, scaled forward-backward algorithm for hidden Markov models.

The recursions can be vectorized across texts but not over time, so a single long text would
dominate the loop. Texts are therefore split into chunks that are processed in lockstep. Each chunk
of a split text is first reduced to a transfer matrix. Chaining these gives the exact state
distributions at chunk boundaries, so the results match the unchunked recursion.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from propensity.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges

PIECE_LENGTH = 512


class HmmParameters(NamedTuple):
    """Probabilities, or expected counts, of a model with K states and S symbols."""

    initial: np.ndarray  # K
    transition: np.ndarray  # K x K, from row to column
    emission: np.ndarray  # S x K


class _TimeMajorLayout:
    """Layout of array chunks in which the values of all chunks at time step t are contiguous."""

    def __init__(self, starts: np.ndarray, lengths: np.ndarray) -> None:
        self.order = np.argsort(-lengths, kind="stable")
        steps = np.arange(lengths.max(initial=0))
        batch_sizes = np.searchsorted(-lengths[self.order], -steps)
        offsets = sizes_to_offsets(batch_sizes)
        self.spans = list(zip(offsets[:-1].tolist(), offsets[1:].tolist()))
        self.pieces = self.order[concat_ranges(0, batch_sizes)]
        self.positions = starts[self.pieces] + np.repeat(steps, batch_sizes)
        self.lasts = offsets[lengths[self.order] - 1] + np.arange(len(lengths))


class Trellis:
    """HMM trellis built by running the forward pass over non-empty `sequences` of symbols."""

    def __init__(self, model: HmmParameters, sequences: RaggedArray) -> None:
        self._model = model
        self._n_sequences = sequences.n_rows
        n_chunks = -(-sequences.sizes // PIECE_LENGTH)
        self._owners = np.repeat(np.arange(len(n_chunks)), n_chunks)
        self._numbers = concat_ranges(0, n_chunks)
        starts = sequences.offsets[self._owners] + self._numbers * PIECE_LENGTH
        lengths = np.minimum(sequences.offsets[self._owners + 1] - starts, PIECE_LENGTH)
        is_split = n_chunks[self._owners] > 1
        self._transfers = np.empty((len(starts), *model.transition.shape))
        self._transfers[is_split] = _transfers(
            model,
            sequences.values,
            _TimeMajorLayout(starts[is_split], lengths[is_split]),
        )
        self._later = [
            np.flatnonzero(self._numbers == n) for n in range(1, n_chunks.max())
        ]

        self._steps = _TimeMajorLayout(starts, lengths)
        self._symbols = sequences.values[self._steps.positions]
        self._emitted = np.take(model.emission, self._symbols, axis=0)
        self._alpha, self._scales = np.empty_like(self._emitted), np.empty(
            len(self._symbols)
        )
        priors = self._entering()[self._steps.order]
        ones = np.ones(len(model.initial))
        for start, stop in self._steps.spans:
            alpha = self._alpha[start:stop]
            scales = self._scales[start:stop]
            np.multiply(priors[: stop - start], self._emitted[start:stop], out=alpha)
            alpha /= np.dot(alpha, ones, out=scales)[:, None]
            priors = alpha.dot(model.transition)

    def log10_likelihoods(self) -> np.ndarray:
        """Return the log10 likelihood of each sequence, marginalized over all state paths."""
        sequence_ids = self._owners[self._steps.pieces]
        return np.bincount(sequence_ids, np.log10(self._scales), self._n_sequences)

    def add_expected_counts(self, counts: HmmParameters) -> None:
        """Run the backward pass and add the expected counts to `counts` in place."""
        transition = self._model.transition
        layout = self._steps
        last_alpha = self._alpha[layout.lasts]
        last_beta = self._leaving()[layout.order]
        beta = np.empty_like(self._alpha)
        beta[layout.lasts] = last_beta / (last_beta * last_alpha).sum(
            axis=1, keepdims=True
        )
        emissions = self._emitted / self._scales[:, None]
        pair_sums = np.zeros_like(transition)
        for (prev_start, _), (start, stop) in reversed(
            list(zip(layout.spans, layout.spans[1:]))
        ):
            prev_step = slice(prev_start, prev_start + stop - start)
            evidence = emissions[start:stop] * beta[start:stop]
            np.dot(evidence, transition.T, out=beta[prev_step])
            pair_sums += self._alpha[prev_step].T.dot(evidence)

        ranks = np.argsort(layout.order)
        later_chunks = np.flatnonzero(self._numbers > 0)
        boundary = ranks[later_chunks]
        pair_sums += last_alpha[ranks[later_chunks - 1]].T @ (
            emissions[boundary] * beta[boundary]
        )
        occupancy = np.multiply(self._alpha, beta, out=beta)
        counts.initial[:] += occupancy[ranks[self._numbers == 0]].sum(axis=0)
        counts.transition[:] += pair_sums * transition
        for state, posterior in enumerate(occupancy.T):
            counts.emission[:, state] += np.bincount(
                self._symbols, posterior, len(counts.emission)
            )

    def _entering(self) -> np.ndarray:
        """Return each chunk's initial state distribution, conditioned on all preceding symbols."""
        priors = np.tile(self._model.initial, (len(self._owners), 1))
        for chunks in self._later:
            propagated = np.einsum(
                "pi,pij->pj", priors[chunks - 1], self._transfers[chunks - 1]
            )
            priors[chunks] = propagated / propagated.sum(axis=1, keepdims=True)
        return priors

    def _leaving(self) -> np.ndarray:
        """Return the unnormalized likelihood of all later symbols, per chunk and final state."""
        next_beta = np.ones((len(self._owners), len(self._model.initial)))
        for chunks in reversed(self._later):
            propagated = np.einsum(
                "pij,pj->pi", self._transfers[chunks], next_beta[chunks]
            )
            next_beta[chunks - 1] = propagated / propagated.sum(axis=1, keepdims=True)
        return next_beta @ self._model.transition.T


def _transfers(
    model: HmmParameters, symbols: np.ndarray, layout: _TimeMajorLayout
) -> np.ndarray:
    """Compute per-chunk transfer matrices: P(chunk, next state j | first state i), up to scale."""
    n_states = len(model.initial)
    emissions = np.take(model.emission, symbols[layout.positions], axis=0)
    emissions /= emissions.dot(np.ones(n_states))[:, None]
    products = np.tile(np.eye(n_states)[:, None], (1, len(layout.order), 1))
    for step, (start, stop) in enumerate(layout.spans):
        active = products[:, : stop - start]
        np.matmul(active * emissions[start:stop], model.transition, out=active)
        if step % 8 == 7:
            active /= active.sum(axis=0).sum(axis=1)[:, None]
    return products.transpose(1, 0, 2)[np.argsort(layout.order)]
