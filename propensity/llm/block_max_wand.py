"""An inverted index with batched block-max WAND search (Ding and Suel, 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

from propensity.llm.arrays import RaggedArray, concat_ranges, mark_run_starts

# Queries are searched in groups sized to keep (query terms x blocks) below this limit.
_CELLS_PER_GROUP = 2**22
# Tolerance on score upper bounds, so that floating-point error never prunes a match.
_SCORE_TOLERANCE = 1e-6


class Matches(NamedTuple):
    """Parallel arrays with one entry per matching (query, document) pair."""

    queries: np.ndarray
    documents: np.ndarray
    scores: np.ndarray


class BlockMaxIndex:
    """Posting lists split into blocks of `block_size` documents, with each block's maximum impact.

    `terms`, `documents` and `impacts` are parallel arrays of postings. An impact is a query term's
    contribution to a document's score. Document IDs start at 0.
    """

    def __init__(
        self,
        terms: np.ndarray,
        documents: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 4,
    ) -> None:
        term_ids, vocabulary = pd.factorize(terms)
        self.vocabulary = pd.Index(vocabulary)
        self._n_blocks = int(documents.max(initial=0)) // block_size + 1
        self._n_documents = self._n_blocks * block_size
        postings = term_ids * self._n_documents + documents
        order = np.argsort(postings)
        self._postings = postings[order]
        self._impacts = impacts[order]

        block_starts = np.flatnonzero(mark_run_starts(self._postings // block_size))
        self._blocks = self._postings[block_starts] // block_size
        self._block_offsets = np.append(block_starts, len(postings))
        self._block_maxima = np.maximum.reduceat(self._impacts, block_starts)

        # Store the block maxima of terms that occur in many blocks as rows of a dense matrix.
        block_terms, block_ids = np.divmod(self._blocks, self._n_blocks)
        is_dense = 4 * np.bincount(block_terms) > max(self._n_blocks, 16)
        self._dense_rows = np.where(is_dense, np.cumsum(is_dense), 0)
        self._dense = np.zeros((is_dense.sum() + 1, self._n_blocks))
        self._dense[self._dense_rows[block_terms], block_ids] = (
            self._block_maxima * is_dense[block_terms]
        )
        self._sparse_starts = np.flatnonzero(mark_run_starts(block_terms))
        self._sparse_sizes = np.bincount(block_terms) * ~is_dense

    def search(self, queries: RaggedArray, threshold: float) -> Matches:
        """Return all documents that score at least `threshold` for each query.

        A query is a set of indices into `vocabulary`. `threshold` must be positive.
        """
        matches = [Matches(np.empty(0, int), np.empty(0, int), np.empty(0))]
        cell_offsets = (
            queries.offsets[:-1] + np.arange(queries.n_rows)
        ) * self._n_blocks
        group_starts = np.flatnonzero(mark_run_starts(cell_offsets // _CELLS_PER_GROUP))
        for start, end in zip(group_starts, [*group_starts[1:], queries.n_rows]):
            offsets = queries.offsets[start : end + 1]
            group = RaggedArray(
                queries.values[offsets[0] : offsets[-1]], offsets - offsets[0]
            )
            rows, blocks = np.nonzero(
                self._block_bounds(group) >= threshold - _SCORE_TOLERANCE
            )
            # A single long query can exceed the group limit, so traverse its blocks in chunks.
            chunk_ids = np.cumsum(group.sizes[rows]) // _CELLS_PER_GROUP
            for chunk in np.split(
                np.arange(len(rows)), np.flatnonzero(mark_run_starts(chunk_ids))[1:]
            ):
                matches += self._walk(
                    queries, start + rows[chunk], blocks[chunk], threshold
                )
        return Matches(*map(np.concatenate, zip(*matches)))

    def _block_bounds(self, queries: RaggedArray) -> np.ndarray:
        """Sum block maxima into an upper bound per query and block, without reading postings."""
        query_ids = queries.owners
        sizes = self._sparse_sizes[queries.values]
        query_term_matrix = np.zeros((queries.n_rows, len(self._dense)))
        query_term_matrix[query_ids, self._dense_rows[queries.values]] = 1
        bounds = query_term_matrix @ self._dense
        entries = concat_ranges(self._sparse_starts[queries.values], sizes)
        flat_indices = (
            np.repeat(query_ids * self._n_blocks, sizes)
            + self._blocks[entries] % self._n_blocks
        )
        np.add.at(bounds.ravel(), flat_indices, self._block_maxima[entries])
        return bounds

    def _walk(
        self,
        queries: RaggedArray,
        rows: np.ndarray,
        blocks: np.ndarray,
        threshold: float,
    ) -> list[Matches]:
        """Run one WAND scan per (query, block) pair in `rows` and `blocks`, all in lockstep.

        Each scan has one cursor per term. With the cursors sorted by document, the pivot is the
        first at which the cumulative block maxima reach the threshold; no earlier document can
        match. The pivot is scored if no cursor is behind it. Otherwise those cursors advance to it.
        """
        sizes = queries.sizes[rows]
        scan_ids = np.repeat(np.arange(len(rows)), sizes)
        term_ids = queries.values[concat_ranges(queries.offsets[rows], sizes)]
        block_keys = term_ids * self._n_blocks + blocks[scan_ids]
        entries = np.minimum(
            np.searchsorted(self._blocks, block_keys), len(self._blocks) - 1
        )
        exists = self._blocks[entries] == block_keys
        scan_ids = scan_ids[exists]
        entries = entries[exists]
        cursors = self._block_offsets[entries]
        matches = []
        while len(cursors):
            documents = self._postings[cursors] % self._n_documents
            order = np.argsort(scan_ids * self._n_documents + documents)
            entries = entries[order]
            cursors = cursors[order]
            documents = documents[order]
            scan_starts = np.flatnonzero(is_scan_start := mark_run_starts(scan_ids))
            cursor_to_scan = np.cumsum(is_scan_start) - 1
            maxima = self._block_maxima[entries]
            upper_bounds = np.cumsum(maxima)
            upper_bounds -= (upper_bounds - maxima)[scan_starts][cursor_to_scan]
            candidates = np.where(
                upper_bounds >= threshold - _SCORE_TOLERANCE,
                documents,
                self._n_documents,
            )
            pivots = np.minimum.reduceat(candidates, scan_starts)

            is_scored = documents[scan_starts] == pivots
            scores = np.add.reduceat(
                self._impacts[cursors] * (documents == pivots[cursor_to_scan]),
                scan_starts,
            )
            is_match = is_scored & (scores >= threshold)
            matches.append(
                Matches(
                    rows[scan_ids[scan_starts[is_match]]],
                    pivots[is_match],
                    scores[is_match],
                )
            )

            skip_distances = (pivots + is_scored)[cursor_to_scan] - documents
            is_active = (pivots < self._n_documents)[cursor_to_scan]
            should_advance = is_active & (skip_distances > 0)
            cursors[should_advance] = np.searchsorted(
                self._postings,
                self._postings[cursors[should_advance]]
                + skip_distances[should_advance],
            )
            is_active &= cursors < self._block_offsets[entries + 1]
            scan_ids = scan_ids[is_active]
            entries = entries[is_active]
            cursors = cursors[is_active]
        return matches
