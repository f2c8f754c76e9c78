"""Batched block-max WAND: find all documents in an inverted index that meet a fixed score threshold.

All posting lists are split into blocks at the same document id boundaries, and each block stores its
maximum impact. Blocks whose maxima sum to less than the threshold are skipped without reading a posting.
In the remaining blocks, a query's cursors advance by WAND's pivot rule, with the block maxima as upper
bounds. Because the threshold is constant, each step is vectorised across all queries.
"""

from collections.abc import Iterator

import numpy as np

from cohortcast.llm.ragged import (
    sequence_indices,
    split_by_budget,
    concat_ranges,
    run_offsets,
)

BLOCK_ENTRIES = 4

_BLOCKS_AT_ONCE = 1 << 17
_NO_PIVOT = np.iinfo(np.int64).max
# Allow for floating-point error: bounds and scores are summed in different orders.
_ROUNDING_TOLERANCE = 1e-9

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


class BlockMaxIndex:
    """Inverted index over (``term``, ``doc_id``, ``impact``) postings. Impacts must be positive.

    A document's score is the sum of its impacts for the query's terms.
    """

    def __init__(
        self, term: np.ndarray, doc_id: np.ndarray, impact: np.ndarray, num_terms: int
    ):
        order = np.lexsort((doc_id, term))
        term = term[order]
        self._entry = doc_id[order]
        self._impact = impact[order]
        self._postings_of_block = run_offsets(term << 32 | self._entry // BLOCK_ENTRIES)
        block_starts = self._postings_of_block[:-1]
        self._block_number = self._entry[block_starts] // BLOCK_ENTRIES
        self._block_max = np.maximum.reduceat(self._impact, block_starts)
        self._blocks_of_term = np.searchsorted(
            term[block_starts], np.arange(num_terms + 1)
        )
        self._numbers = int(self._block_number.max(initial=0)) + 1

    def search(self, query: np.ndarray, term: np.ndarray, threshold: float) -> Hits:
        """Return the query, document id and score of every hit.

        The (``query``, ``term``) pairs must be distinct and sorted by query.
        """
        hits = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        offsets = run_offsets(query)
        first_block = self._blocks_of_term[term]
        block_counts = self._blocks_of_term[term + 1] - first_block
        blocks_per_query = np.add.reduceat(block_counts, offsets[:-1])
        for batch in split_by_budget(blocks_per_query + self._numbers, _BLOCKS_AT_ONCE):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            block = concat_ranges(first_block[term_slice], block_counts[term_slice])
            # A cell identifies a (query, document id range) pair.
            cell = (
                sequence_indices(blocks_per_query[batch]) * self._numbers
                + self._block_number[block]
            )
            candidates = np.flatnonzero(
                (
                    np.bincount(cell, self._block_max[block])
                    >= threshold - _ROUNDING_TOLERANCE
                )[cell]
            )
            for cells, doc_ids, scores in self._pivot(
                cell[candidates], block[candidates], threshold
            ):
                hits.append(
                    (
                        query[offsets[batch.start + cells // self._numbers]],
                        doc_ids,
                        scores,
                    )
                )
        return tuple(map(np.concatenate, zip(*hits)))

    def _pivot(
        self, cell: np.ndarray, block: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Run WAND in every cell, with one cursor per block.

        With the cursors sorted by document id, the pivot is the first whose cumulative upper bound
        meets the threshold. Earlier documents cannot qualify and are skipped; the pivot document is
        scored once all preceding cursors have advanced to it.
        """
        cursors = self._postings_of_block[block]
        while len(cell):
            order = np.argsort(
                cell * BLOCK_ENTRIES + self._entry[cursors] % BLOCK_ENTRIES
            )
            cell = cell[order]
            block = block[order]
            cursors = cursors[order]
            doc_id = self._entry[cursors]
            upper_bound = self._block_max[block]
            offsets = run_offsets(cell)
            starts, sizes = offsets[:-1], np.diff(offsets)
            cumulative_bound = np.cumsum(upper_bound)
            cumulative_bound -= np.repeat(
                cumulative_bound[starts] - upper_bound[starts], sizes
            )
            pivot = np.minimum.reduceat(
                np.where(
                    cumulative_bound >= threshold - _ROUNDING_TOLERANCE,
                    doc_id,
                    _NO_PIVOT,
                ),
                starts,
            )
            at_pivot = doc_id[starts] == pivot
            score = np.add.reduceat(
                self._impact[cursors] * (doc_id == np.repeat(pivot, sizes)), starts
            )
            is_hit = at_pivot & (score >= threshold)
            yield cell[starts[is_hit]], pivot[is_hit], score[is_hit]

            target = np.repeat(pivot + at_pivot, sizes)
            is_active = target != _NO_PIVOT
            block_end = self._postings_of_block[block + 1]
            to_advance = np.flatnonzero(is_active & (doc_id < target))
            while len(to_advance):
                cursors[to_advance] += 1
                is_active[to_advance] = cursors[to_advance] < block_end[to_advance]
                to_advance = to_advance[is_active[to_advance]]
                to_advance = to_advance[
                    self._entry[cursors[to_advance]] < target[to_advance]
                ]
            cell = cell[is_active]
            block = block[is_active]
            cursors = cursors[is_active]
