"""Voronoi partitioning of sets under the Jaccard distance, for the rows within a single task.

Based on Jacox and Samet, "Metric Space Similarity Joins" (2008).
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np

from seismart.llm.arrays import sizes_to_offsets, concat_ranges

# Sets further than this from every pivot form one outer region. Otherwise they would fall in every boundary window.
_REACH = 0.5
_ROUNDING_TOLERANCE = 1e-9
_COLUMN_BATCH_SIZE = 2048


class Region:
    """Shingle sets and their known connected components. ``roots`` maps each row to the first row of its component."""

    def __init__(
        self,
        shingles: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        threshold: Fraction,
    ) -> None:
        self.sizes, self.threshold = sizes, threshold
        _, first_rows, inverse = np.unique(
            labels, return_index=True, return_inverse=True
        )
        self.roots = first_rows[inverse]
        _, inverse, counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        is_shared = counts[inverse] > 1
        self._shared = (np.cumsum(counts > 1) - 1)[inverse[is_shared]]
        self._offsets = sizes_to_offsets(is_shared)[sizes_to_offsets(sizes)]
        self._vocabulary = np.count_nonzero(counts > 1)

    def _overlaps(self, rows: np.ndarray, num_pivots: int) -> np.ndarray:
        """Return the size of each row's intersection with each of the first ``num_pivots`` rows."""
        counts = np.diff(self._offsets)[rows]
        shingles = self._shared[concat_ranges(self._offsets[rows], counts)]
        in_pivot = np.zeros(self._vocabulary, bool)
        in_pivot[shingles[: counts[:num_pivots].sum()]] = True
        shingle_mask = in_pivot[shingles]
        row_indexes = np.repeat(np.arange(len(rows)), counts)[shingle_mask]
        batch_ids, columns = np.divmod(
            (np.cumsum(in_pivot) - 1)[shingles[shingle_mask]], _COLUMN_BATCH_SIZE
        )

        overlaps = np.zeros((len(rows), num_pivots), np.int64)
        for entries in np.split(
            np.argsort(batch_ids, kind="stable"), np.cumsum(np.bincount(batch_ids))[:-1]
        ):
            incidence = np.zeros(
                (len(rows), columns[entries].max(initial=0) + 1), np.float32
            )
            incidence[row_indexes[entries], columns[entries]] = 1
            overlaps += (incidence @ incidence[:num_pivots].T).astype(np.int64)
        np.fill_diagonal(overlaps, self.sizes[rows[:num_pivots]])
        return overlaps

    def _connect(self, rows: np.ndarray) -> None:
        merge_mask = np.zeros(len(self.roots), bool)
        merge_mask[self.roots[rows]] = True
        self.roots[merge_mask[self.roots]] = merge_mask.argmax()

    def split(self, rows: np.ndarray, num_pivots: int) -> np.ndarray:
        """Connect the first ``num_pivots`` rows to their matches, and partition the remaining rows into subregions.

        Returns a row-by-region membership mask for the non-pivot rows. A row's first region is its primary one,
        that of the nearest pivot. If a match within distance ``e`` has a later primary region, the triangle
        inequality puts that pivot at most ``2e`` further away, so the row is replicated there.
        """
        overlaps = self._overlaps(rows, num_pivots)
        unions = self.sizes[rows, None] + self.sizes[rows[:num_pivots]] - overlaps
        is_match = (
            overlaps * self.threshold.denominator >= unions * self.threshold.numerator
        )
        for pivot_matches in is_match.T[is_match.sum(axis=0) > 1]:
            self._connect(rows[pivot_matches])

        distances, centres = 1 - overlaps / unions, []
        for pivot in range(num_pivots):
            # Skip nearby pivots: two in the same cluster would put the whole cluster in a boundary window.
            if (distances[pivot, centres] > _REACH).all():
                centres.append(pivot)
        distances = np.column_stack(
            [distances[num_pivots:, centres], np.full(len(rows) - num_pivots, _REACH)]
        )
        radius = float(1 - self.threshold) + _ROUNDING_TOLERANCE
        window_widths = np.append(np.full(len(centres), 2 * radius), radius)
        in_window = distances <= np.minimum(
            distances.min(axis=1, keepdims=True) + window_widths, _REACH + radius
        )
        return in_window & (
            np.arange(len(window_widths)) >= distances.argmin(axis=1)[:, None]
        )

    def join(self, num_pivots: int) -> None:
        """Partition recursively until ``roots`` holds the connected components of the similarity graph."""
        pending = [np.arange(len(self.sizes))]
        while pending:
            rows = pending.pop()
            in_largest = self.roots[rows] == np.bincount(self.roots[rows]).argmax()
            if in_largest.all():
                continue
            # Sort the largest component last: once the other rows have been pivots, it needs no more comparisons.
            rows = rows[np.argsort(in_largest, kind="stable")]
            membership, remaining = (
                self.split(rows, min(num_pivots, len(rows))),
                rows[num_pivots:],
            )
            should_split = (membership.sum(axis=0) ** 2).sum() <= len(remaining) ** 2
            subregions = (
                [remaining[members] for members in membership.T]
                if should_split
                else [remaining]
            )
            pending += [subregion for subregion in subregions if len(subregion) > 1]
