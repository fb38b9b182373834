"""Top-k inner product search over a shard of vectors, with early pruning of candidates.

Implements adaptive dimension sampling (Gao and Long, SIGMOD 2023). A candidate beats a query's k-th
best score if and only if their unit vectors are within a threshold distance. After a random
rotation, the fraction of a squared distance in the first d of D dimensions follows
Beta(d/2, (D-d)/2). After each block of columns, a candidate is therefore pruned if its partial
distance is improbably large for a vector within the threshold.
"""

from typing import NamedTuple

import numpy as np

from skyledger.llm.arrays import slice_by_size

BLOCK_WIDTH = 16
CANDIDATES_PER_BATCH = 128
VALUES_PER_BATCH = 2**19

# Allows for float32 rounding error in the unit vectors, so that ties are never pruned.
_TOLERANCE = 1e-5


class Vectors(NamedTuple):
    """Original vectors with their norms and their rotated unit vectors in column blocks."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    blocks: np.ndarray


def rotate_vectors(
    ids: np.ndarray, values: np.ndarray, rotation: np.ndarray
) -> Vectors:
    """Normalize and rotate the vectors, then split them into column blocks for scanning."""
    norms = np.linalg.norm(values, axis=1)
    directions = ((values / norms[:, None]) @ rotation).reshape(
        len(ids), -1, BLOCK_WIDTH
    )
    return Vectors(
        ids, values, norms, np.ascontiguousarray(directions.swapaxes(0, 1), np.float32)
    )


def compute_critical_ratios(num_dims: int, significance: float) -> np.ndarray:
    """Return the `1 - significance` quantile of partial / full squared distance for each block."""
    grid = (np.arange(10_000) + 0.5) / 10_000
    ratios = []
    for dims in range(BLOCK_WIDTH, num_dims, BLOCK_WIDTH):
        log_density = (dims / 2 - 1) * np.log(grid) + (
            (num_dims - dims) / 2 - 1
        ) * np.log1p(-grid)
        cdf = np.exp(log_density - log_density.max()).cumsum()
        ratios.append(grid[np.searchsorted(cdf, (1 - significance) * cdf[-1])])
    return np.array([*ratios, 1], np.float32)


class TopK:
    """Running top-k candidates per query, ordered by descending score and then ascending id."""

    def __init__(self, queries: Vectors, k: int):
        self._queries = queries
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.rows = np.zeros((len(queries.ids), k), np.int64)

    def offer(self, shard: Vectors, query_idx: np.ndarray, row_idx: np.ndarray) -> None:
        """Score the pairs on the original vectors and update the top k, excluding self-matches."""
        not_self = self._queries.ids[query_idx] != shard.ids[row_idx]
        query_idx = query_idx[not_self]
        row_idx = row_idx[not_self]
        scores = np.empty(len(query_idx))
        k = self.scores.shape[1]
        for batch in slice_by_size(
            np.full(len(query_idx), shard.values.shape[1]), VALUES_PER_BATCH
        ):
            products = (
                self._queries.values[query_idx[batch]] * shard.values[row_idx[batch]]
            )
            # Sum left to right so that identical vectors score identically at any position.
            scores[batch] = products.cumsum(axis=1)[:, -1]
        affected = np.unique(query_idx)
        query_idx = np.concatenate([np.repeat(affected, k), query_idx])
        scores = np.concatenate([self.scores[affected].ravel(), scores])
        row_idx = np.concatenate([self.rows[affected].ravel(), row_idx])
        order = np.lexsort((shard.ids[row_idx], -scores, query_idx))
        top = order[np.searchsorted(query_idx[order], affected)[:, None] + np.arange(k)]
        self.scores[affected], self.rows[affected] = scores[top], row_idx[top]

    def scan(
        self,
        shard: Vectors,
        rows: range,
        probing_idx: np.ndarray,
        min_scores: np.ndarray,
        limits: np.ndarray,
    ) -> None:
        """Scan one inverted list for the queries that probe it, pruning against `min_scores`."""
        queries = self._queries
        first_block = self._queries.blocks[0][probing_idx]
        for start in rows[::CANDIDATES_PER_BATCH]:
            batch = slice(start, min(start + CANDIDATES_PER_BATCH, rows.stop))
            thresholds = (
                np.maximum(min_scores[probing_idx], self.scores[probing_idx, -1])
                / queries.norms[probing_idx]
            )
            min_cosines = thresholds[:, None] / shard.norms[batch]
            max_sq_dist = np.clip(2 - 2 * min_cosines, -1, 1e9).astype(np.float32)
            candidates = shard.blocks[0][batch]
            sq_dist = _squared_norms(first_block)[:, None] + _squared_norms(candidates)
            sq_dist -= 2 * first_block @ candidates.T
            keep = np.nonzero(sq_dist <= limits[0] * max_sq_dist + _TOLERANCE)
            query_idx = probing_idx[keep[0]]
            row_idx = start + keep[1]
            sq_dist = sq_dist[keep]
            max_sq_dist = max_sq_dist[keep]
            for block in range(1, len(limits)):
                diffs = queries.blocks[block].take(query_idx, axis=0)
                diffs -= shard.blocks[block].take(row_idx, axis=0)
                sq_dist += _squared_norms(diffs)
                keep = np.flatnonzero(
                    sq_dist <= limits[block] * max_sq_dist + _TOLERANCE
                )
                query_idx = query_idx[keep]
                row_idx = row_idx[keep]
                sq_dist = sq_dist[keep]
                max_sq_dist = max_sq_dist[keep]
            self.offer(shard, query_idx, row_idx)

    def scan_exhaustively(self, shard: Vectors) -> None:
        """Search the whole shard by brute force, as a baseline for measuring recall."""
        for start in range(0, len(shard.ids), CANDIDATES_PER_BATCH):
            batch = slice(start, start + CANDIDATES_PER_BATCH)
            rounding_margin = _TOLERANCE * np.outer(
                self._queries.norms, shard.norms[batch]
            )
            scores = self._queries.values @ shard.values[batch].T + rounding_margin
            query_idx, row_idx = np.nonzero(scores >= self.scores[:, -1:])
            self.offer(shard, query_idx, start + row_idx)


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", rows, rows)
