"""Set similarity candidate search with Chosen Path (Christiani, Pagh and Sivertsen, ICDE 2018).

Each set is embedded as a MinHash signature of `TOKENS` tokens. The fraction of tokens on which two
signatures agree estimates their Jaccard similarity. A run starts with all sets in one bucket. Each
bucket samples 1 / threshold token positions on average and splits on each one: sets with the same
token at that position go to the same child bucket, identified by its *path*. Similar sets are
likely to keep sharing a path, while dissimilar sets diverge quickly. Small buckets are searched by
brute force, large ones are split recursively, and runs are repeated until the target recall is met.

Splitting cannot break up a large cluster of near duplicates, so each large bucket first compares
its sets with a pivot. Sets similar to the pivot are linked to it and removed from the bucket. By
the triangle inequality, any set that could be similar to a removed one is also close to the pivot,
so it is linked as well but stays in the bucket.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import comb, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, min_by, when, xxhash64

from skyledger.llm.arrays import (
    expand_ranges,
    splitmix64,
    sizes_to_offsets,
    slice_by_size,
)
from skyledger.llm.batches import (
    Batches,
    flatten_bytes,
    to_list_array,
    rebatch_by_bytes,
    rebatch_by_group,
)
from skyledger.llm.components import find_local_roots
from skyledger.llm.frames import checkpoint, checkpoint_lookup
from skyledger.operators.frames import union_tables
from skyledger.operators.joins import lookup_join

TOKENS = 128
PAIRS_AT_ONCE = 2**14
SETS_AT_ONCE = 2**11

_MULTIPLIERS = splitmix64(np.arange(TOKENS)).astype(np.uint32) | 1
_STRIDES_PLANNED = 3
_STEP = "node long, tokens binary, linked_to long, paths array<long>"


def min_hash_tokens(elements: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a MinHash signature of 16-bit tokens for each non-empty set of 64-bit hashes."""
    values = elements.astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    tokens = np.empty((len(starts), TOKENS), np.uint16)
    permuted = np.empty_like(values)
    for position, multiplier in enumerate(_MULTIPLIERS):
        np.multiply(values, multiplier, out=permuted)
        tokens[:, position] = np.minimum.reduceat(permuted, starts)
    return tokens


@dataclass(frozen=True)
class PathSearch:
    """Search parameters. A pair exactly at `threshold` is found with probability >= `recall`."""

    threshold: float = 0.8
    recall: float = 0.99
    bucket_limit: int = 250
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_limit > 1
        ):
            raise ValueError(
                "need 0 < threshold <= 1, 0 < recall < 1 and bucket_limit > 1"
            )
        if self.min_shared < self.threshold * TOKENS / 2:
            raise ValueError(
                f"{TOKENS} tokens are too few for this threshold and recall"
            )

    @property
    def stride(self) -> int:
        """Number of splits between shuffles, chosen for a fan-out of about 2.5 paths."""
        return max(round(log(0.4) / log(min(self.threshold, 0.9))), 1)

    @property
    def min_shared(self) -> int:
        """Minimum matching tokens per pair. This cutoff uses 5% of the false-negative budget."""
        return int(
            np.searchsorted(self._shared_chances().cumsum(), (1 - self.recall) / 20)
        )

    def recall_after(self, depths: list[int]) -> float:
        """Return the probability that runs of the given depths find a pair at the threshold."""
        p_match = np.arange(TOKENS + 1) / TOKENS
        p_miss = np.ones(TOKENS + 1)
        branches, p_extra = divmod(1 / self.threshold, 1)
        for depth, num_runs in zip(*np.unique(depths, return_counts=True)):
            p_diverged = np.zeros(TOKENS + 1)
            for _ in range(depth):
                p_branch_miss = 1 - p_match * (1 - p_diverged)
                p_diverged = p_branch_miss**branches * (
                    1 - p_extra + p_extra * p_branch_miss
                )
            p_miss *= p_diverged**num_runs
        return float((self._shared_chances() * (1 - p_miss))[self.min_shared :].sum())

    def _shared_chances(self) -> np.ndarray:
        """Return the binomial PMF of the matching token count for a pair at the threshold."""
        p, q = self.threshold, 1 - self.threshold
        pmf = [comb(TOKENS, n) * p**n * q ** (TOKENS - n) for n in range(TOKENS + 1)]
        return np.array(pmf, float)


def find_candidate_edges(search: PathSearch, signatures: DataFrame) -> DataFrame:
    """Return edges connecting each pair found in `node`, `tokens` rows, possibly transitively."""
    edge_dfs, depths = [], []
    while search.recall_after(depths) < search.recall:
        expected_depth = max(depths, default=_STRIDES_PLANNED * search.stride)
        num_runs = 1
        while search.recall_after(depths + num_runs * [expected_depth]) < search.recall:
            num_runs += 1
        run_ids = np.arange(num_runs) + len(depths)
        edges, depth = _follow_paths(
            search,
            signatures,
            splitmix64(splitmix64(run_ids) ^ splitmix64(np.array([search.seed]))),
        )
        edge_dfs.append(edges)
        depths += len(run_ids) * [depth]
    return union_tables(edge_dfs)


def _follow_paths(
    search: PathSearch, signatures: DataFrame, roots: np.ndarray
) -> tuple[DataFrame, int]:
    """Execute one run per root in parallel, and return their edges and maximum depth."""
    start_fn = partial(_start, search, roots=roots)
    split_fn = partial(_split_paths, search)
    steps = [checkpoint(signatures.mapInArrow(start_fn, _STEP))]
    assignments = []
    while True:
        members = steps[-1].select("node", "tokens", explode("paths").alias("path"))
        pivot = min_by("node", xxhash64("node", "path")).alias("pivot")
        sizes = members.groupBy("path").agg(count("*").alias("size"), pivot)
        pivot_if_large = when(col("size") > search.bucket_limit, col("pivot")).alias(
            "pivot"
        )
        buckets = checkpoint_lookup(
            sizes.filter(col("size") > 1).select("path", pivot_if_large)
        )
        assignments.append(checkpoint(lookup_join(members, buckets, ["path"])))
        large_buckets = assignments[-1].filter(col("pivot").isNotNull())
        if large_buckets.isEmpty():
            break
        pivots = large_buckets.filter(col("node") == col("pivot")).select(
            "path", "tokens"
        )
        pivots = checkpoint_lookup(pivots.toDF("path", "pivot_tokens"))
        steps.append(
            checkpoint(
                lookup_join(large_buckets, pivots, ["path"]).mapInArrow(split_fn, _STEP)
            )
        )

    small_buckets = (
        union_tables(assignments).filter(col("pivot").isNull()).drop("pivot")
    )
    by_bucket = small_buckets.repartition("path").sortWithinPartitions("path")
    bucket_edges = by_bucket.mapInArrow(
        partial(_brute_force, search), "node long, linked_to long"
    )
    edges = union_tables(
        [bucket_edges, *(step.select(bucket_edges.columns) for step in steps)]
    )
    return edges.filter(col("node") != col("linked_to")), len(steps) * search.stride


def _start(
    search: PathSearch, batches: Batches, roots: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches, "tokens", 2 * TOKENS * SETS_AT_ONCE):
        rows = np.repeat(np.arange(len(batch)), len(roots))
        paths = _extend_paths(
            search, _to_token_matrix(batch["tokens"]), rows, np.tile(roots, len(batch))
        )
        yield _build_step_batch(batch, batch["node"], paths)


def _split_paths(search: PathSearch, batches: Batches) -> Iterator[pa.RecordBatch]:
    max_distance = TOKENS - search.min_shared
    for batch in batches:
        tokens = _to_token_matrix(batch["tokens"])
        distance = np.count_nonzero(
            tokens != _to_token_matrix(batch["pivot_tokens"]), axis=1
        )
        linked_to = pa.array(
            batch["pivot"].to_numpy(), mask=distance > 2 * max_distance
        )
        remaining = np.flatnonzero(distance > max_distance)
        paths = _extend_paths(
            search,
            tokens,
            remaining,
            batch["path"].to_numpy()[remaining].view(np.uint64),
        )
        yield _build_step_batch(batch, linked_to, paths)


def _build_step_batch(
    batch: pa.RecordBatch, linked_to: pa.Array, paths: pa.Array
) -> pa.RecordBatch:
    signatures = batch.select(["node", "tokens"])
    return signatures.append_column("linked_to", linked_to).append_column(
        "paths", paths
    )


def _extend_paths(
    search: PathSearch, tokens: np.ndarray, rows: np.ndarray, paths: np.ndarray
) -> pa.Array:
    """Extend each set's paths by one stride. Split positions depend only on the path hash."""
    for _ in range(search.stride):
        branches = (1 / search.threshold + paths / 2.0**64).astype(np.int64)
        rows = np.repeat(rows, branches)
        branch_hashes = splitmix64(
            np.repeat(paths, branches) + expand_ranges(0, branches).astype(np.uint64)
        )
        paths = splitmix64(
            branch_hashes ^ tokens[rows, (branch_hashes % TOKENS).astype(np.int64)]
        )
    return to_list_array(paths.view(np.int64), np.bincount(rows, minlength=len(tokens)))


def _brute_force(search: PathSearch, batches: Batches) -> Iterator[pa.RecordBatch]:
    min_shared = search.min_shared
    for batch in rebatch_by_group(batches, "path", SETS_AT_ONCE):
        tokens = _to_token_matrix(batch["tokens"])
        paths = batch["path"].to_numpy()
        rows = np.arange(len(batch))
        pair_counts = np.searchsorted(paths, paths, "right") - rows - 1
        similar_pairs = []
        for chunk in slice_by_size(pair_counts, PAIRS_AT_ONCE):
            pairs = np.repeat(rows[chunk], pair_counts[chunk]), expand_ranges(
                rows[chunk] + 1, pair_counts[chunk]
            )
            num_shared = np.count_nonzero(tokens[pairs[0]] == tokens[pairs[1]], axis=1)
            similar_pairs.append(np.stack(pairs)[:, num_shared >= min_shared])
        nodes, node_indices = np.unique(batch["node"].to_numpy(), return_inverse=True)
        roots = find_local_roots(
            len(nodes), *node_indices[np.concatenate(similar_pairs, axis=1)]
        )
        yield pa.record_batch({"node": nodes, "linked_to": nodes[roots]})


def _to_token_matrix(tokens: pa.Array) -> np.ndarray:
    return flatten_bytes(tokens)[0].view(np.uint16).reshape(-1, TOKENS)
