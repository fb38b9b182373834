"""Approximate nearest neighbours by inner product, using an IVF index and adaptive dimension scan.

Each vector is assigned to the inverted list of its nearest centroid, and lists are packed into
shards of bounded size; a large list spans several shards. Queries are shuffled in blocks to the
shards whose lists they probe, so neither side is broadcast. A first pass over the nearest lists
gives each query a score threshold, which lets the second pass prune most candidates after scanning
only some of their dimensions.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    desc,
    exists,
    forall,
    lit,
    pmod,
    struct,
    xxhash64,
)

from skyledger.llm.arrays import expand_ranges, segment_ids, run_start_mask
from skyledger.llm.batches import Batches, to_list_array
from skyledger.llm.dimension_scan import (
    BLOCK_WIDTH,
    TopK,
    Vectors,
    compute_critical_ratios,
    rotate_vectors,
)
from skyledger.llm.frames import checkpoint, checkpoint_narrow, uniform
from skyledger.operators.ranking import top_per_group
from skyledger.sources.scratch import release

MAX_LISTS = 4096
SHARD_VALUES = 2**19
QUERIES_PER_BLOCK = 1024

_FIRST_WAVE_SHARE = 0.05
_K_MEANS_PASSES = 8
_RESULTS_SCHEMA = "query_id long, vec_id long, score double, list int"
_SHARD_SCHEMA = (
    "shard int, lists binary, ids binary, values binary, norms binary, blocks binary"
)


@dataclass(frozen=True)
class _InvertedLists:
    """The centroid, size, first shard and shard count of each inverted list."""

    centroids: np.ndarray
    sizes: np.ndarray
    first_shard: np.ndarray
    shard_counts: np.ndarray

    def rows_before(self, queries: np.ndarray) -> np.ndarray:
        """For each query and list, count the vectors in the lists that the query probes earlier."""
        probe_order = np.argsort(-queries @ self.centroids.T, axis=1, kind="stable")
        offsets = np.empty_like(probe_order)
        np.put_along_axis(
            offsets,
            probe_order,
            self.sizes[probe_order].cumsum(axis=1) - self.sizes[probe_order],
            1,
        )
        return offsets


@dataclass(frozen=True)
class VectorIndex:
    """An index of a table's valid vectors, stored as checkpointed shards."""

    shards: DataFrame
    lists: _InvertedLists
    rotation: np.ndarray

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.97,
        significance: float = 0.001,
        trial_queries: int = 256,
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, `rank`, `vec_id` and exact `score`.

        Queries are validated like the indexed rows and never match their own id. Ties go to the
        smaller id, and a query gets fewer than `k` rows only if the index has no more. The probe
        depth is calibrated to reach `recall` against a brute-force search on a sample of
        `trial_queries` queries. Each pruning test then drops a true neighbour with a probability of
        at most `significance`.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("need k >= 1 and 0 < recall <= 1")
        valid_df = checkpoint_narrow(_filter_valid_vectors(queries))
        count = valid_df.count()
        depth = max(
            self._probe_depth(
                _sample_vectors(valid_df, count, trial_queries), k, recall
            ),
            k + 1,
        )
        probe = partial(self._wave, k=k, significance=significance, count=count)
        first_depth = max(ceil(_FIRST_WAVE_SHARE * depth), k + 1)

        first_pass_df = checkpoint_narrow(
            _top_k_per_query(
                probe(valid_df.withColumn("floor", lit(-np.inf)), range(first_depth)), k
            )
        )
        thresholds_df = (
            first_pass_df.filter(col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        with_thresholds_df = valid_df.join(thresholds_df, "vec_id", "left").fillna(
            {"floor": -np.inf}
        )
        candidates_df = probe(
            with_thresholds_df, range(first_depth, depth)
        ).unionByName(first_pass_df.drop("rank"))
        return _top_k_per_query(candidates_df, k).select(
            "query_id", "rank", "vec_id", "score"
        )

    def _probe_depth(self, sample: pa.Table, k: int, recall: float) -> int:
        """Return the probe depth, in vectors, needed to reach `recall` on the sample queries."""
        if not len(sample):
            return 0
        queries = _prepare_vectors(
            sample["vec_id"], sample["embedding"].combine_chunks(), self.rotation
        )
        exact_df = self.shards.mapInArrow(
            partial(_brute_force, queries=queries, k=k), _RESULTS_SCHEMA
        )
        ground_truth = _top_k_per_query(exact_df, k).toArrow()
        query_idx = np.searchsorted(queries.ids, ground_truth["query_id"].to_numpy())
        depths = self.lists.rows_before(queries.values)[
            query_idx, ground_truth["list"].to_numpy()
        ]
        return (
            int(np.quantile(depths, recall, method="higher")) + 1 if len(depths) else 0
        )

    def _wave(
        self, queries: DataFrame, depths: range, k: int, significance: float, count: int
    ) -> DataFrame:
        """Probe the lists whose start offset in each query's probe order falls within `depths`."""
        routed_df = queries.mapInArrow(
            partial(_route_queries, lists=self.lists, depths=depths),
            "vec_id long, embedding array<double>, floor double, shard int, lists array<int>",
        )
        block_id = pmod(xxhash64("vec_id"), lit(count // QUERIES_PER_BLOCK + 1))
        block_queries = collect_list(struct("vec_id", "embedding", "floor", "lists"))
        blocks_df = checkpoint(
            routed_df.groupBy("shard", block_id.alias("block")).agg(
                block_queries.alias("queries")
            )
        )
        limits = compute_critical_ratios(len(self.rotation), significance)
        scan = partial(_scan_shards, rotation=self.rotation, k=k, limits=limits)
        return blocks_df.join(self.shards.hint("merge"), "shard").mapInArrow(
            scan, _RESULTS_SCHEMA
        )


def build_index(
    vectors: DataFrame,
    sample_rows: int = 20_000,
    seed: int = 0,
    shard_values: int = SHARD_VALUES,
) -> VectorIndex:
    """Index every valid row of `vec_id` and `embedding`; other columns are ignored.

    A row is dropped if its id is null, or its vector is null, empty, all zeros, or contains a null
    or non-finite value. Duplicate ids keep the lexicographically greatest vector. Shorter vectors
    are zero-padded. Only the centroids are fitted on a sample, of at most `sample_rows` vectors.
    """
    valid_df = checkpoint(_filter_valid_vectors(vectors))
    rng = np.random.default_rng(seed)
    count, max_dim = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    dim = BLOCK_WIDTH * ceil((max_dim or 1) / BLOCK_WIDTH)
    rotation = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
    sample = _to_matrix(
        _sample_vectors(valid_df, count, sample_rows)["embedding"].combine_chunks(), dim
    )
    centroids = _spherical_k_means(
        sample, min(isqrt(count), MAX_LISTS, len(sample)), rng
    )

    def find_nearest_list(embeddings: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_centroids(_to_matrix(embeddings, dim), centroids), pa.int32()
        )

    assigned_df = valid_df.withColumn(
        "list", arrow_udf(find_nearest_list, "int")("embedding")
    )
    counts_by_list = dict(assigned_df.groupBy("list").count().collect())
    sizes = np.array(
        [counts_by_list.get(list_id, 0) for list_id in range(len(centroids))]
    )
    lists = _pack_lists_into_shards(centroids, sizes, max(shard_values // dim, 1))
    shards_df = (
        assigned_df.withColumn("draw", pmod(F.hash("vec_id"), lit(2**30)))
        .mapInArrow(
            partial(_assign_shards, lists=lists),
            f"{assigned_df.schema.toDDL()}, shard int",
        )
        .groupBy("shard")
        .applyInArrow(lambda shard: _serialize_shard(shard, rotation), _SHARD_SCHEMA)
    )
    index = VectorIndex(checkpoint(shards_df), lists, rotation)
    release(valid_df)
    return index


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < np.inf)
    )
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return (
        df.filter(is_valid).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    )


def _sample_vectors(df: DataFrame, count: int, sample_size: int) -> pa.Table:
    sample_key = uniform(lit("sample"), "vec_id")
    oversampled_df = df.filter(sample_key < (1.2 * sample_size + 50) / max(count, 1))
    return (
        oversampled_df.orderBy(sample_key, "vec_id")
        .limit(sample_size)
        .toArrow()
        .sort_by("vec_id")
    )


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        candidates_df, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )


def _to_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), max(dim, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dim]


def _prepare_vectors(
    ids: pa.Array, embeddings: pa.Array, rotation: np.ndarray
) -> Vectors:
    return rotate_vectors(
        ids.to_numpy(), _to_matrix(embeddings, len(rotation)), rotation
    )


def _find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) // QUERIES_PER_BLOCK + 1)
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _spherical_k_means(
    sample: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    if not k:
        return np.zeros((1, sample.shape[1]))
    unit_vectors = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centroids = rng.choice(unit_vectors, k, replace=False)
    for _ in range(_K_MEANS_PASSES):
        # Include the previous centroid at half weight so that an empty cluster keeps its position.
        sums = centroids / 2
        np.add.at(sums, _find_nearest_centroids(unit_vectors, centroids), unit_vectors)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def _pack_lists_into_shards(
    centroids: np.ndarray, sizes: np.ndarray, rows_per_shard: int
) -> _InvertedLists:
    shard_counts = -(-sizes // rows_per_shard)
    first_shard = np.zeros_like(sizes)
    shard_id = used_rows = 0
    for list_id, size in enumerate(sizes):
        if used_rows + size > rows_per_shard:
            shard_id, used_rows = shard_id + 1, 0
        first_shard[list_id] = shard_id
        shard_id = shard_id + max(shard_counts[list_id] - 1, 0)
        used_rows = used_rows + size
    return _InvertedLists(centroids, sizes, first_shard, shard_counts)


def _assign_shards(batches: Batches, lists: _InvertedLists) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        list_ids = batch["list"].to_numpy()
        shard_ids = (
            lists.first_shard[list_ids]
            + batch["draw"].to_numpy() % lists.shard_counts[list_ids]
        )
        yield batch.drop_columns("draw").append_column(
            "shard", pa.array(shard_ids, pa.int32())
        )


def _serialize_shard(shard: pa.Table, rotation: np.ndarray) -> pa.Table:
    shard = shard.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    vectors = _prepare_vectors(
        shard["vec_id"], shard["embedding"].combine_chunks(), rotation
    )
    arrays = {"lists": shard["list"].to_numpy(), **vectors._asdict()}
    serialized = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table({"shard": shard["shard"][:1], **serialized})


def _deserialize_shard(
    shards: pa.RecordBatch, row_idx: int
) -> tuple[Vectors, np.ndarray]:
    def read_array(name: str, dtype: type) -> np.ndarray:
        return np.frombuffer(shards[name][row_idx].as_py(), dtype)

    ids = read_array("ids", np.int64)
    values = read_array("values", np.float64).reshape(len(ids), -1)
    blocks = read_array("blocks", np.float32).reshape(-1, len(ids), BLOCK_WIDTH)
    return Vectors(ids, values, read_array("norms", np.float64), blocks), read_array(
        "lists", np.int32
    )


def _route_queries(
    batches: Batches, lists: _InvertedLists, depths: range
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and shard, with the lists that the query probes in that shard."""
    chunk_size = max(2**17 // int(lists.shard_counts.sum() + 1), 1)
    for queries in (
        batch[start : start + chunk_size]
        for batch in batches
        for start in range(0, len(batch), chunk_size)
    ):
        offsets = lists.rows_before(
            _to_matrix(queries["embedding"], lists.centroids.shape[1])
        )
        query_idx, probed_lists = np.nonzero(
            (depths.start <= offsets) & (offsets < depths.stop)
        )
        shard_counts = lists.shard_counts[probed_lists]
        query_idx = np.repeat(query_idx, shard_counts)
        shard_ids = expand_ranges(lists.first_shard[probed_lists], shard_counts)
        run_starts = np.flatnonzero(run_start_mask(query_idx, shard_ids))
        probed_lists = np.repeat(probed_lists, shard_counts).astype(np.int32)
        yield (
            queries.take(query_idx[run_starts])
            .append_column("shard", pa.array(shard_ids[run_starts], pa.int32()))
            .append_column(
                "lists",
                to_list_array(
                    probed_lists, np.diff(run_starts, append=len(probed_lists))
                ),
            )
        )


def _scan_shards(
    batches: Batches, rotation: np.ndarray, k: int, limits: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx, block in enumerate(batch["queries"]):
            shard, list_ids = _deserialize_shard(batch, row_idx)
            ids, embeddings, thresholds, lists = block.values.flatten()
            top_k = TopK(_prepare_vectors(ids, embeddings, rotation), k)
            query_idx = segment_ids(lists.value_lengths().to_numpy())
            probed_lists = lists.flatten().to_numpy()
            for list_id in np.unique(probed_lists):
                rows = range(*np.searchsorted(list_ids, [list_id, list_id + 1]))
                top_k.scan(
                    shard,
                    rows,
                    query_idx[probed_lists == list_id],
                    thresholds.to_numpy(),
                    limits,
                )
            yield _build_result_batch(top_k, ids.to_numpy(), shard, list_ids)


def _brute_force(
    batches: Batches, queries: Vectors, k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_idx in range(len(batch)):
            (shard, list_ids), top_k = _deserialize_shard(batch, row_idx), TopK(
                queries, k
            )
            top_k.scan_exhaustively(shard)
            yield _build_result_batch(top_k, queries.ids, shard, list_ids)


def _build_result_batch(
    top_k: TopK, query_ids: np.ndarray, shard: Vectors, list_ids: np.ndarray
) -> pa.RecordBatch:
    filled_slots = np.nonzero(top_k.scores > -np.inf)
    rows = top_k.rows[filled_slots]
    scores = top_k.scores[filled_slots]
    columns = [query_ids[filled_slots[0]], shard.ids[rows], scores, list_ids[rows]]
    return pa.record_batch(columns, ["query_id", "vec_id", "score", "list"])
