"""Connected components of an edge list, computed by iterative partition-local contraction."""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    least,
    lit,
    sort_array,
    xxhash64,
)

from skyledger.llm.batches import Batches
from skyledger.llm.frames import checkpoint, checkpoint_narrow
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import measure, scratch_scope

EDGES_PER_BATCH = 200_000


def connected_components(
    edges: DataFrame, links_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Label each `node` of a two-column edge list with `root`, the smallest node in its component.

    Each pass partitions the edges by a randomly chosen endpoint, and each task contracts its own
    edges. If a node is assigned several roots, those roots are connected in the next pass. The
    graph shrinks geometrically until at most `links_at_once` edges remain, which a single task
    resolves. The edges of a high-degree node can be spread across any number of tasks.
    """
    remaining = edges.toDF("first", "second").dropna()
    passes = []
    node_type = remaining.schema["first"].dataType.simpleString()

    def contract_partitions(df: DataFrame) -> DataFrame:
        schema = f"node {node_type}, root {node_type}"
        return df.mapInArrow(
            partial(_contract_edges, links_at_once=links_at_once), schema
        )

    with scratch_scope() as retain:
        for seed in map(lit, count()):
            partition_key = least(xxhash64(seed, "first"), xxhash64(seed, "second"))
            partitioned = remaining.withColumn("end", partition_key).hint(
                "rebalance", "end"
            )
            # Sort into a total order so that a retried task contracts the same batches of edges.
            nodes = contract_partitions(
                partitioned.sortWithinPartitions("end", "first", "second")
            ).groupBy("node")
            roots = F.min("root").alias("root"), sort_array(collect_set("root")).alias(
                "roots"
            )
            passes.append(checkpoint_narrow(nodes.agg(*roots)))
            remaining = (
                passes[-1].select("root", explode("roots")).toDF("first", "second")
            )
            remaining = remaining.filter(col("first") != col("second"))
            if remaining.count() <= links_at_once:
                break

        labels = checkpoint(contract_partitions(remaining.repartition(1)))
        for pass_df in reversed(passes):
            joined = lookup_join(
                pass_df, measure(labels.toDF("root", "final")), ["root"], "left"
            )
            labels = checkpoint(
                joined.select("node", coalesce("final", "root").alias("root"))
            )
        return retain(labels)


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in the component of each node from 0 to `num_nodes` - 1."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots


def _contract_edges(batches: Batches, links_at_once: int) -> Iterator[pa.RecordBatch]:
    for edges in _coalesce_batches(batches, links_at_once):
        endpoints = pa.concat_arrays([edges["first"], edges["second"]])
        nodes = endpoints.unique().sort()
        src, dst = (
            pc.index_in(endpoints, nodes).to_numpy().astype(np.int64).reshape(2, -1)
        )
        roots = find_local_roots(len(nodes), src, dst)
        yield pa.record_batch({"node": nodes, "root": nodes.take(roots)})


def _coalesce_batches(batches: Batches, batch_size: int) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > batch_size:
            combined = pa.concat_batches(buffer)
            yield combined[:batch_size]
            buffer = [combined[batch_size:]]
    if buffer:
        yield pa.concat_batches(buffer)
