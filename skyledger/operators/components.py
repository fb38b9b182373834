"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from skyledger.sources.scratch import keeping_only_its_result, stash, stash_measured


@keeping_only_its_result
def connected_components(links: DataFrame) -> DataFrame:
    """Return one (`node`, `component`) row for each node in the two-column edge list `links`.

    Each iteration merges every node into its lowest-hash neighbour, unless its own hash is lower.
    The graph shrinks by a constant factor each time, so even a long chain needs only a logarithmic
    number of progressively cheaper iterations, and no step groups rows by an entire component.
    """
    edges = stash(links.toDF("first", "second"))
    merge_mappings = []
    for seed in count():
        merge_mappings.append(_choose_merge_targets(edges, seed))
        edges, edge_count, _ = stash_measured(
            _contract_edges(edges, merge_mappings[-1])
        )
        if not edge_count:
            break

    labels = merge_mappings.pop()
    for mapping in reversed(merge_mappings):
        labels = mapping.join(
            labels.toDF("component", "final"), "component", "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _choose_merge_targets(links: DataFrame, seed: int) -> DataFrame:
    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(seed), node_col)

    min_hash_node = when(
        hash_node("first") < hash_node("second"), col("first")
    ).otherwise(col("second"))
    return (
        links.select(
            explode(array("first", "second")).alias("node"), min_hash_node.alias("end")
        )
        .groupBy("node")
        .agg(min_by("end", hash_node("end")).alias("component"))
    )


def _contract_edges(links: DataFrame, targets: DataFrame) -> DataFrame:
    return (
        links.join(targets.toDF("first", "first_target"), "first")
        .join(targets.toDF("second", "second_target"), "second")
        .filter(col("first_target") != col("second_target"))
        .select(
            least("first_target", "second_target").alias("first"),
            greatest("first_target", "second_target").alias("second"),
        )
        .distinct()
    )
