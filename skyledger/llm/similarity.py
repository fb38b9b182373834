"""Near-duplicate clustering and removal using a Jaccard self-join on word shingles.

Identical texts are deduplicated first. Chosen Path search then connects potentially similar texts
into candidate groups using only their MinHash tokens, and each text in a group is shuffled once for
exact verification. As a result there are no false positives, and no step materializes all pairs in
a group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    first,
    length,
    lit,
    nullif,
    row_number,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.batches import to_binary_array, chunk_texts
from skyledger.llm.chosen_path import (
    TOKENS,
    PathSearch,
    find_candidate_edges,
    min_hash_tokens,
)
from skyledger.llm.components import connected_components
from skyledger.llm.frames import (
    NULL_ID_SENTINEL,
    join_results,
    doc_id_sort_key,
    private_name,
    checkpoint,
    checkpoint_lookup,
    checkpoint_narrow,
    text_bytes,
)
from skyledger.llm.overlap import (
    BLOCK_BYTES,
    JaccardVerifier,
    compute_exact_links,
    shingle_hashes,
)
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import measure, scratch_scope

BYTES_AT_ONCE = 2**19


def with_duplicate_clusters(
    docs: DataFrame,
    search: PathSearch = PathSearch(),
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `class_id`, the row's duplicate cluster, and `n_links`, the number of other similar rows.

    Rows are similar if their shingle sets have a Jaccard similarity of at least `search.threshold`.
    A cluster is a connected component of similar rows, identified by its smallest `doc_id` (null if
    it has none). Words are split on ASCII whitespace, with A-Z lowercased.

    A text shorter than a shingle counts as one shingle. A null or blank text has no shingles,
    matches nothing and forms a singleton cluster. Identical rows are treated like any other
    duplicates.
    """
    clusters = _cluster_texts(docs, search, shingle_words, block_bytes).drop("leads")
    cluster_id = when(col("n_links").isNull(), col("doc_id")).otherwise(col("class_id"))
    return join_results(
        docs, measure(clusters), {"digest": _text_digest()}
    ).withColumns({"class_id": cluster_id, "n_links": zeroifnull("n_links")})


def drop_near_duplicates(
    docs: DataFrame,
    search: PathSearch = PathSearch(),
    shingle_words: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each `with_duplicate_clusters` cluster."""
    digest_col, cluster_id_col, is_canonical_col, row_num_col = map(
        private_name, ("digest", "leader", "leads", "place")
    )
    clusters = _cluster_texts(docs, search, shingle_words, block_bytes)
    clusters = clusters.select("digest", "digest", "class_id", "leads")
    labeled = join_results(
        docs,
        measure(clusters.toDF("key", digest_col, cluster_id_col, is_canonical_col)),
        {"key": _text_digest()},
    )
    canonical = labeled.filter(
        col(is_canonical_col) & col("doc_id").eqNullSafe(col(cluster_id_col))
    )
    # Only rows with the same id and text can tie here.
    row_num = row_number().over(Window.partitionBy(digest_col).orderBy(digest_col))
    deduplicated = (
        canonical.withColumn(row_num_col, row_num)
        .filter(col(row_num_col) == 1)
        .drop(row_num_col)
    )
    return (
        labeled.filter(col(is_canonical_col).isNull())
        .union(deduplicated)
        .drop(digest_col, cluster_id_col, is_canonical_col)
    )


def _text_digest() -> Column:
    return unhex(substring(sha2(text_bytes(), 256), 1, 32))


def _cluster_texts(
    docs: DataFrame, search: PathSearch, shingle_words: int, block_bytes: int
) -> DataFrame:
    """Return `digest`, `class_id`, `n_links` and `leads` for each text with at least one match.

    `leads` is true for the canonical text of each cluster.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    input_df = docs.select(_text_digest(), doc_id_sort_key(), text_bytes()).toDF(
        "digest", "id", "text"
    )
    with scratch_scope() as keep:
        texts = _distinct_texts(input_df, shingle_words)
        groups = connected_components(
            find_candidate_edges(search, texts.select("node", "tokens"))
        )
        candidates = lookup_join(
            texts.drop("tokens"), measure(groups.toDF("node", "group")), ["node"]
        )
        members = lookup_join(
            input_df, measure(checkpoint(candidates.drop("node"))), ["digest", "id"]
        )
        members = checkpoint_narrow(members.dropDuplicates(["digest"]))
        verified_links = compute_exact_links(
            JaccardVerifier(search.threshold, shingle_words, block_bytes), members
        )
        return keep(checkpoint(_assign_cluster_ids(texts, verified_links)))


def _assign_cluster_ids(texts: DataFrame, verified_links: DataFrame) -> DataFrame:
    n_links = (col("copies") - 1 + zeroifnull("links")).alias("n_links")
    linked = lookup_join(texts, checkpoint_lookup(verified_links), ["digest"], "left")
    linked = linked.select(
        "digest", "id", coalesce("root", "digest").alias("root"), n_links
    )
    linked = checkpoint(linked.filter(col("n_links") > 0))
    canonical = linked.groupBy("root").agg(
        F.min(struct("id", "digest")).alias("leader")
    )
    return lookup_join(linked, checkpoint_lookup(canonical), ["root"]).select(
        "digest",
        nullif("leader.id", lit(NULL_ID_SENTINEL)).alias("class_id"),
        "n_links",
        (col("digest") == col("leader.digest")).alias("leads"),
    )


def _distinct_texts(df: DataFrame, shingle_words: int) -> DataFrame:
    def compute_signatures(texts: pa.Array) -> pa.Array:
        signatures = []
        for chunk in chunk_texts(texts, BYTES_AT_ONCE):
            hashes, sizes = shingle_hashes(chunk, shingle_words)
            signatures.append(
                to_binary_array(min_hash_tokens(hashes, sizes), TOKENS * np.sign(sizes))
            )
        return pa.concat_arrays(signatures)

    with_signatures = df.withColumn(
        "tokens", arrow_udf(compute_signatures, "binary")("text")
    )
    texts = with_signatures.groupBy("digest").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("tokens").alias("tokens"),
    )
    non_blank = texts.filter(length("tokens") > 0)
    return checkpoint_narrow(non_blank.withColumn("node", xxhash64("digest")))
