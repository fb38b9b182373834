"""Compute exact Jaccard links within each candidate group, without materializing pairs as rows.

A group that fits in one task is compared directly. A larger group is compared with its centre, the
set of shingles found in most of its texts. Jaccard distance is a metric, so all texts within half
the maximum distance of the centre (the core) are linked to each other and need no pairwise
comparison. The remaining comparisons are split into tiles of bounded size. Each task emits only
link counts and a spanning forest.

Pages that only share a template form a large group with few texts near its centre, whose tile count
would grow quadratically. Such a loose group is first split into subgroups that no link can cross.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.arrays import (
    expand_ranges,
    splitmix64,
    sizes_to_offsets,
    segment_ids,
    run_start_mask,
)
from skyledger.llm.batches import to_list_array, chunk_texts
from skyledger.llm.components import connected_components, find_local_roots
from skyledger.llm.frames import checkpoint, checkpoint_lookup, checkpoint_narrow
from skyledger.llm.words import WHITESPACE_TABLE, split_words
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import measure, scratch_scope

BLOCK_BYTES = 2**21
CELLS_AT_ONCE = 2**22
# A group with more than this many blocks outside its core is worth splitting before it is tiled.
LOOSE_BLOCKS = 8

# Per-row overhead added to each text's size, which bounds the number of texts in a block.
_ROW_BYTES = 2048
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every `width`-word shingle, and the number of shingles in each text.

    A text with fewer than `width` words has one shingle, and a text without words has none.
    """
    words = split_words(texts, WHITESPACE_TABLE)
    padding = np.where(words.per_text > 0, np.maximum(width - words.per_text, 0), 0)
    word_hashes = np.insert(
        words.hashes(), np.repeat(words.per_text.cumsum(), padding), 0
    )
    window_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        window_hashes *= _ODD_MULTIPLIER
        window_hashes += word_hashes[offset : offset + len(window_hashes)]
    padded_lengths = words.per_text + padding
    shingle_counts = np.maximum(padded_lengths - width + 1, 0)
    return (
        splitmix64(
            window_hashes[
                expand_ranges(sizes_to_offsets(padded_lengths)[:-1], shingle_counts)
            ]
        ),
        shingle_counts,
    )


@dataclass(frozen=True)
class JaccardVerifier:
    """Settings for linking texts with Jaccard similarity >= `threshold` on `width`-word shingles."""

    threshold: float
    width: int
    block_bytes: int = BLOCK_BYTES


def compute_exact_links(
    check: JaccardVerifier, members: DataFrame, divide: bool = True
) -> DataFrame:
    """Return `digest`, `root`, `links` for materialized `group`, `digest`, `copies`, `text` rows.

    `links` is the sum of `copies` over the other texts that a text is linked to. `root` is the
    smallest digest in its connected component. Texts without links may be omitted. `divide` allows
    loose groups to be split first, which affects only performance.
    """
    block_counts_df = members.groupBy("group").agg(
        _block_count(check, lit(True)).alias("blocks")
    )
    large_groups = checkpoint_lookup(block_counts_df.where(col("blocks") > 1))
    small_groups_df = lookup_join(members, large_groups, ["group"], "left_anti")
    links_df = _link_in_tiles(
        check, small_groups_df.withColumns({"block": lit(0), "partner": lit(0)})
    )
    if not large_groups.row_count:
        return links_df
    members = lookup_join(members, large_groups, ["group"])
    return links_df.unionByName(_link_large_groups(check, members, divide))


def divided_groups(check: JaccardVerifier, members: DataFrame) -> DataFrame:
    """Split the members that may have a link into subgroups that no link crosses, and checkpoint.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). With a group's shingles sorted
    rarest first, two similar texts overlap so much that their first shared shingle must be in a
    short prefix of both. Texts connected through their prefixes form a new group. Template shingles
    sort last, so they only connect texts that have little other content.
    """
    passthrough_cols = "digest", "copies", "text"
    members = members.select(
        "group", *passthrough_cols, xxhash64("digest").alias("node")
    )
    shingles = arrow_udf(lambda texts: _shingle_sets(check, texts), "array<long>")(
        "text"
    )
    min_overlap = greatest(floor(check.threshold * size("shingles")), lit(1)).cast(
        "int"
    )
    rarest_first = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    prefix = F.slice("shared", 1, greatest(size("shared") - col("needed") + 1, lit(0)))
    with scratch_scope() as keep:
        sets_df = members.select("group", "node", shingles.alias("shingles"))
        sets_df = checkpoint(sets_df.withColumn("needed", min_overlap))
        exploded_df = sets_df.select(
            "group", "node", "needed", explode("shingles").alias("shingle")
        )
        exploded_df = exploded_df.select(
            "node", "needed", xxhash64("group", "shingle").alias("shingle")
        )
        # A shingle that occurs in only one text cannot create an edge.
        shingle_counts = checkpoint_lookup(
            exploded_df.groupBy("shingle").count().where(col("count") > 1)
        )
        grouped_by_text = lookup_join(exploded_df, shingle_counts, ["shingle"]).groupBy(
            "node", "needed"
        )
        edges_df = grouped_by_text.agg(rarest_first.alias("shared")).select(
            "node", explode(prefix)
        )
        regrouped_df = lookup_join(
            members, measure(connected_components(edges_df)), ["node"]
        )
        return keep(
            checkpoint_narrow(
                regrouped_df.select(col("root").alias("group"), *passthrough_cols)
            )
        )


def _shingle_sets(check: JaccardVerifier, texts: pa.Array) -> pa.Array:
    sets = []
    for chunk in chunk_texts(texts, check.block_bytes):
        rows, columns, shingles = _build_incidence_matrix(check, chunk)
        shingles_by_text = shingles.view(np.int64)[columns[np.argsort(rows)]]
        sets.append(to_list_array(shingles_by_text, np.bincount(rows)))
    return pa.concat_arrays(sets)


def _block_count(check: JaccardVerifier, condition: Column) -> Column:
    row_size = least(length("text") + _ROW_BYTES, lit(check.block_bytes // 2))
    return ceil(F.sum(when(condition, row_size).otherwise(0)) / check.block_bytes)


def _link_large_groups(
    check: JaccardVerifier, members: DataFrame, divide: bool
) -> DataFrame:
    digest_hash = xxhash64("digest")
    is_core = col("core")
    grouped_sample = members.where(pmod(digest_hash, "blocks") == 0).groupBy("group")
    schema = "group long, centre binary"
    centres = checkpoint_lookup(
        grouped_sample.applyInArrow(lambda block: _compute_centre(check, block), schema)
    )
    in_core_udf = arrow_udf(
        lambda texts, centre: _is_in_core(check, texts, centre), "boolean"
    )
    flagged_df = lookup_join(members, centres, ["group"], "left")
    flagged_df = checkpoint(
        flagged_df.withColumn("core", in_core_udf("text", "centre")).drop("centre")
    )
    layout = flagged_df.groupBy("group").agg(
        _block_count(check, ~is_core).alias("outer"),
        _block_count(check, is_core).alias("inner"),
        F.sum(when(is_core, col("copies"))).alias("core_copies"),
        F.min(when(is_core, col("digest"))).alias("root"),
    )
    layout = checkpoint_lookup(layout)
    is_loose = col("outer") > LOOSE_BLOCKS
    with_layout_df = lookup_join(flagged_df, layout, ["group"])
    if not divide or layout.table.where(is_loose).isEmpty():
        return _link_around_cores(check, with_layout_df)
    loose_links_df = compute_exact_links(
        check, divided_groups(check, with_layout_df.where(is_loose)), divide=False
    )
    return loose_links_df.unionByName(
        _link_around_cores(check, with_layout_df.where(~is_loose))
    )


def _link_around_cores(check: JaccardVerifier, members: DataFrame) -> DataFrame:
    """Link core texts directly, and compare `outer` blocks with all `outer` and `inner` blocks."""
    digest_hash = xxhash64("digest")
    is_core = col("core")
    num_outer = col("outer")
    core_link_count = (col("core_copies") - col("copies")).alias("links")
    block = when(is_core, num_outer + pmod(digest_hash, "inner")).otherwise(
        pmod(digest_hash, num_outer)
    )
    num_partners = num_outer + when(is_core, 0).otherwise(col("inner"))
    tiles_df = members.where(num_partners > 0).select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), num_partners - 1)).alias("partner"),
    )
    core_links_df = members.where(is_core).select("digest", "root", core_link_count)
    links_df = checkpoint_narrow(
        _link_in_tiles(check, tiles_df).unionByName(core_links_df)
    )
    roots_df = connected_components(links_df.select("digest", "root")).toDF(
        "digest", "root"
    )
    totals_df = links_df.groupBy("digest").agg(F.sum("links").alias("links"))
    return lookup_join(totals_df, measure(roots_df), ["digest"])


def _link_in_tiles(check: JaccardVerifier, members: DataFrame) -> DataFrame:
    low = least("block", "partner")
    high = greatest("block", "partner")
    side_flags = (col("block") == low).alias("left"), (col("block") == high).alias(
        "right"
    )
    tile_key = ["group", low.alias("low"), high.alias("high")]
    return (
        members.select(*tile_key, *side_flags, "digest", "copies", "text")
        .groupBy("group", "low", "high")
        .applyInArrow(
            lambda tile: _compare_tile(check, tile),
            "digest binary, root binary, links long",
        )
    )


def _compare_tile(check: JaccardVerifier, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("digest").combine_chunks().to_batches()[0]
    left, right = (np.flatnonzero(tile[side]) for side in ("left", "right"))
    rows, columns, _ = _build_incidence_matrix(check, tile["text"])
    sizes = np.bincount(rows)
    intersections = _count_intersections(rows, columns, left, right)
    similar_pairs = np.nonzero(
        intersections / (sizes[left, None] + sizes[right] - intersections)
        >= check.threshold
    )
    src = left[similar_pairs[0]]
    dst = right[similar_pairs[1]]
    if len(left) == len(tile):
        src, dst = src[src < dst], dst[src < dst]
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    np.add.at(link_counts, src, copies[dst])
    np.add.at(link_counts, dst, copies[src])
    roots = tile["digest"].take(find_local_roots(len(tile), src, dst))
    return pa.table({"digest": tile["digest"], "root": roots, "links": link_counts})


def _build_incidence_matrix(
    check: JaccardVerifier, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text-by-shingle matrix as column-major COO indices, and each column's hash."""
    hashes, shingle_counts = shingle_hashes(texts, check.width)
    codes, shingles = pd.factorize(hashes)
    flat_indices = np.sort(codes * len(texts) + segment_ids(shingle_counts))
    columns, rows = np.divmod(flat_indices[run_start_mask(flat_indices)], len(texts))
    return rows, columns, shingles


def _compute_centre(check: JaccardVerifier, block: pa.Table) -> pa.Table:
    _, columns, shingles = _build_incidence_matrix(
        check, block["text"].combine_chunks()
    )
    majority_shingles = np.sort(shingles[2 * np.bincount(columns) > len(block)])
    return pa.table(
        {"group": block["group"][:1], "centre": [majority_shingles.tobytes()]}
    )


def _is_in_core(check: JaccardVerifier, texts: pa.Array, centres: pa.Array) -> pa.Array:
    def is_near_centre(chunk: pa.Array, centre: np.ndarray) -> np.ndarray:
        rows, columns, shingles = _build_incidence_matrix(check, chunk)
        intersections = np.bincount(rows, pd.Index(shingles).isin(centre)[columns])
        return (
            intersections / (np.bincount(rows) + len(centre) - intersections)
            >= (1 + check.threshold) / 2
        )

    centres = centres.fill_null(b"").dictionary_encode()
    in_core = np.zeros(len(texts), bool)
    for code, centre in enumerate(centres.dictionary.to_pylist()):
        mask, shingles = centres.indices.to_numpy() == code, np.frombuffer(
            centre, np.uint64
        )
        chunks = chunk_texts(texts.filter(mask), check.block_bytes)
        in_core[mask] = np.concatenate(
            [is_near_centre(chunk, shingles) for chunk in chunks]
        )
    return pa.array(in_core)


def _count_intersections(
    rows: np.ndarray, columns: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the columns shared by each left and right row, using chunked dense matrix products."""
    num_rows = rows.max() + 1
    is_shared = np.bincount(columns)[columns] > 1
    rows = rows[is_shared]
    columns = run_start_mask(columns[is_shared]).cumsum() - 1
    intersections = np.zeros((len(left), len(right)))
    chunk_width = max(CELLS_AT_ONCE // num_rows, 1)
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        entries = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        dense_chunk = np.zeros((num_rows, columns[entries][-1] - start + 1), np.float32)
        dense_chunk[rows[entries], columns[entries] - start] = 1
        intersections += dense_chunk[left] @ dense_chunk[right].T
    return intersections
