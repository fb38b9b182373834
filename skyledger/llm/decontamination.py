"""Detect benchmark contamination in a training corpus using suffix arrays.

Each task splits its documents into shards and builds a word-level suffix array for each. Every
suffix of every benchmark item is then looked up in every shard by binary search, one word at a
time, which gives the longest exact match at each occurrence. Document text is never shuffled.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_set,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.arrays import (
    expand_ranges,
    sizes_to_offsets,
    segment_ids,
    slice_by_size,
)
from skyledger.llm.batches import Batches, to_list_array, rebatch_by_bytes
from skyledger.llm.frames import (
    join_results,
    document_key,
    alias_columns,
    private_name,
    checkpoint,
    checkpoint_lookup,
    checkpoint_narrow,
    text_bytes,
)
from skyledger.llm.suffix_array import SuffixArray, build_suffix_array
from skyledger.llm.words import PUNCTUATION_TABLE, split_words
from skyledger.operators.frames import union_tables
from skyledger.sources.scratch import release

SHARD_BYTES = 2**21
BLOCK_BYTES = 2**22
POSITIONS_PER_BATCH = 2**19
MATCHES_SCHEMA = (
    "array<struct<start: long, length: long, item_id: string, item_start: long>>"
)

# Word ids start at 1, so these sentinels never match a word or each other.
_END_OF_DOCUMENT = 0
_UNKNOWN_WORD = -1


class _SuffixRanges(NamedTuple):
    """Suffix array ranges that share a prefix of exactly `length` words with a benchmark suffix."""

    suffix: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray


def with_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add `n_words` and `matches`, the passages each document shares with benchmark items.

    `benchmark` must have `item_id` and `text` columns. Words are runs of digits, letters and
    non-ASCII characters, with A-Z lowercased. A match spans at least `window` words, or the whole
    item if it is shorter, and is not contained in a longer match with the same item. `start` and
    `item_start` are zero-based word offsets, and matches are sorted by `start`.

    Null and empty texts have no words in either input. Each row of `docs` is matched on its own
    text only, so duplicate rows and null ids need no special handling. Benchmark items are
    deduplicated, and an item without an id is reported with a null `item_id`. The benchmark is sent
    to tasks in blocks of about `block_bytes`, and each block requires one scan of the corpus.
    """
    return join_results(
        docs, _search_corpus(docs, benchmark, window, block_bytes), document_key()
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows for which `with_benchmark_matches` finds a match, leaving the rest unchanged."""
    flag_col = private_name("affected")
    contaminated = _search_corpus(docs, benchmark, window, block_bytes).filter(
        size("matches") > 0
    )
    contaminated = checkpoint_lookup(
        contaminated.select("id", "variant", lit(True).alias(flag_col))
    )
    return (
        join_results(docs, contaminated, document_key())
        .filter(col(flag_col).isNull())
        .drop(flag_col)
    )


def count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one of a document's matches."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        new_words = end - greatest(acc["end"], match["start"])
        return struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(
        matches, struct(zero.alias("words"), zero.alias("end")), merge_match
    )["words"]


def _search_corpus(
    docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("window must be at least 1")
    corpus = docs.select(*alias_columns(document_key()), text_bytes().alias("text"))
    schema = f"id long, variant long, n_words long, matches {MATCHES_SCHEMA}"
    block_results = [
        checkpoint(
            corpus.mapInArrow(
                partial(_search_shards, items=items, window=window), schema
            )
        )
        for items in _iter_benchmark_blocks(benchmark, block_bytes)
    ]
    matches = sort_array(flatten(collect_set("matches"))).alias("matches")
    by_document = union_tables(block_results).groupBy("id", "variant")
    result = checkpoint_narrow(
        by_document.agg(F.max("n_words").alias("n_words"), matches)
    )
    release(*block_results)
    return result


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    items = benchmark.select(col("item_id").cast("string"), text_bytes().alias("text"))
    items = checkpoint_narrow(items.toDF("item_id", "text").distinct())
    item_bytes = F.length("text") + zeroifnull(octet_length("item_id"))
    num_blocks = ceil((items.agg(F.sum(item_bytes)).first()[0] or 1) / block_bytes)
    for block in range(num_blocks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block
        ).toArrow()
    release(items)


def _search_shards(
    batches: Batches, items: pa.Table, window: int
) -> Iterator[pa.RecordBatch]:
    item_ids = items["item_id"].combine_chunks()
    item_words = split_words(items["text"].combine_chunks(), PUNCTUATION_TABLE)
    encoded_items = item_words.strings().dictionary_encode()
    item_index = segment_ids(item_words.per_text + 1)
    item_start = expand_ranges(0, item_words.per_text + 1)
    min_lengths = np.clip(item_words.per_text, 1, window)[item_index]
    max_item_length = int(item_words.per_text.max(initial=1))

    for shard in rebatch_by_bytes(batches, "text", SHARD_BYTES):
        words = split_words(shard["text"], PUNCTUATION_TABLE)
        encoded = words.strings().dictionary_encode()
        symbols = np.insert(
            encoded.indices.to_numpy() + 1, words.per_text.cumsum(), _END_OF_DOCUMENT
        )
        index = build_suffix_array(symbols, max_item_length)

        shard_word_ids = pc.add(
            pc.index_in(encoded_items.dictionary, encoded.dictionary), 1
        )
        query = (
            shard_word_ids.fill_null(_UNKNOWN_WORD)
            .take(encoded_items.indices)
            .to_numpy()
        )
        query = np.insert(query, item_words.per_text.cumsum(), _UNKNOWN_WORD)
        position, length, suffix = _find_maximal_matches(
            index, _search_suffix_array(index, query, min_lengths), item_index
        )

        offsets = sizes_to_offsets(words.per_text + 1)
        doc_index = np.searchsorted(offsets, position, "right") - 1
        matches = {
            "start": position - offsets[doc_index],
            "length": length,
            "item_id": item_ids.take(item_index[suffix]),
            "item_start": item_start[suffix],
        }
        match_counts = np.bincount(doc_index, minlength=len(shard))
        yield pa.record_batch(
            {
                "id": shard["id"],
                "variant": shard["variant"],
                "n_words": words.per_text,
                "matches": to_list_array(
                    pa.record_batch(matches).to_struct_array(), match_counts
                ),
            }
        )


def _search_suffix_array(
    index: SuffixArray, query: np.ndarray, min_lengths: np.ndarray
) -> Iterator[_SuffixRanges]:
    """Narrow each query suffix's range word by word, yielding matches of at least `min_lengths`."""
    suffix = np.flatnonzero(query != _UNKNOWN_WORD)
    low = np.zeros_like(suffix)
    high = np.full_like(suffix, len(index.order))
    depth = 0
    while len(suffix):
        word = query[suffix + depth]
        next_low = index.lower_bound(low, high, depth, word)
        next_high = index.lower_bound(next_low, high, depth, word + 1)
        for start, stop in ((low, next_low), (next_high, high)):
            if len(
                ended := np.flatnonzero((start < stop) & (depth >= min_lengths[suffix]))
            ):
                yield _SuffixRanges(
                    suffix[ended], start[ended], stop[ended], np.full(len(ended), depth)
                )
        active = next_low < next_high
        suffix = suffix[active]
        low = next_low[active]
        high = next_high[active]
        depth = depth + 1


def _find_maximal_matches(
    index: SuffixArray, match_ranges: Iterator[_SuffixRanges], item_index: np.ndarray
) -> np.ndarray:
    """Return the position, length and benchmark suffix of each item's maximal matches."""

    def drop_contained_matches(chunks: list[np.ndarray]) -> np.ndarray:
        position, length, suffix = matches = np.concatenate(chunks, axis=1)
        start = item_index[suffix] * len(index.order) + position
        order = np.lexsort((suffix, -length, start))
        max_end = np.maximum.accumulate((start + length)[order])
        return matches[:, order[np.diff(max_end, prepend=-1) > 0]]

    buffer = [np.empty((3, 0), np.int64)]
    num_added = 0
    for ranges in match_ranges:
        # Deduplicate: an item with repeated text matches the same range from several suffixes.
        dedup_keys = np.stack([item_index[ranges.suffix], ranges.low, ranges.high])
        suffix, low, high, length = np.stack(ranges)[
            :, np.unique(dedup_keys, True, axis=1)[1]
        ]
        for chunk in slice_by_size(high - low, POSITIONS_PER_BATCH):
            sizes = high[chunk] - low[chunk]
            position = index.order[expand_ranges(low[chunk], sizes)]
            buffer.append(
                np.vstack(
                    [position, np.repeat([length[chunk], suffix[chunk]], sizes, 1)]
                )
            )
            num_added += len(position)
            if num_added > POSITIONS_PER_BATCH:
                buffer = [drop_contained_matches(buffer)]
                num_added = 0
    matches = drop_contained_matches(buffer)
    return matches[:, np.argsort(matches[0], kind="stable")]
