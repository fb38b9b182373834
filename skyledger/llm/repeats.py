"""Exact substring deduplication using suffix arrays (based on Lee et al., ACL 2022).

Spark does the initial bucketing. Each suffix is bucketed by its minimizer: the q-gram with the
smallest hash within its first `length` bytes. Suffixes with the same prefix therefore share a
bucket, as do dozens of consecutive suffixes in a text, which are shuffled together as one *run*.
Buckets with a single run are skipped. Tasks apply bucket-pointer refinement to the others until
suffixes share a bucket only if their first `length` bytes are equal; all but the earliest of these
are duplicates. Hashes are used only for partitioning, and equality is checked on the bytes.

Skewed buckets are salted to split them across tasks. Duplicates found within a split are final,
while first occurrences are processed again in another pass, bucketed by a longer q-gram.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from skyledger.llm.arrays import (
    sliding_uint64,
    expand_ranges,
    splitmix64,
    sizes_to_offsets,
    segment_ids,
    run_start_mask,
)
from skyledger.llm.batches import (
    Batches,
    to_binary_array,
    flatten_bytes,
    rebatch_by_bytes,
    rebatch_by_group,
)
from skyledger.llm.frames import (
    join_results,
    document_key,
    alias_columns,
    checkpoint,
    checkpoint_wide,
    text_bytes,
)
from skyledger.llm.suffix_array import build_suffix_array
from skyledger.operators.frames import union_tables
from skyledger.session import task_count
from skyledger.sources.scratch import release

PIECE_BYTES = 2**17
RUNS_AT_ONCE = 1500
REMEMBERED_PIECES = 2**17
SPANS = "array<struct<start: long, end: long>>"

_ORIGIN = ["id", "variant", "start"]
_PIECE = "id long, variant long, start long, bytes binary"
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def remove_repeats(
    docs: DataFrame, length: int = 100, bucket_runs: int = 2000
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by start offset. Substrings are matched against the
    original input, may overlap themselves and never cross document boundaries. `bucket_runs` is
    the approximate maximum number of runs from one bucket that a task holds.

    Adds `removed_spans`, the maximal removed byte ranges [start, end), and `kept_bytes`, the rest
    of the UTF-8 text. The output is binary because a span may split a multi-byte character. Null,
    empty and short texts have nothing removed. Rows with the same id and text count as one document
    and get the same result; different texts with the same id, or a null id, are ordered by text hash.
    """
    if length < 1 or bucket_runs < 2:
        raise ValueError("length must be at least 1 and bucket_runs at least 2")
    chunks = _split_into_chunks(docs, length)
    gram = max(3 * length // 10, 1)
    pass_results = []
    while not pass_results or not chunks.isEmpty():
        pass_results.append(_classify_suffixes(chunks, length, gram, bucket_runs))
        chunks = pass_results[-1].filter(~col("repeated")).select(*_ORIGIN, "bytes")
        gram = min(3 * gram, length)

    repeats_by_doc = (
        union_tables(pass_results).filter("repeated").groupBy("id", "variant")
    )
    sorted_spans = repeats_by_doc.agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    merged_spans = checkpoint(
        sorted_spans.select(
            "id", "variant", _merge_spans(col("spans")).alias("removed_spans")
        )
    )
    release(*pass_results)
    return (
        join_results(docs, merged_spans, document_key())
        .withColumn("removed_spans", coalesce("removed_spans", array().cast(SPANS)))
        .withColumn("kept_bytes", _remove_spans(text_bytes(), col("removed_spans")))
    )


def _split_into_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into bounded, overlapping chunks, with each `length`-byte window in exactly one."""
    texts = docs.select(*alias_columns(document_key()), text_bytes().alias("bytes"))
    last_start = F.length("bytes") - length
    starts = explode(sequence(lit(0), last_start, lit(PIECE_BYTES)))
    chunk = substring("bytes", col("start") + 1, PIECE_BYTES + length - 1)
    return (
        texts.filter(last_start >= 0)
        .withColumn("start", starts)
        .select("id", "variant", col("start").cast("long"), chunk.alias("bytes"))
    )


def _classify_suffixes(
    chunks: DataFrame, length: int, gram: int, bucket_runs: int
) -> DataFrame:
    """Return suffix ranges flagged as `repeated`, plus unresolved ones as chunks for the next pass."""
    chunks = chunks.withColumn("piece", xxhash64(*_ORIGIN))
    # Computing the runs twice is cheaper than materializing them.
    runs = chunks.select("piece", "bytes").mapInArrow(
        partial(_find_runs, length=length, gram=gram),
        "piece long, skip int, size int, bucket long",
    )
    bucket_sizes = runs.groupBy("bucket").count().filter(col("count") > 1)
    num_splits = ceil(col("count") / bucket_runs)
    candidate_buckets = checkpoint_wide(
        bucket_sizes.select("bucket", num_splits.alias("ways"))
    )

    salted_key = F.hash("bucket", pmod(xxhash64("piece", "skip"), "ways"))
    run = struct(
        "skip", "size", salted_key.alias("share"), (col("ways") > 1).alias("divided")
    )
    candidate_runs = checkpoint_wide(
        runs.join(candidate_buckets, "bucket")
        .groupBy("piece")
        .agg(collect_set(run).alias("runs"))
    )
    classified = checkpoint_wide(
        chunks.join(candidate_runs, "piece")
        .mapInArrow(_fetch_runs, f"{_PIECE}, share int, divided boolean")
        .repartition(task_count(chunks.sparkSession), "share")
        .sortWithinPartitions("share")
        .mapInArrow(
            partial(_refine_buckets, length=length),
            f"{_PIECE}, end long, repeated boolean",
        )
    )
    release(candidate_buckets, candidate_runs)
    return classified


def _find_runs(batches: Batches, length: int, gram: int) -> Iterator[pa.RecordBatch]:
    for chunks in rebatch_by_bytes(batches, "bytes", PIECE_BYTES // 2):
        data, offsets = flatten_bytes(chunks["bytes"])
        hashes = _gram_hashes(data, gram)
        minimizers = _find_minimizers(hashes, length - gram + 1)
        valid_ends = offsets[1:] - length + 1
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(minimizers)] = run_start_mask(minimizers)
        is_boundary[offsets] = is_boundary[valid_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_idx = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        is_valid = boundaries[:-1] < valid_ends[chunk_idx]
        chunk_idx = chunk_idx[is_valid]
        starts = boundaries[:-1][is_valid]
        yield pa.record_batch(
            {
                "piece": chunks["piece"].take(chunk_idx),
                "skip": (starts - offsets[chunk_idx]).astype(np.int32),
                "size": (np.diff(boundaries)[is_valid] + length - 1).astype(np.int32),
                "bucket": hashes[minimizers[starts]].view(np.int64),
            }
        )


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    """Hash every full sliding window of `gram` bytes."""
    window_size = min(gram, 8)
    hashes = splitmix64(
        sliding_uint64(data)[: len(data) - window_size + 1] << (64 - 8 * window_size)
    )
    while window_size < gram:
        step = min(window_size, gram - window_size)
        hashes = hashes[:-step] * (_ODD_MULTIPLIER + 2 * window_size) + hashes[step:]
        window_size += step
    return hashes


def _find_minimizers(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum, by upper 32 bits, in each window of `width` hashes."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        minima = np.minimum(minima[:-step], minima[step:])
        window_size += step
    return minima.astype(np.uint32)


def drop_recent_duplicates(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Drop chunks this task has seen recently, so duplicate rows cannot skew downstream partitions."""
    seen = set()
    for chunks in batches:
        if len(seen) > REMEMBERED_PIECES:
            seen.clear()
        origins = zip(*(chunks[name].to_numpy().tolist() for name in _ORIGIN))
        unseen = {
            origin: row for row, origin in enumerate(origins) if origin not in seen
        }
        seen.update(unseen)
        if unseen:
            yield (
                chunks
                if len(unseen) == len(chunks)
                else chunks.take(list(unseen.values()))
            )


def _fetch_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunks in rebatch_by_bytes(
        drop_recent_duplicates(batches), "bytes", PIECE_BYTES
    ):
        data, offsets = flatten_bytes(chunks["bytes"])
        chunk_idx = segment_ids(chunks["runs"].value_lengths().to_numpy())
        run_starts, sizes, salted_keys, is_split = chunks["runs"].flatten().flatten()
        run_starts = run_starts.to_numpy()
        sizes = sizes.to_numpy()
        runs = _shift_origins(chunks, chunk_idx, run_starts)
        runs["bytes"] = to_binary_array(
            data[expand_ranges(offsets[chunk_idx] + run_starts, sizes)], sizes
        )
        yield pa.record_batch({**runs, "share": salted_keys, "divided": is_split})


def _refine_buckets(batches: Batches, length: int) -> Iterator[pa.RecordBatch]:
    for runs in rebatch_by_group(batches, "share", RUNS_AT_ONCE):
        runs = runs.sort_by([(name, "ascending") for name in _ORIGIN])
        runs = runs.filter(run_start_mask(*(runs[name].to_numpy() for name in _ORIGIN)))
        # Dictionary-encode so that identical runs reuse the same bytes and bucket pointers.
        encoded = runs["bytes"].dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        codes = encoded.indices.to_numpy()
        suffix_counts = np.diff(offsets)[codes] - length + 1
        suffixes = expand_ranges(offsets[codes], suffix_counts)
        is_repeated = _has_earlier_occurrence(
            build_suffix_array(data, length).pointers[suffixes]
        )

        run_offsets = sizes_to_offsets(suffix_counts)
        is_boundary = run_start_mask(is_repeated)
        is_boundary[run_offsets[:-1]] = True
        span_starts = np.flatnonzero(is_boundary)
        run_idx = np.searchsorted(run_offsets, span_starts, "right") - 1
        sizes = np.diff(span_starts, append=len(suffixes)) + length - 1
        is_unresolved = (
            ~is_repeated[span_starts]
            & runs["divided"].to_numpy(zero_copy_only=False)[run_idx]
        )
        payload_sizes = sizes * is_unresolved
        spans = _shift_origins(runs, run_idx, span_starts - run_offsets[run_idx])
        spans["bytes"] = to_binary_array(
            data[expand_ranges(suffixes[span_starts], payload_sizes)], payload_sizes
        )
        spans |= {"end": spans["start"] + sizes, "repeated": is_repeated[span_starts]}
        yield pa.record_batch(spans).filter(is_repeated[span_starts] | is_unresolved)


def _has_earlier_occurrence(buckets: np.ndarray) -> np.ndarray:
    positions = np.arange(len(buckets))
    first_positions = np.full(buckets.max() + 1, len(buckets))
    np.minimum.at(first_positions, buckets, positions)
    return first_positions[buckets] < positions


def _shift_origins(
    chunks: pa.RecordBatch, row_indices: np.ndarray, byte_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Return the origin columns of the selected rows, with `start` advanced by `byte_offsets`."""
    origins = {name: chunks[name].to_numpy()[row_indices] for name in _ORIGIN}
    origins["start"] += byte_offsets
    return origins


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, get(spans, i + 1)))
    return arrays_zip(first_spans["start"], last_spans["end"]).cast(SPANS)


def _remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of `text` that fall outside the spans."""

    def concat_remaining(data: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.length(data))
        parts = zip_with(
            starts, ends, lambda start, end: data.substr(start + 1, end - start)
        )
        # array_join only accepts strings. Both casts preserve every byte, even of a split character.
        return array_join(parts.cast("array<string>"), "").cast("binary")

    # Wrap the text in an array so that it is evaluated once rather than once per span.
    return transform(array(text), concat_remaining)[0]
