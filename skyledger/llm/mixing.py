"""Mix possibly overlapping sources to target weights.

Spark sums word counts by membership pattern (the set of sources a document belongs to), a min-cost
flow allocates each pattern's words to the source quotas, and Spark then samples the documents. For
sampling, a pattern's documents are laid out consecutively in seeded hash order, repeated once per
pass, and each of its sources gets one contiguous segment of that layout. Each copy of a document is
assigned to the segment containing its midpoint. Documents are therefore never split, a segment
deviates from its quota by less than one document, and no document is repeated until all documents
in its pattern have been used.

The hash order is range-partitioned into parts. All documents in a part get the same assignment
unless it contains a segment boundary. Only those few boundary parts are shuffled; the rest of the
corpus is assigned map-side.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_max,
    array_repeat,
    array_sort,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    flatten,
    lit,
    regexp_count,
    shiftright,
    spark_partition_id,
    struct,
    to_json,
    transform,
    try_mod,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.llm.flow import allocate_capped_shares, min_cost_max_flow
from skyledger.llm.frames import (
    join_results,
    private_name,
    checkpoint_lookup,
    checkpoint_narrow,
)
from skyledger.session import task_count

MAX_PATTERNS = 200_000

Weights = Mapping[str | None, float]

_WORD_REGEX = r"[^\x20\x09-\x0D]+"
_SEGMENT_TYPE = pa.struct(
    {"source": pa.string(), "start": pa.int64(), "end": pa.int64()}
)
_LAYOUT_SCHEMA = pa.schema(
    {"pattern": pa.string(), "length": pa.int64(), "stretches": pa.list_(_SEGMENT_TYPE)}
)
_QUOTAS_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "routed": pa.int64(),
    }
)


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a source mix.

    `quotas` has one row per `source`, with its `source_size`, `target` and allocated (`routed`)
    word counts. `routed` matches the target unless sources overlap too much to meet all targets.
    """

    quotas: DataFrame
    _rows: DataFrame
    _size: str
    _draws: str

    def decisions(self) -> DataFrame:
        """Return every row with its `size` in words and `draws`, the source of each sampled copy."""
        output_columns = {"size": col(self._size), "draws": col(self._draws)}
        return self._rows.withColumns(output_columns).drop(self._size, self._draws)

    def corpus(self) -> DataFrame:
        """Return the mixed corpus, with each input row repeated once per time it was sampled."""
        exploded_df = self._rows.withColumn(self._draws, explode(self._draws))
        return exploded_df.drop(self._size, self._draws)


def mix_sources(
    docs: DataFrame,
    sources: Column,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    scale: float = 1.0,
    max_passes: int = 2,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `scale` times the corpus word count, using a document at most `max_passes` times.

    `sources` is the array of source names that a row belongs to; null is a valid source name.
    `weights` maps each name to its weight (0 if absent), or is a function that builds that mapping
    from the names found, sorted by code point with null last. A target is capped at `max_passes`
    times its source's size, and the excess is redistributed to the other sources by weight.

    Words are split on ASCII whitespace. Rows without words or without sources are never sampled.
    Duplicate rows count as separate documents. Sampling depends on ids, texts and `seed`, but not on
    partitioning. Raises ValueError if there are more than `MAX_PATTERNS` membership patterns.
    """
    if scale < 0 or max_passes < 1:
        raise ValueError("need scale >= 0 and max_passes >= 1")
    spark = docs.sparkSession
    pattern_col, part_col, hash_col, size_col, layout_col, draws_col = (
        private_name("mix") for _ in range(6)
    )
    # Parts are ranges of the seeded hash, so their number affects only how the work is distributed.
    part_bits = (8 * task_count(spark)).bit_length()
    df = docs.withColumns(
        {
            pattern_col: coalesce(to_json(_normalize_sources(sources)), lit("[]")),
            hash_col: xxhash64(lit(seed), "doc_id", "text"),
        }
    ).withColumn(part_col, shiftright(hash_col, 64 - part_bits))
    num_words = word_count(col("text"))
    parts_df = df.groupBy(pattern_col, part_col).agg(F.sum(num_words))
    parts_df = checkpoint_narrow(parts_df.toDF("pattern", "part", "words"))

    pattern_lengths = dict(
        parts_df.groupBy("pattern").agg(F.sum("words")).take(MAX_PATTERNS + 1)
    )
    if len(pattern_lengths) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} patterns of membership")
    quotas_df, layouts_df = map(
        spark.createDataFrame,
        _allocate_quotas(pattern_lengths, weights, scale, max_passes),
    )

    plan_df = _with_boundary_parts(layouts_df, parts_df).select(
        "pattern", struct("length", "stretches", "cuts")
    )
    df = join_results(
        df,
        checkpoint_lookup(plan_df.toDF("pattern", layout_col)),
        {"pattern": col(pattern_col)},
    )
    is_boundary = array_contains(col(layout_col)["cuts"]["part"], col(part_col))
    base_offset = _part_base_offset(col(layout_col)["cuts"], col(part_col))

    boundary_df = df.filter(is_boundary).withColumn(size_col, num_words)
    boundary_df = _with_exclusive_cumsum(
        boundary_df, draws_col, size_col, [pattern_col, part_col], hash_col
    )
    boundary_df = boundary_df.withColumn(
        draws_col,
        _sampled_sources(col(layout_col), base_offset + col(draws_col), col(size_col)),
    )
    # Every other document gets the same assignment as the first word after the previous boundary part.
    unit_size = zeroifnull(col("text").rlike(_WORD_REGEX).cast("int"))
    interior_df = df.filter(~is_boundary).withColumns(
        {size_col: num_words, draws_col: base_offset}
    )
    interior_df = interior_df.withColumn(
        draws_col, _sampled_sources(col(layout_col), col(draws_col), unit_size)
    )
    return MixPlan(
        quotas_df,
        interior_df.union(boundary_df).drop(
            pattern_col, part_col, hash_col, layout_col
        ),
        size_col,
        draws_col,
    )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(_WORD_REGEX))).cast("long")


def _normalize_sources(sources: Column) -> Column:
    return array_sort(array_distinct(sources.cast("array<string>")))


def _exclusive_cumsum(value_col: str, group_cols: Sequence[str], *order: str) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value_col).over(window) - col(value_col)


def _with_exclusive_cumsum(
    df: DataFrame,
    output_col: str,
    value_col: str,
    group_cols: Sequence[str],
    order: str,
) -> DataFrame:
    """Add `_exclusive_cumsum` as `output_col`, allowing any number of rows to tie on `order`.

    Tied rows are pre-aggregated per Spark partition. Only those subtotals are sorted by group, and
    each row then adds its offset among the ties from its own partition.
    """
    partition_col = private_name("lot")
    df = checkpoint_narrow(df.withColumn(partition_col, spark_partition_id()))
    keys = [*group_cols, order, partition_col]
    subtotals_df = df.groupBy(*keys).agg(F.sum(value_col).alias(value_col))
    offsets_df = subtotals_df.select(
        *keys,
        _exclusive_cumsum(value_col, group_cols, order, partition_col).alias(
            output_col
        ),
    )
    joined_df = join_results(df, offsets_df, {key: col(key) for key in keys})
    return joined_df.withColumn(
        output_col, col(output_col) + _exclusive_cumsum(value_col, keys, order)
    ).drop(partition_col)


def _allocate_quotas(
    pattern_lengths: Mapping[str, int],
    weights: Weights | Callable,
    scale: float,
    max_passes: int,
) -> tuple[pa.Table, pa.Table]:
    """Return the source quotas and each pattern's layout, with its segments in `stretches`."""
    json_by_pattern = {
        tuple(json.loads(encoded)): encoded for encoded in sorted(pattern_lengths)
    }
    pattern_sizes = {
        pattern: pattern_lengths[encoded]
        for pattern, encoded in json_by_pattern.items()
    }
    source_sizes = {}
    for pattern, size in pattern_sizes.items():
        for source in pattern:
            source_sizes[source] = source_sizes.get(source, 0) + size
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = weights(names) if callable(weights) else weights
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights can't be negative")

    caps = {name: max_passes * source_sizes[name] for name in names}
    targets = allocate_capped_shares(scale * sum(pattern_sizes.values()), weights, caps)
    flow = min_cost_max_flow(
        pattern_sizes, {name: round(targets[name]) for name in names}, max_passes
    )
    segments = {pattern: [] for pattern in pattern_sizes}
    for source, amounts in flow.items():
        for pattern, amount in amounts.items():
            start = segments[pattern][-1][-1] if segments[pattern] else 0
            segments[pattern].append((source, start, start + amount))

    routed = {name: sum(flow[name].values()) for name in names}
    metrics = source_sizes, targets, routed
    quotas = [names, *([column[name] for name in names] for column in metrics)]
    layouts = [
        list(column.values()) for column in (json_by_pattern, pattern_sizes, segments)
    ]
    return pa.table(quotas, schema=_QUOTAS_SCHEMA), pa.table(
        layouts, schema=_LAYOUT_SCHEMA
    )


def _with_boundary_parts(layouts_df: DataFrame, parts_df: DataFrame) -> DataFrame:
    """Add `cuts`: the parts in which a segment ends, with size (`words`) and offset (`before`)."""

    def ends_in_part(segment: Column) -> Column:
        end_offset = try_mod(segment["end"], col("length"))
        return (end_offset > 0) & (end_offset - col("before")).between(
            0, col("words") - 1
        )

    offsets_df = parts_df.withColumn(
        "before", _exclusive_cumsum("words", ["pattern"], "part")
    )
    boundaries_df = (
        offsets_df.join(broadcast(layouts_df), "pattern")
        .filter(exists("stretches", ends_in_part))
        .groupBy("pattern")
        .agg(collect_list(struct("part", "before", "words")).alias("cuts"))
    )
    return layouts_df.join(boundaries_df, "pattern", "left").withColumn(
        "cuts", coalesce("cuts", array())
    )


def _part_base_offset(boundary_parts: Column, part: Column) -> Column:
    """Return a boundary part's start offset, or for other parts the previous boundary part's end."""

    def candidate_offset(boundary: Column) -> Column:
        end = boundary["before"] + boundary["words"]
        return when(boundary["part"] < part, end).when(
            boundary["part"] == part, boundary["before"]
        )

    return zeroifnull(array_max(transform(boundary_parts, candidate_offset)))


def _sampled_sources(layout: Column, start: Column, size: Column) -> Column:
    """Return each segment's source, once per pass in which it contains the document's midpoint."""

    def count_midpoints_before(offset: Column) -> Column:
        # Count in half words to stay in integer arithmetic.
        pass_length = 2 * layout["length"]
        return call_function(
            "div", 2 * (offset - start) - size + pass_length - 1, pass_length
        )

    def repeat_source(segment: Column) -> Column:
        count = count_midpoints_before(segment["end"]) - count_midpoints_before(
            segment["start"]
        )
        return array_repeat(
            segment["source"], when(size > 0, count).otherwise(0).cast("int")
        )

    return flatten(transform(layout["stretches"], repeat_source))
