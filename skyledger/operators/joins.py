"""Skew-resistant joins using broadcasting, salting and Bloom filters."""

from collections.abc import Sequence
from functools import reduce
from math import ceil
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    create_map,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.operators.frames import rename_all
from skyledger.session import task_count
from skyledger.sources.scratch import (
    ROW_OVERHEAD_BYTES,
    SLOT_BYTES,
    Measured,
    stash,
    stash_measured,
)

BROADCAST_LIMIT_SETTING = "spark.skyledger.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

HOT_KEY_SAMPLE = 0.01
# Any key beyond this limit holds under 0.1% of the rows, and is left to adaptive query execution.
MAX_HOT_KEYS = 1000
# Salts hash to arbitrary tasks, so several per task are needed to balance the load.
SALTS_PER_TASK = 32

# Blocked Bloom filter: a key sets one bit in each word of its block. At this load, the false
# positive rate is under 0.1%.
FILTER_WORDS = 8
KEYS_PER_FILTER_BLOCK = 32

_FILTER_BLOCK_BYTES = ROW_OVERHEAD_BYTES + (FILTER_WORDS + 1) * SLOT_BYTES
_EXACT_TYPES = ("string", "int", "bigint", "date")


def fits_broadcast(measured: Measured) -> bool:
    """Return whether a measured table is within the broadcast size limit."""
    return measured.size_bytes <= _broadcast_limit(measured.table)


def _broadcast_limit(table: DataFrame) -> int:
    limit = table.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, None)
    return int(limit or DEFAULT_BROADCAST_LIMIT)


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Join possibly skewed `facts` to a lookup table whose size grows with the data.

    The lookup is materialized once and measured. If it is small, it is broadcast to avoid shuffling
    the facts; otherwise the join is salted. `how` is "inner" or one of the left join types, and
    `where` is an additional join condition.
    """
    measured = lookup if isinstance(lookup, Measured) else stash_measured(lookup)
    if fits_broadcast(measured):
        return _join(facts, broadcast(measured.table), keys, how, where)
    return salted_join(facts, measured.table, keys, how, where)


def sparse_join(
    facts: DataFrame,
    lookup: DataFrame | Measured,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Run a `lookup_join` for facts that are mostly unmatched, avoiding a shuffle of those rows.

    If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead to
    prefilter the facts before the exact join. The filter is capped at the broadcast limit: with
    very many keys the false positive rate rises, but there are never false negatives.
    """
    measured = lookup if isinstance(lookup, Measured) else stash_measured(lookup)
    max_blocks = _broadcast_limit(measured.table) // _FILTER_BLOCK_BYTES
    if fits_broadcast(measured) or max_blocks < 1:
        return lookup_join(facts, measured, keys, how, where)
    num_blocks = min(measured.row_count // KEYS_PER_FILTER_BLOCK + 1, max_blocks)
    flagged = _with_bloom_filter_flag(facts, measured.table, keys, num_blocks)
    joined = salted_join(
        flagged.filter("_passes").drop("_passes"), measured.table, keys, how, where
    )
    if how in ("inner", "left_semi"):
        return joined
    return joined.unionByName(
        flagged.filter("NOT _passes").drop("_passes"), allowMissingColumns=True
    )


def _with_bloom_filter_flag(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], blocks: int
) -> DataFrame:
    """Add `_passes`, which is false only if the row's key is definitely not in the lookup."""
    # Cast keys to a common type, since equal numbers of different types can hash differently.
    key_schema = facts.select(*keys).union(lookup.select(*keys)).schema
    key_hash = xxhash64(
        *[col(key).cast(field.dataType) for key, field in zip(keys, key_schema)]
    )
    block_id = pmod(xxhash64("_key_hash"), lit(blocks))
    one = lit(1).cast("long")
    bit_offsets = [
        shiftright("_key_hash", 6 * word).bitwiseAND(63) for word in range(FILTER_WORDS)
    ]
    bit_masks = {
        f"_word_{word}": call_function("shiftleft", one, offset.cast("int"))
        for word, offset in enumerate(bit_offsets)
    }
    bloom_filter = stash(
        lookup.select(key_hash.alias("_key_hash"))
        .withColumn("_block", block_id)
        .repartition("_block")
        .groupBy("_block")
        .agg(*[bit_or(mask).alias(word) for word, mask in bit_masks.items()])
    )
    might_contain = reduce(
        and_,
        [zeroifnull(word).bitwiseAND(mask) != 0 for word, mask in bit_masks.items()],
    )
    hashed_facts = facts.withColumn("_key_hash", key_hash).withColumn(
        "_block", block_id
    )
    return (
        _join(hashed_facts, broadcast(bloom_filter), ["_block"], "left", None)
        .withColumn("_passes", might_contain)
        .drop("_key_hash", "_block", *bit_masks)
    )


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of `facts`, including null, across many tasks.

    Only the lookup rows of hot keys are replicated. Detecting those keys takes an extra sampling
    pass over the facts. The sample affects partitioning but never the join result.
    """
    num_salts = _salt_count(facts, xxhash64(*keys))
    # Salts must be stable across task retries, and a recomputed double may differ in its last bit.
    exact_columns = [
        _quote_identifier(name) for name, dtype in facts.dtypes if dtype in _EXACT_TYPES
    ]
    row_hash = F.hash(spark_partition_id(), *exact_columns)
    salt_column = f"_salt_{uuid4().hex}"
    salted_facts = facts.withColumn(salt_column, pmod(row_hash, num_salts))
    salted_lookup = lookup.withColumn(
        salt_column, explode(sequence(lit(0), num_salts - 1))
    )
    return _join(
        salted_facts, salted_lookup.hint("merge"), [*keys, salt_column], how, where
    ).drop(salt_column)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _salt_count(facts: DataFrame, key: Column) -> Column:
    """Return the number of salts per key: proportional to frequency for hot keys, otherwise one."""
    sample = facts.select(key.alias("key")).sample(HOT_KEY_SAMPLE, seed=0)
    keys_by_frequency = sample.rollup("key").count().orderBy(desc("count"), "key")
    key_counts = dict(keys_by_frequency.take(MAX_HOT_KEYS + 1))
    sample_size = key_counts.pop(None, 0)
    rows_per_salt = max(
        sample_size / (SALTS_PER_TASK * task_count(facts.sparkSession)), 1
    )
    hot_key_salts = {
        key_hash: ceil(count / rows_per_salt)
        for key_hash, count in key_counts.items()
        if count > rows_per_salt
    }
    if not hot_key_salts:
        return lit(1)
    salt_count_map = create_map(
        *[lit(item).cast("long") for entry in hot_key_salts.items() for item in entry]
    )
    return when(key.isin(*hot_key_salts), salt_count_map[key]).otherwise(1).cast("int")


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [col(key) == col(alias) for key, alias in key_aliases.items()]
    if where is not None:
        conditions.append(where)
    return facts.join(lookup.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def self_cross_join(df: DataFrame, block_rows: int = 1000) -> DataFrame:
    """Return all n^2 ordered pairs of rows, with columns suffixed `_1` and `_2`.

    Use only when the full Cartesian product is required or the input size is bounded. The pair
    matrix is split into tiles, each of which is one key of an equi-join. Nothing is broadcast, and
    no key has more than about `block_rows` rows on either side.
    """
    measured = stash_measured(df.withColumn("_serial", monotonically_increasing_id()))
    num_blocks = measured.row_count // block_rows + 1
    num_partitions = min(num_blocks * num_blocks, 4 * task_count(df.sparkSession))
    block_id = pmod(F.hash("_serial"), lit(num_blocks))
    all_block_ids = explode(sequence(lit(0), lit(num_blocks - 1)))
    tile_keys = ["_row", "_column"]

    def replicate_to_tiles(
        template: str, tile_row: Column, tile_column: Column
    ) -> DataFrame:
        replicated = measured.table.select(
            *df.columns, tile_row.alias("_row"), tile_column.alias("_column")
        )
        return rename_all(replicated, template, keep=tile_keys).repartition(
            num_partitions, *tile_keys
        )

    left = replicate_to_tiles("{}_1", block_id, all_block_ids)
    right = replicate_to_tiles("{}_2", all_block_ids, block_id)
    return left.join(right.hint("merge"), tile_keys).drop(*tile_keys)
