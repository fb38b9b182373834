"""Exchange of packed messages between corpus blocks and vocabulary shards.

Neither side has to fit on one machine. Each row holds all the data for one (block, shard) pair, so
Spark shuffles few rows and each word is sent once per block, regardless of its frequency.
"""

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, lit

from skyledger.llm.batches import Batches

MAX_WAVES = 4


def make_block_id(local_index: int) -> int:
    """Combine the partition id and a task-local index into a block id unique across tasks."""
    return TaskContext.get().partitionId() << 32 | local_index


def build_wave_filters(blocks_df: DataFrame, per_core: int = 3) -> list[Column]:
    """Return filters that split the blocks into waves, to limit the shuffle data on disk."""
    num_cores = blocks_df.sparkSession.sparkContext.defaultParallelism
    block_ids = sorted(
        block for (block,) in blocks_df.select("block").distinct().collect()
    ) or [0]
    num_waves = min(-(-len(block_ids) // (per_core * num_cores)), MAX_WAVES)
    # Range predicates are pushed down to the Parquet scan, which skips the blocks of other waves.
    return [
        col("block").between(*wave_ids[[0, -1]].tolist())
        for wave_ids in np.array_split(block_ids, num_waves)
    ]


def cogroup_apply(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both DataFrames by `key` and apply `func` to each group. One side may be empty."""
    side_columns = left_df.columns, right_df.columns

    def apply_to_group(group: pa.Table) -> pa.Table:
        sides = group.filter(group["is_left"]), group.filter(group["is_left"].is_null())
        return func(
            *(side.select(columns) for side, columns in zip(sides, side_columns))
        )

    union_df = left_df.withColumn("is_left", lit(True)).unionByName(
        right_df, allowMissingColumns=True
    )
    return union_df.groupBy(key).applyInArrow(apply_to_group, schema)


def stream_blocks_with_responses(
    responses_df: DataFrame,
    texts_df: DataFrame,
    process_block: Callable[[Iterator[Batches]], Batches],
    schema: str,
) -> DataFrame:
    """Stream each block through `process_block` without materializing it in memory.

    Every block must have rows in both inputs. `process_block` receives two consecutive iterators of
    single-row batches: the responses ordered by shard, then the texts.
    """

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        rows = (batch[i : i + 1] for batch in batches for i in range(len(batch)))
        for _, block_rows in groupby(rows, lambda row: row["block"][0].as_py()):
            yield from process_block(
                side
                for _, side in groupby(block_rows, lambda row: row["shard"].null_count)
            )

    union_df = responses_df.unionByName(texts_df, allowMissingColumns=True).repartition(
        "block"
    )
    sorted_df = union_df.sortWithinPartitions("block", asc_nulls_last("shard"))
    return sorted_df.mapInArrow(process_partition, schema)


def pack_arrays(arrays: list[np.ndarray], dtype: type) -> pa.Array:
    """Serialize each array to one binary value."""
    return pa.array(
        [np.asarray(arr, dtype, order="C").tobytes() for arr in arrays], pa.binary()
    )


def unpack_arrays(column: pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    """Deserialize a column written by `pack_arrays` into flat arrays."""
    return [np.frombuffer(value.as_buffer(), dtype) for value in column]


def unpack_concatenated(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialize a column written by `pack_arrays` into a single concatenated array."""
    return np.concatenate([np.empty(0, dtype), *unpack_arrays(column, dtype)])
