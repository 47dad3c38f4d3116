"""Tree reduction of per-partition vectors, limiting how many any task or the driver receives."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# Maximum number of vectors summed per tree node. The fan-in is reduced if they would exceed the byte limit.
MAX_FAN_IN = 64
MAX_BYTES_PER_NODE = 32 << 20

_PARTIAL_SUM_SCHEMA = "part BIGINT, sums BINARY"


def _serialize_partial_sum(partition_id: int, sums: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"part": [partition_id], "sums": [np.asarray(sums, np.float64).tobytes()]}
    )


def _sum_partials(partials: pa.Table, vector_length: int) -> np.ndarray:
    """Sum the vectors in partition order, so floating-point rounding does not depend on task completion order."""
    return sum(
        (np.frombuffer(sums.as_buffer()) for sums in partials.sort_by("part")["sums"]),
        np.zeros(vector_length),
    )


def sum_partitions(
    df: DataFrame, aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray]
) -> DataFrame:
    """Return one row per partition, with its ID as ``part`` and the serialized ``aggregate_fn`` result as ``sums``."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _serialize_partial_sum(
            TaskContext.get().partitionId(), aggregate_fn(batches)
        )

    return df.mapInArrow(aggregate_partition, _PARTIAL_SUM_SCHEMA)


def tree_reduce_partials(
    partials_df: DataFrame, vector_length: int, fan_in: int = MAX_FAN_IN
) -> DataFrame:
    """Merge adjacent partial sums from ``sum_partitions``, level by level, until at most ``fan_in`` rows remain.

    Getting the partition count triggers any upstream shuffle, so materialise ``partials_df`` or its input first.
    """

    def merge_partials(partials: pa.Table) -> pa.Table:
        return pa.table(
            _serialize_partial_sum(
                partials["node"][0].as_py(), _sum_partials(partials, vector_length)
            )
        )

    fan_in = max(2, min(fan_in, MAX_BYTES_PER_NODE // max(8 * vector_length, 1)))
    n_partitions = partials_df.rdd.getNumPartitions()
    while n_partitions > fan_in:
        n_partitions = math.ceil(n_partitions / fan_in)
        nodes_df = partials_df.withColumn(
            "node", expr(f"int(part DIV {fan_in})")
        ).repartitionById(n_partitions, "node")
        partials_df = nodes_df.groupBy("node").applyInArrow(
            merge_partials, _PARTIAL_SUM_SCHEMA
        )
    return partials_df


def tree_sum(
    partials_df: DataFrame, vector_length: int, fan_in: int = MAX_FAN_IN
) -> np.ndarray:
    """Collect the total of the ``sum_partitions`` output to the driver. Return zeros if there are no partitions."""
    return _sum_partials(
        tree_reduce_partials(partials_df, vector_length, fan_in).toArrow(),
        vector_length,
    )
