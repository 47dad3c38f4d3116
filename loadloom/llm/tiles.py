"""Compare the rows of a bucket in tiles of bounded size, so that pairs are only materialized inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from loadloom.llm.batches import find_run_offsets
from loadloom.llm.rows import join_groups
from loadloom.session import task_count

TILE_KEYS = ("bucket", "probe_slice", "member_slice")

# The row indices of a tile's probes and of its members.
Tile = tuple[np.ndarray, np.ndarray]


def deal_tiles(entries: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate ``entries`` into tiles so that each probe-member pair of a bucket appears in exactly one tile.

    ``entries`` needs ``bucket``, ``node`` and ``is_probe`` columns, and every entry is a member of its bucket. Probes
    and members are each hashed into slices of about ``tile_rows`` rows, and a tile pairs one probe slice with one
    member slice. The output adds the ``TILE_KEYS`` columns and ``task``, while ``is_probe`` and ``is_member`` give
    each row's roles in its tile. Buckets with nothing to compare are dropped.
    """
    bucket_sizes = entries.groupBy("bucket").agg(
        count("*").alias("group_size"), count_if("is_probe").alias("probes")
    )
    with_sizes = join_groups(
        entries, bucket_sizes.filter("group_size > 1 AND probes > 0"), ["bucket"]
    )
    n_probe_slices, n_member_slices = (
        ceil(col(count_col) / tile_rows) for count_col in ("probes", "group_size")
    )
    node_probe_slice, node_member_slice = (
        pmod(xxhash64("node"), n_slices)
        for n_slices in (n_probe_slices, n_member_slices)
    )

    def make_tile(probe_slice, member_slice):
        return struct(
            probe_slice.alias("probe_slice"), member_slice.alias("member_slice")
        )

    member_tiles = transform(
        sequence(lit(0), n_probe_slices - 1),
        lambda slice_id: make_tile(slice_id, node_member_slice),
    )
    other_member_slices = F.filter(
        sequence(lit(0), n_member_slices - 1),
        lambda slice_id: slice_id != node_member_slice,
    )
    probe_tiles = transform(
        other_member_slices, lambda slice_id: make_tile(node_probe_slice, slice_id)
    )
    replicated = with_sizes.select(
        "*",
        inline(
            when(col("is_probe"), concat(member_tiles, probe_tiles)).otherwise(
                member_tiles
            )
        ),
    )
    # Assign a bucket's tiles to tasks round-robin, which balances them better than hashing each tile.
    n_tasks = task_count(entries.sparkSession)
    tile_position = (
        pmod(xxhash64("bucket"), lit(n_tasks))
        + col("probe_slice") * n_member_slices
        + col("member_slice")
    )
    assignment_columns = {
        "task": (tile_position % n_tasks).cast("int"),
        "is_probe": col("is_probe") & (col("probe_slice") == node_probe_slice),
        "is_member": col("member_slice") == node_member_slice,
    }
    return replicated.withColumns(assignment_columns).drop("group_size", "probes")


def map_tiles(
    tiled: DataFrame,
    compare: Callable[[pa.RecordBatch, Iterator[Tile]], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Partition tiles across tasks and call ``compare`` on batches of complete tiles, since most tiles are tiny."""

    def find_tile_offsets(rows: pa.RecordBatch) -> np.ndarray:
        return find_run_offsets(*(rows[name].to_numpy() for name in TILE_KEYS))

    def iter_tiles(rows: pa.RecordBatch) -> Iterator[Tile]:
        probes, members = (
            np.flatnonzero(rows[role].to_numpy(False))
            for role in ("is_probe", "is_member")
        )
        split_points = find_tile_offsets(rows)[1:-1]
        return zip(
            np.split(probes, probes.searchsorted(split_points)),
            np.split(members, members.searchsorted(split_points)),
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = None
        for batch in batches:
            rows = batch if pending is None else pa.concat_batches([pending, batch])
            last_tile_start = find_tile_offsets(rows)[-2]
            complete = rows[:last_tile_start]
            pending = rows[last_tile_start:]
            if last_tile_start:
                yield compare(complete, iter_tiles(complete))
        if pending is not None:
            yield compare(pending, iter_tiles(pending))

    # Sort by node within each tile so that a retried task produces the same edges.
    partitioned = tiled.repartitionById(
        task_count(tiled.sparkSession), "task"
    ).sortWithinPartitions(*TILE_KEYS, "node")
    return partitioned.mapInArrow(process_partition, schema)
