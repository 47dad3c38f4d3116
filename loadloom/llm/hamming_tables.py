"""Prefilter multi-index Hamming tables, emitting rows only for entries that may have a neighbour in their bucket.

Every vector has an entry in each of dozens of tables, and nearly all entries are singletons or chance collisions.
Entries are shuffled once, packed at 20 bytes each. A *cell* is a group of buckets that are filtered together, and a
*slot* is a bucket's index within its cell.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from loadloom.llm.batches import pack, find_run_offsets, unpack
from loadloom.llm.binary_codes import BinaryEncoder
from loadloom.session import task_count

ENTRY_DTYPE = np.dtype([("slot", np.uint32), ("node", np.int64), ("sketch", np.uint64)])

# A bucket with at least this many entries passes in full, so any further entries (the overflow) need no inspection.
LARGE_BUCKET_THRESHOLD = 16

# With keys two bits longer than the bit length of the vector count, a cell holds at most about a million entries.
_SLOTS_PER_CELL = 1 << 22
_ENTRIES_PER_BLOCK = 1 << 19


def _is_bucket_overflow(buckets: np.ndarray) -> np.ndarray:
    """Flag the entries after the first ``LARGE_BUCKET_THRESHOLD`` of each bucket. Input must be grouped by bucket."""
    is_overflow = np.zeros(len(buckets), bool)
    is_overflow[LARGE_BUCKET_THRESHOLD:] = (
        buckets[LARGE_BUCKET_THRESHOLD:] == buckets[:-LARGE_BUCKET_THRESHOLD]
    )
    return is_overflow


def _pack_by_cell(cell: np.ndarray, entries: np.ndarray, salt: int) -> pa.RecordBatch:
    offsets = find_run_offsets(cell)
    cells = cell[offsets[:-1]]
    return pa.record_batch(
        {
            "cell": cells,
            "salt": np.full_like(cells, salt),
            "entries": pack(entries, offsets),
        }
    )


def _partition_entries(
    batches: Iterator[pa.RecordBatch], coder: BinaryEncoder, cells: int
) -> Iterator[pa.RecordBatch]:
    """Pack each block's entries by cell. Overflow entries are salted to spread skewed buckets across all tasks."""
    block_rows = max(_ENTRIES_PER_BLOCK // coder.tables, 1)
    for rows in (
        batch.slice(start, block_rows)
        for batch in batches
        for start in range(0, len(batch), block_rows)
    ):
        keys = coder.unpack(rows["code"])
        buckets = coder.buckets(keys).ravel()
        slot, cell = np.divmod(buckets, cells)
        fields = (
            slot,
            rows["node"].to_numpy().repeat(coder.tables),
            coder.sketches(keys).ravel(),
        )
        order = np.argsort(cell * _SLOTS_PER_CELL + slot, kind="stable")
        cell = cell[order]
        entries = np.rec.fromarrays(fields, ENTRY_DTYPE).take(order)
        is_overflow = _is_bucket_overflow(buckets[order])
        yield _pack_by_cell(cell[~is_overflow], entries[~is_overflow], salt=0)
        if is_overflow.any():
            yield _pack_by_cell(
                cell[is_overflow],
                entries[is_overflow],
                salt=rows["node"][0].as_py() + 1,
            )


def _may_have_neighbour(entries: np.ndarray, radius: int) -> np.ndarray:
    """Flag the slot-sorted entries that are in a large bucket or share a small one with a sketch within ``radius``."""
    offsets = find_run_offsets(entries["slot"])
    sketch = entries["sketch"]
    sizes = np.diff(offsets)
    is_candidate = np.repeat(sizes >= LARGE_BUCKET_THRESHOLD, sizes)
    bucket_ends = np.repeat(offsets[1:], sizes)
    indices = np.flatnonzero(~is_candidate)
    for gap in range(1, LARGE_BUCKET_THRESHOLD):
        indices = indices[indices + gap < bucket_ends[indices]]
        matched = indices[
            np.bitwise_count(sketch[indices] ^ sketch[indices + gap]) <= radius
        ]
        is_candidate[matched] = is_candidate[matched + gap] = True
    return is_candidate


def _sort_by_slot(chunks: list[np.ndarray]) -> np.ndarray:
    entries = np.concatenate(chunks)
    return entries.take(np.argsort(entries["slot"]))


def prefilter_cell(
    chunks: Iterable[np.ndarray],
    radius: int,
    buffer_limit: int = 2 * _ENTRIES_PER_BLOCK,
) -> Iterator[np.ndarray]:
    """Yield the candidate entries of one cell, flushing overflow entries whenever the buffer exceeds ``buffer_limit``."""
    buffer, count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        count += len(chunk)
        if count > buffer_limit:
            entries = _sort_by_slot(buffer)
            is_overflow = _is_bucket_overflow(entries["slot"])
            yield entries[is_overflow]
            buffer = [entries[~is_overflow]]
            count = len(buffer[0])
            buffer_limit = max(buffer_limit, 2 * count)
    entries = _sort_by_slot(buffer)
    yield entries[_may_have_neighbour(entries, radius)]


def _prefilter_partition(
    batches: Iterator[pa.RecordBatch], cells: int, radius: int
) -> Iterator[pa.RecordBatch]:
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            find_run_offsets(batch["cell"].to_numpy(), batch["salt"].to_numpy())
        )
    )
    for (cell, salt), cell_runs in groupby(
        runs, lambda run: (run["cell"][0].as_py(), run["salt"][0].as_py())
    ):
        chunks = (unpack(run["entries"], ENTRY_DTYPE)[0] for run in cell_runs)
        for candidates in chunks if salt else prefilter_cell(chunks, radius):
            buckets = candidates["slot"].astype(np.int64) * cells + cell
            yield pa.record_batch(
                {"node": candidates["node"].copy(), "bucket": buckets}
            )


def prefilter_hash_tables(codes: DataFrame, coder: BinaryEncoder) -> DataFrame:
    """Return ``node`` and ``bucket`` for entries of ``codes`` (zero-based ``node``, ``code``) that may have a neighbour.

    An entry is kept if its bucket is large or contains another entry whose sketch is within ``coder.sketch_radius``.
    The result does not depend on how the codes are partitioned.
    """
    num_tasks = task_count(codes.sparkSession)
    # An odd cell count makes a bucket's cell depend on all bits of its key.
    cells = (
        max(8 * num_tasks, (coder.tables << coder.key_bits) // _SLOTS_PER_CELL + 1) | 1
    )
    partition_entries = partial(_partition_entries, coder=coder, cells=cells)
    packed = codes.select("node", "code").mapInArrow(
        partition_entries, "cell BIGINT, salt BIGINT, entries BINARY"
    )
    partition_id = expr(
        f"int(pmod(if(salt = 0, cell, xxhash64(cell, salt)), {num_tasks}))"
    )
    partitioned = packed.repartitionById(num_tasks, partition_id).sortWithinPartitions(
        "cell", "salt"
    )
    return partitioned.mapInArrow(
        partial(_prefilter_partition, cells=cells, radius=coder.sketch_radius),
        "node BIGINT, bucket BIGINT",
    )
