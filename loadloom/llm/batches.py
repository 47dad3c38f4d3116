"""Executor-side helpers for splitting Arrow batches into bounded chunks and viewing them as NumPy arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20

# Per-row overhead added to the text size. Caps a block of short texts at 32,768 rows, so row indices fit in 16 bits.
ROW_OVERHEAD_BYTES = 128


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_rows(batches: Iterable[pa.RecordBatch], at_once: int = 256) -> Iterator[dict]:
    """Yield rows as dictionaries, materialising at most ``at_once`` at a time."""
    for batch in batches:
        for start in range(0, len(batch), at_once):
            yield from batch.slice(start, at_once).to_pylist()


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks of about ``block_bytes`` of ``text``. A long text may exceed this."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy() + ROW_OVERHEAD_BYTES
        block_offsets = find_run_offsets(sizes_to_offsets(sizes)[:-1] // block_bytes)
        for start, end in zip(block_offsets, block_offsets[1:]):
            yield batch.slice(start, end - start)
            # Arrow's allocator would otherwise retain each block's scratch memory, making it unavailable to the executor.
            pa.default_memory_pool().release_unused()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the run containing each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack each run of numbers into one binary value, which Spark transfers much faster than an array."""
    byte_offsets = pa.array(np.asarray(offsets, np.int64) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack(column: pa.Array | pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into flat values and row offsets. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words with each word's source row index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    return (
        words.dictionary_encode().filter(is_nonempty),
        pc.list_parent_indices(word_lists).to_numpy()[is_nonempty],
    )
