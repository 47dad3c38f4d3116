"""Conversions between Spark, Arrow and NumPy for the inputs and outputs of model tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from loadloom.columns import SEQUENCE_LENGTH, ColumnNames
from loadloom.functions.sql_text import quoted


def pack_columns(columns: ColumnNames, element_type: str = "double") -> Column:
    """Pack the columns into one array column, which halves the time to transfer them to Python."""
    return expr(
        f"array({', '.join(f'{element_type}({quoted(name)})' for name in columns)})"
    )


def flatten_list_column(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a list column into a 1-D NumPy array, converting null elements to NaN."""
    return pc.list_flatten(list_array).to_numpy(zero_copy_only=False)


def list_column_to_matrix(
    list_array: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert a list column to a matrix with ``width`` columns."""
    return flatten_list_column(list_array).reshape(-1, width)


def tensor_records(tensors: pa.ListScalar) -> list[dict]:
    """Convert a stored network's tensors to records without creating a Python object per weight."""
    return [
        {
            "tensor": item["tensor"].as_py(),
            "dims": item["dims"].as_py(),
            "weights": item["weights"].values.to_numpy(),
        }
        for item in tensors
    ]


def sliding_windows(features: np.ndarray, length: int = SEQUENCE_LENGTH) -> np.ndarray:
    """Return a view in which window i holds the ``length`` rows before row ``length + i``, oldest first."""
    if len(features) <= length:
        return np.empty((0, length, features.shape[1]), features.dtype)
    return np.lib.stride_tricks.sliding_window_view(
        features[:-1], length, axis=0
    ).swapaxes(1, 2)


def build_output_schema(
    df: DataFrame, passthrough_cols: ColumnNames, new_fields_ddl: str
) -> StructType:
    """Build a task's nullable output schema: the passthrough input columns followed by the new fields."""
    return StructType(
        [df.schema[name] for name in passthrough_cols]
        + StructType.fromDDL(new_fields_ddl).fields
    ).toNullable()


def group_sorted_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows by an integer ``column`` into (key, batch slices) pairs. The batches must be sorted by it."""

    def iter_slices() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = [
                *np.unique(batch[column].to_numpy(), return_index=True)[1],
                len(batch),
            ]
            yield from (
                batch.slice(start, end - start) for start, end in pairwise(boundaries)
            )

    return groupby(iter_slices(), lambda batch_slice: batch_slice[column][0].as_py())
