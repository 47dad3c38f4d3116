"""Helpers for comparing results regardless of row order."""

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual, expected, rel: float = 1e-9, abs_tol: float = 1e-9
) -> None:
    """Assert that columns, types, nulls and values match, comparing floating-point values within a tolerance."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    if isinstance(expected, pd.DataFrame):
        assert sorted(expected.columns) == sorted(actual.column_names)
        expected = pa.table(
            {
                f.name: pa.array(expected[f.name], f.type, from_pandas=True)
                for f in actual.schema
            }
        )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        actual_values = actual[name].combine_chunks()
        expected_values = expected[name].combine_chunks()
        if pa.types.is_list(actual_values.type):
            assert actual_values.value_lengths().equals(
                expected_values.value_lengths()
            ), name
            actual_values = actual_values.flatten()
            expected_values = expected_values.flatten()
        assert actual_values.type == expected_values.type, name
        assert actual_values.is_null().equals(expected_values.is_null()), name
        if pa.types.is_floating(actual_values.type):
            actual_values = actual_values.drop_null().to_numpy()
            expected_values = expected_values.drop_null().to_numpy()
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=rel,
                atol=abs_tol,
                equal_nan=False,
                err_msg=name,
            )
        else:
            assert actual_values.equals(expected_values), name


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting only ``columns``."""
    df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
