"""Helpers for computing decisions on narrow projections and joining them back to the full rows."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from loadloom.columns import ColumnNames
from loadloom.llm.tables import materialize
from loadloom.operators.skew import join_group_stats

# Row limit for broadcasting a join side with a few fixed-width columns. Sides with a higher row count are shuffled.
BROADCAST_ROWS = 200_000


def text_or_empty(column: str | Column = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def document_key(*extra_cols: str) -> Column:
    """Build a composite key of ID and content hash that identifies a document even with duplicate or null IDs."""
    content_hash = xxhash64(text_or_empty(), *extra_cols)
    return struct(col("doc_id").alias("id"), content_hash.alias("content")).alias(
        "row_key"
    )


def min_row_by(order_col: str, *extra_cols: str, where: Column | None = None) -> Column:
    """Aggregate to a struct of the row with the smallest ``order_col``, nulls last. ``extra_cols`` break ties."""
    row = struct(isnull(order_col).alias("is_null"), order_col, *extra_cols)
    return F.min(row if where is None else when(where, row))


def sample_by_hash(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return up to ``sample_size`` rows with the smallest hashes of the unique ``key``.

    Rows are prefiltered by a hash threshold to keep the total number of candidates across tasks small.
    """
    key_hash = xxhash64(key)
    fraction = (2 * sample_size + 100) / max(df.count(), 1)
    return (
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, key)
        .limit(sample_size)
    )


def join_groups(
    df: DataFrame,
    group_stats: DataFrame,
    keys: ColumnNames,
    size_col: str = "group_size",
) -> DataFrame:
    """Join each row to its single matching row in ``group_stats``, without shuffling the rows of large groups."""
    return join_group_stats(df, group_stats, keys, size_col, BROADCAST_ROWS)


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow join side if ``n_rows`` is at most ``BROADCAST_ROWS``."""
    return broadcast(df) if n_rows <= BROADCAST_ROWS else df


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def filter_by_decisions(
    df: DataFrame, decisions: DataFrame, key: Column | None = None
) -> DataFrame:
    """Remove the rows of ``df`` rejected by ``decisions`` (``row_key``, ``kept``), preserving all columns.

    ``key`` computes ``row_key`` and defaults to ``document_key()``. Keys with both kept and dropped rows are
    deduplicated to one row. Only keys of dropped rows are joined, which avoids shuffling wide rows when they are few.
    """
    key_col = temp_column_name()
    decisions_by_key = decisions.groupBy(col("row_key").alias(key_col)).agg(
        bool_or("kept").alias("some_kept"), bool_and("kept").alias("all_kept")
    )
    affected_keys = materialize(decisions_by_key.filter("NOT all_kept"))
    n_affected, n_partially_kept = affected_keys.agg(
        count("*"), count_if("some_kept")
    ).first()
    keyed = df.withColumn(key_col, document_key() if key is None else key)
    filtered = keyed.join(
        broadcast_if_small(affected_keys, n_affected), key_col, "left_anti"
    )
    if n_partially_kept:
        duplicates = keyed.join(
            broadcast_if_small(affected_keys.filter("some_kept"), n_partially_kept),
            key_col,
            "left_semi",
        )
        filtered = filtered.union(duplicates.dropDuplicates([key_col]))
    return filtered.drop(key_col)
