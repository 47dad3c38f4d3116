"""Partitioning, join and aggregation helpers for skewed data."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, percentile_approx

from loadloom.columns import ColumnNames
from loadloom.functions.sql_text import quoted
from loadloom.operators.cleaning import select_non_null_values
from loadloom.session import checkpoint_dataframe, task_count

BROADCAST_GROUPS = 500_000
MAX_BROADCAST_GROUPS = 10_000

# Narrow rows use up to 300 bytes each during an aggregation or sort.
NARROW_ROWS_PER_TASK = 500_000

# A quantile sketch has a relative rank error of at most 1 / accuracy and holds about accuracy / 2 entries.
SKETCH_ACCURACY = 2_500
MEDIAN_BRACKET_ACCURACY = 10_000


def estimate_partition_count(
    df: DataFrame, rows_per_task: int, replication_factor: int = 1
) -> int:
    """Count ``df`` and estimate the partitions needed for ``replication_factor`` copies at ``rows_per_task`` rows each.

    Return 1 if Spark's default of one task per core is enough. Otherwise the result is at least the number of
    shuffle partitions, because a join reshuffles the side with fewer partitions.
    """
    spark = df.sparkSession
    required_partitions = df.count() * replication_factor / rows_per_task
    n_cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        1
        if required_partitions <= min(n_cores, shuffle_partitions)
        else task_count(spark, math.ceil(required_partitions / n_cores))
    )


def repartition_by_keys(
    df: DataFrame, keys: ColumnNames, n_partitions: int
) -> DataFrame:
    """Repartition by ``keys`` into ``n_partitions``. A count of 1 returns ``df`` unchanged.

    Spark sizes partitions by compressed bytes and never exceeds the session's shuffle partition count. Without an
    explicit count, the memory a task needs to sort or aggregate would grow with the table.
    """
    return df.repartition(n_partitions, *map(quoted, keys)) if n_partitions > 1 else df


def join_group_stats(
    df: DataFrame,
    stats_df: DataFrame,
    keys: ColumnNames,
    size: str,
    broadcast_threshold: int = BROADCAST_GROUPS,
) -> DataFrame:
    """Join per-group statistics onto each row without shuffling a hot key into a single task.

    ``stats_df`` is counted, and broadcast if it has at most ``broadcast_threshold`` rows. Otherwise only hot keys,
    those with more than about 1 / ``MAX_BROADCAST_GROUPS`` of the total ``size``, are broadcast. There can be at most
    ``MAX_BROADCAST_GROUPS`` of them. The remaining groups, each a small fraction of the data, use a shuffle join.
    """
    keys = list(keys)
    stats_df = checkpoint_dataframe(stats_df)
    n_groups, total_size = stats_df.agg(count("*"), F.sum(size)).first()
    if n_groups <= broadcast_threshold:
        return df.join(broadcast(stats_df), keys)
    hot_stats_df = broadcast(
        stats_df.filter(
            col(size)
            > total_size / (min(MAX_BROADCAST_GROUPS, broadcast_threshold) + 1)
        )
    )
    n_partitions = estimate_partition_count(df, NARROW_ROWS_PER_TASK)
    non_skewed_df = repartition_by_keys(
        df.join(hot_stats_df, keys, "left_anti"), keys, n_partitions
    )
    return df.join(hot_stats_df, keys).unionByName(
        non_skewed_df.join(repartition_by_keys(stats_df, keys, n_partitions), keys)
    )


def aggregate_skewed_keys(
    df: DataFrame, keys: ColumnNames, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an aggregation that retains most rows but outputs a bounded number per key.

    Map-side aggregation would hold a whole input split in memory and barely reduce the shuffle, so rows are first
    repartitioned into partitions of bounded size. Only hot keys too large for one partition, whose rows must be
    mostly duplicates, are aggregated map-side.
    """
    n_partitions = estimate_partition_count(df, NARROW_ROWS_PER_TASK)
    if n_partitions == 1:
        return aggregate_fn(df)
    hot_keys_df = checkpoint_dataframe(
        df.groupBy(*keys)
        .count()
        .filter(col("count") > NARROW_ROWS_PER_TASK)
        .drop("count")
    )
    if hot_keys_df.isEmpty():
        return aggregate_fn(repartition_by_keys(df, keys, n_partitions))
    skewed_df, non_skewed_df = (
        df.join(broadcast(hot_keys_df), list(keys), how)
        for how in ("left_semi", "left_anti")
    )
    return aggregate_fn(
        repartition_by_keys(non_skewed_df, keys, n_partitions)
    ).unionByName(aggregate_fn(skewed_df))


def exact_median(
    df: DataFrame,
    value: str,
    keys: ColumnNames,
    accuracy: int = MEDIAN_BRACKET_ACCURACY,
) -> DataFrame:
    """Compute the exact ``median`` of groups too large for a single task.

    A quantile sketch gives lower and upper bounds on the median. Clamping values to those bounds preserves the
    median and lets map-side counting collapse all but a few in every ``accuracy`` values before the shuffle.
    """
    values_df = select_non_null_values(df, value, keys)
    margin = min(4 / accuracy, 0.5)
    bounds_df = values_df.groupBy(*keys).agg(
        expr("count(1) AS _size"),
        percentile_approx("_value", [0.5 - margin, 0.5 + margin], accuracy).alias(
            "_ends"
        ),
    )
    # Skip clamping for small groups, where the margin can be less than one rank.
    clamped_sql = f"if(_size > {accuracy}, least(greatest(_value, _ends[0]), _ends[1]), _value) AS _value"
    counts_df = (
        join_group_stats(values_df, bounds_df, keys, "_size")
        .groupBy(*keys, expr(clamped_sql))
        .count()
    )
    return counts_df.groupBy(*keys).agg(
        expr("percentile(_value, 0.5, count) AS median")
    )
