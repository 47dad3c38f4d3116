"""Ranking operators for selecting the latest, first, last and best rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    first,
    inline,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from loadloom.columns import DATE_COL, MODEL_COL, SERIES_KEYS, ColumnNames
from loadloom.functions.labels import label_position


def get_latest_records(
    df: DataFrame, keys: ColumnNames, order_cols: ColumnNames, keep_ties: bool = False
) -> DataFrame:
    """Return the latest record per key by ``order_cols``. Each task drops its older rows before the shuffle."""
    rank = F.rank() if keep_ties else row_number()
    window = Window.partitionBy(*keys).orderBy(*map(desc, order_cols))
    return (
        df.withColumn("_place", rank.over(window)).filter("_place = 1").drop("_place")
    )


def get_head_or_tail(
    daily_df: DataFrame, n_rows: int, end: str = "tail", keys: ColumnNames = SERIES_KEYS
) -> DataFrame:
    """Return the ``head`` or ``tail`` of each series, with ``edge_rank`` numbered from that end."""
    direction = {"head": asc, "tail": desc}[end]
    rank = row_number().over(Window.partitionBy(*keys).orderBy(direction(DATE_COL)))
    return daily_df.withColumn("edge_rank", rank).filter(f"edge_rank <= {n_rows}")


def mark_best(
    scores_df: DataFrame,
    model_order: ColumnNames,
    metric: str = "mape",
    tolerance: float = 0.0,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Add ``is_best``: 1 for the first model in ``model_order`` within ``tolerance`` of its series' lowest score."""
    window = Window.partitionBy(*keys)
    flagged_df = scores_df.withColumn(
        "_near", col(metric) <= F.min(metric).over(window) + tolerance
    )
    precedence = struct(
        coalesce(label_position(MODEL_COL, model_order), lit(len(model_order) + 1)),
        MODEL_COL,
    )
    best_model = min_by(MODEL_COL, when(col("_near"), precedence)).over(window)
    return flagged_df.withColumn(
        "is_best", best_model.eqNullSafe(col(MODEL_COL)).cast("int")
    ).drop("_near")


def select_best_model(
    scores_df: DataFrame,
    model_order: ColumnNames,
    metric: str = "mape",
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Return the best model's row for each series, omitting series without a score."""
    return (
        mark_best(scores_df, model_order, metric, keys=keys)
        .filter("is_best = 1")
        .drop("is_best")
    )


def order_by_list(
    df: DataFrame,
    category_col: str,
    categories: ColumnNames,
    position_col: str = "position",
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Reindex each series to exactly ``categories``, numbered from 1. Missing categories get null values.

    ``df`` must have at most one row per series and category.
    """
    value_struct = struct(
        *(name for name in df.columns if name not in (*keys, category_col))
    )
    category_structs = [
        struct(
            lit(category).alias(category_col),
            lit(position).alias(position_col),
            first(
                when(col(category_col) == category, value_struct), ignorenulls=True
            ).alias("_others"),
        )
        for position, category in enumerate(categories, 1)
    ]
    exploded_df = (
        df.groupBy(*keys)
        .agg(array(*category_structs).alias("_slots"))
        .select(*keys, inline("_slots"))
    )
    return exploded_df.select(*keys, category_col, position_col, "_others.*")
