"""Chronological train/val/test splitting of each series."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadloom.columns import (
    TARGET_DIFF_COL,
    DATE_COL,
    FEATURES,
    LOAD_COLUMNS,
    SEQUENCE_LENGTH,
    SERIES_KEYS,
    TOTAL_LOAD_COL,
    WEATHER_COLUMNS,
    ColumnNames,
)
from loadloom.functions.sql_text import UNBOUNDED_FRAME, over_date_order, quoted
from loadloom.operators.features import filter_complete_days, with_day_features
from loadloom.operators.skew import estimate_partition_count, repartition_by_keys

FOLDS = 4

# A row with all its features takes about 500 bytes during a task's sort.
LABELLED_ROWS_PER_TASK = 200_000


def _with_row_numbers(df: DataFrame, keys: ColumnNames) -> DataFrame:
    return df.selectExpr(
        "*",
        f"bigint(row_number() {over_date_order(keys)}) AS row_no",
        f"count(1) {over_date_order(keys, UNBOUNDED_FRAME)} AS _length",
    )


def _assign_splits(numbered_df: DataFrame, train_end: str, val_end: str) -> DataFrame:
    """Add ``split`` and ``split_row``, the 1-based row number within the split."""
    case_template = "CASE WHEN row_no <= _train_end THEN {} WHEN row_no <= _val_end THEN {} ELSE {} END"
    return numbered_df.selectExpr(
        "*", f"{train_end} AS _train_end", f"{val_end} AS _val_end"
    ).selectExpr(
        "* EXCEPT (_length, _train_end, _val_end)",
        case_template.format("'train'", "'val'", "'test'") + " AS split",
        f"row_no - {case_template.format(0, '_train_end', '_val_end')} AS split_row",
    )


def chronological_split(
    df: DataFrame,
    train_ratio: float = 0.70,
    val_ratio: float = 0.15,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Add ``row_no``, ``split`` and ``split_row``. Split boundaries are computed in double precision and rounded down."""
    return _assign_splits(
        _with_row_numbers(df, keys),
        *(
            f"floor(_length * double('{ratio!r}'))"
            for ratio in (train_ratio, train_ratio + val_ratio)
        ),
    )


def rolling_origin_folds(
    df: DataFrame,
    n_folds: int = FOLDS,
    val_size: int = 365,
    test_size: int = 365,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Replicate each row for every ``fold`` it belongs to, adding ``row_no``, ``split`` and ``split_row``.

    Consecutive test blocks cover the end of the series. Each is preceded by a validation block, and all earlier
    rows are used for training. Folds with no training rows are dropped.
    """
    fold_end = f"_length - ({n_folds} - fold) * {test_size}"
    folds_df = (
        _with_row_numbers(df, keys)
        .selectExpr("*", f"explode(sequence(1, {n_folds})) AS fold")
        .filter(f"row_no <= {fold_end} AND {fold_end} > {val_size + test_size}")
    )
    return _assign_splits(
        folds_df, f"{fold_end} - {test_size + val_size}", f"{fold_end} - {test_size}"
    )


def with_previous_value(
    df: DataFrame, value_col: str = TOTAL_LOAD_COL, keys: ColumnNames = SERIES_KEYS
) -> DataFrame:
    """Add ``prev``, the previous row's value. The first row of a series defaults to its own value."""
    return df.selectExpr(
        "*",
        f"lag({quoted(value_col)}, 1, {quoted(value_col)}) {over_date_order(keys)} AS prev",
    )


def drop_warm_up_rows(
    df: DataFrame, sequence_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Drop the first ``sequence_length`` rows of each split, leaving the days on which every model can be scored."""
    return df.filter(f"split_row > {sequence_length}")


def _labelled(split_df: DataFrame, keys: ColumnNames, prev_expr: str) -> DataFrame:
    """Select features and labels. Non-window features are added last to keep rows narrow in window operations."""
    return with_day_features(split_df).selectExpr(
        *map(quoted, keys),
        DATE_COL,
        "split",
        "split_row",
        *FEATURES,
        TARGET_DIFF_COL,
        f"{prev_expr} AS prev",
        f"{TOTAL_LOAD_COL} AS truth",
    )


def estimate_labelling_partitions(days: DataFrame, copies: int = 1) -> int:
    """Estimate the partition count for labelling, given that each day produces up to ``copies`` labelled rows."""
    return estimate_partition_count(days, LABELLED_ROWS_PER_TASK, copies)


def _prepare_days_for_labelling(
    days: DataFrame, keys: ColumnNames, copies: int = 1
) -> DataFrame:
    """Return complete days with ``prev``. Non-feature load columns only need a null check, so only a flag is shuffled."""
    loads_not_null = " AND ".join(
        f"nanvl({name}, NULL) IS NOT NULL" for name in LOAD_COLUMNS
    )
    partitioned_df = repartition_by_keys(
        days.selectExpr("*", f"if({loads_not_null}, true, NULL) AS _loads"),
        keys,
        estimate_labelling_partitions(days, copies),
    )
    return with_previous_value(
        filter_complete_days(partitioned_df, keys, ["_loads", *WEATHER_COLUMNS]),
        keys=keys,
    )


def label_holdout(days: DataFrame, keys: ColumnNames = SERIES_KEYS) -> DataFrame:
    """Build features for complete days, with their split, ``prev`` within the split, and the load level as ``truth``."""
    split_df = chronological_split(_prepare_days_for_labelling(days, keys), keys=keys)
    return _labelled(split_df, keys, f"if(split_row = 1, {TOTAL_LOAD_COL}, prev)")


def label_folds(days: DataFrame, keys: ColumnNames = SERIES_KEYS) -> DataFrame:
    """Like ``label_holdout``, but for cross-validation. ``fold`` is an additional key column downstream."""
    folds_df = rolling_origin_folds(
        _prepare_days_for_labelling(days, keys, FOLDS), keys=keys
    )
    return _labelled(folds_df, [*keys, "fold"], "prev")
