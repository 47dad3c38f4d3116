"""Standard scaling fitted on training rows only, and preparation of the scaled model input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, lit, posexplode

from loadloom.columns import (
    TARGET_DIFF_COL,
    DATE_COL,
    FEATURES,
    SERIES_KEYS,
    ColumnNames,
)
from loadloom.functions.labels import label_at_index, label_position
from loadloom.functions.sql_text import quoted
from loadloom.operators.arrays import pack_columns

SCALED_COLUMNS = (*FEATURES, TARGET_DIFF_COL)
MIN_SCALE = 1e-9


def fit_scalers(
    df: DataFrame,
    columns: ColumnNames = SCALED_COLUMNS,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Fit ``mean`` and ``scale`` (population stddev; 1 if constant) per series and column on the training rows."""
    stats_df = (
        df.filter("split = 'train'")
        .select(*keys, posexplode(pack_columns(columns)).alias("_index", "_value"))
        .groupBy(*keys, "_index")
        .agg(
            expr("count(1) AS n_train"),
            expr("if(min(_value) = max(_value), min(_value), avg(_value)) AS mean"),
            expr(
                f"if(stddev_pop(_value) < {MIN_SCALE}, 1D, stddev_pop(_value)) AS scale"
            ),
        )
    )
    return stats_df.select(
        *keys,
        label_at_index("_index", columns).alias("column_name"),
        "n_train",
        "mean",
        "scale",
    )


def pack_scalers(
    scalers_df: DataFrame,
    columns: ColumnNames = SCALED_COLUMNS,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Return one row per series, with ``means`` and ``scales`` as arrays in the order of ``columns``."""
    return (
        scalers_df.withColumn("_position", label_position("column_name", columns))
        .filter("_position IS NOT NULL")
        .groupBy(*keys)
        .agg(
            expr("sort_array(collect_list(struct(_position, mean, scale))) AS _scalers")
        )
        .selectExpr(
            *map(quoted, keys), "_scalers.mean AS means", "_scalers.scale AS scales"
        )
    )


def unpack_scalers(
    packed_df: DataFrame,
    columns: ColumnNames = SCALED_COLUMNS,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Explode the output of ``pack_scalers`` back into one row per series and column."""
    exploded_df = packed_df.select(
        *keys, posexplode(arrays_zip("means", "scales")).alias("_index", "_scaler")
    )
    scaler_cols = col("_scaler.means").alias("mean"), col("_scaler.scales").alias(
        "scale"
    )
    return exploded_df.select(
        *keys, label_at_index("_index", columns).alias("column_name"), *scaler_cols
    )


def get_partition_keys(keys: ColumnNames) -> list[str]:
    """Return ``keys`` without a non-leading ``fold``. A series' few folds are co-located, so this avoids a shuffle."""
    return [keys[0], *(key for key in keys[1:] if key != "fold")]


def _join_by_series(df: DataFrame, stats_df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Join on ``keys``, applying a non-leading ``fold`` as a filter instead of a join key."""
    if "fold" not in keys[1:]:
        return df.join(stats_df, list(keys))
    return df.join(
        stats_df.withColumnRenamed("fold", "_fold"), get_partition_keys(keys)
    ).filter("fold - _fold = 0")


def _apply_scalers(
    df: DataFrame,
    scalers_df: DataFrame,
    columns: ColumnNames,
    keys: ColumnNames,
    sql_template: str,
) -> DataFrame:
    # With one column per scaler, Spark's codegen splits the projection into small methods. Indexing two arrays
    # instead generates one method too large for the JVM to JIT-compile, which runs several times slower.
    scaler_exprs = [
        f"{stat}s[{index}] AS _{stat}{index}"
        for index in range(len(columns))
        for stat in ("mean", "scale")
    ]
    transform_exprs = {
        name: sql_template.format(
            value=quoted(name), mean=f"_mean{index}", scale=f"_scale{index}"
        )
        for index, name in enumerate(columns)
    }
    joined_df = _join_by_series(
        df,
        pack_scalers(scalers_df, columns, keys).selectExpr(
            *map(quoted, keys), *scaler_exprs
        ),
        keys,
    )
    return joined_df.selectExpr(
        *(
            f"{transform_exprs.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def scale(
    df: DataFrame,
    scalers_df: DataFrame,
    columns: ColumnNames = SCALED_COLUMNS,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Replace ``columns`` with their z-scores. Series without scalers are dropped."""
    return _apply_scalers(
        df, scalers_df, columns, keys, "try_divide({value} - {mean}, {scale})"
    )


def unscale(
    df: DataFrame,
    scalers_df: DataFrame,
    columns: ColumnNames = SCALED_COLUMNS,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Invert ``scale``, restoring ``columns`` to their original units."""
    return _apply_scalers(df, scalers_df, columns, keys, "{value} * {scale} + {mean}")


def prepare_model_input(
    labelled_df: DataFrame, scalers_df: DataFrame, keys: ColumnNames = SERIES_KEYS
) -> DataFrame:
    """Build the model input: split, scaled features, the scaled difference as ``target``, ``prev`` and ``truth``."""
    return scale(labelled_df, scalers_df, keys=keys).selectExpr(
        *map(quoted, keys),
        DATE_COL,
        "split",
        "split_row",
        *FEATURES,
        f"{TARGET_DIFF_COL} AS target",
        "prev",
        "truth",
    )


def _alias_scaler(scalers_df: DataFrame, source_col: str, target_col: str) -> DataFrame:
    return scalers_df.filter(col("column_name") == source_col).withColumn(
        "column_name", lit(target_col)
    )


def with_level_target(
    prepared_df: DataFrame, level_scalers_df: DataFrame, keys: ColumnNames = SERIES_KEYS
) -> DataFrame:
    """Replace ``target`` with the scaled load level, using scalers fitted on ``truth``."""
    level_target_df = prepared_df.withColumn("target", col("truth"))
    return scale(
        level_target_df,
        _alias_scaler(level_scalers_df, "truth", "target"),
        ["target"],
        keys,
    )


def restore_level(
    outputs_df: DataFrame,
    scalers_df: DataFrame,
    target: str = TARGET_DIFF_COL,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Convert a model's scaled ``output`` to ``pred`` in MWh, adding ``prev`` only if the target is differenced."""
    unscaled_df = unscale(
        outputs_df, _alias_scaler(scalers_df, target, "output"), ["output"], keys
    )
    return unscaled_df.selectExpr(
        "* EXCEPT (output)",
        f"{'prev' if target == TARGET_DIFF_COL else 0} + output AS pred",
    )
