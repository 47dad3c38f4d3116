"""Score and compare forecasts in long format: one row per model and day, with ``truth`` and ``pred``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, lit, percentile_approx

from loadloom.columns import DATE_COL, MODEL_COL, SERIES_KEYS, ColumnNames
from loadloom.functions.sql_text import over_partition, quoted, format_string_literals
from loadloom.functions.statistics import accuracy_metrics, forecast_errors
from loadloom.neural.weights import ARCHITECTURES
from loadloom.operators.distributions import box_stats, histogram
from loadloom.operators.ranking import (
    select_best_model,
    mark_best,
    get_latest_records,
    order_by_list,
)
from loadloom.operators.skew import SKETCH_ACCURACY, exact_median

CROSS_VALIDATED_MODELS = ("linear", *ARCHITECTURES)
MAPE_TIE_TOLERANCE = 1e-9


def filter_scorable_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Keep rows where both ``truth`` and ``pred`` are non-null."""
    return forecasts_df.filter("truth IS NOT NULL AND pred IS NOT NULL")


def score(
    forecasts_df: DataFrame, group_cols: ColumnNames = (*SERIES_KEYS, MODEL_COL)
) -> DataFrame:
    """Compute n_days, rmse, mae, mape and r2 over each group's scorable rows."""
    return (
        filter_scorable_forecasts(forecasts_df)
        .groupBy(*group_cols)
        .agg(*accuracy_metrics())
    )


def unpivot_predictions(
    wide_df: DataFrame, names: ColumnNames, variable_col: str = MODEL_COL
) -> DataFrame:
    """Unpivot the per-model ``NAME_pred`` columns into long format."""
    columns = [f"{name}_pred" for name in names]
    stack_args = ", ".join(
        f"{format_string_literals(name)}, {quoted(column)}"
        for name, column in zip(names, columns)
    )
    return wide_df.selectExpr(
        f"* EXCEPT ({quoted(*columns)})",
        f"stack({len(names)}, {stack_args}) AS ({quoted(variable_col)}, pred)",
    )


def align_predictions(
    forecasts_df: DataFrame,
    models: ColumnNames = ARCHITECTURES,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Deduplicate and pivot predictions on the dates common to all models, taking ``truth`` from the first model."""
    model_filters = {
        name: f"FILTER (WHERE {MODEL_COL} = {format_string_literals(name)})"
        for name in models
    }
    pivoted_df = (
        forecasts_df.filter(col(MODEL_COL).isin(*models))
        .groupBy(*keys, DATE_COL)
        .agg(
            expr(f"max(truth) {model_filters[models[0]]} AS truth"),
            *(
                expr(f"max(pred) {model_filters[name]} AS {quoted(f'{name}_pred')}")
                for name in models
            ),
            expr(
                " AND ".join(f"count(1) {model_filters[name]} > 0" for name in models)
                + " AS _shared"
            ),
        )
    )
    return pivoted_df.filter("_shared").drop("_shared")


def union_metrics(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def build_leaderboard(
    baseline_scores_df: DataFrame,
    network_scores_df: DataFrame,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Return the MAPE of every baseline and of the best network for each series."""
    return union_metrics(
        baseline_scores_df.withColumn("family", lit("baseline")),
        select_best_model(network_scores_df, ARCHITECTURES, keys=keys).withColumn(
            "family", lit("network")
        ),
    ).select(*keys, MODEL_COL, "family", "n_days", "mape")


def compare_networks(
    forecasts_df: DataFrame, runs_df: DataFrame, keys: ColumnNames = SERIES_KEYS
) -> DataFrame:
    """Score each network per series, add its latest run's training time and parameter count, and flag the best."""
    group_cols = [*keys, MODEL_COL]
    latest_runs_df = get_latest_records(
        runs_df, group_cols, ["finished_at", "run_id"]
    ).select(*group_cols, "training_time", "params")
    scores_df = score(
        forecasts_df.filter(col(MODEL_COL).isin(*ARCHITECTURES)), group_cols
    ).join(latest_runs_df, group_cols, "left")
    return mark_best(scores_df, ARCHITECTURES, tolerance=MAPE_TIE_TOLERANCE, keys=keys)


def rank_models_across_series(comparison_df: DataFrame) -> DataFrame:
    """Aggregate each model's win count, mean and exact median MAPE, and total training time across all series."""
    totals_df = comparison_df.groupBy(MODEL_COL).agg(
        expr("count(1) AS n_series"),
        expr("count(mape) AS n_scored"),
        expr("count_if(is_best = 1) AS n_best"),
        expr("avg(mape) AS mean_mape"),
        expr("sum(training_time) AS total_training_time"),
    )
    return totals_df.join(
        exact_median(comparison_df, "mape", [MODEL_COL]), MODEL_COL, "left"
    ).selectExpr(
        MODEL_COL,
        "n_series",
        "n_scored",
        "n_best",
        "mean_mape",
        "median AS median_mape",
        "total_training_time",
    )


def error_quantiles(forecasts_df: DataFrame, group_cols: ColumnNames) -> DataFrame:
    """Compute the exact mean and maximum and approximate quantiles of the percentage error, for any group size."""
    errors_df = forecasts_df.withColumns(forecast_errors()).filter(
        "abs_pct_error IS NOT NULL"
    )
    quantiles = {"q1": 0.25, "median": 0.5, "q3": 0.75, "p99": 0.99}
    approx_quantiles = percentile_approx(
        "abs_pct_error", list(quantiles.values()), SKETCH_ACCURACY
    )
    return errors_df.groupBy(*group_cols).agg(
        expr("count(1) AS n_values"),
        expr("avg(abs_pct_error) AS mean_error"),
        expr("max(abs_pct_error) AS max_error"),
        *(approx_quantiles[index].alias(name) for index, name in enumerate(quantiles)),
    )


def error_distribution(
    forecasts_df: DataFrame, group_cols: ColumnNames = (*SERIES_KEYS, MODEL_COL)
) -> DataFrame:
    """Compute box plot statistics for the residual and the percentage error."""
    error_exprs = forecast_errors()
    errors_df = forecasts_df.withColumns(error_exprs).unpivot(
        list(group_cols), list(error_exprs), "measure", "error"
    )
    return box_stats(errors_df, "error", [*group_cols, "measure"])


def parity_summary(
    forecasts_df: DataFrame, group_cols: ColumnNames = (*SERIES_KEYS, MODEL_COL)
) -> DataFrame:
    """Compute r2 and the shared axis range for a parity plot of ``truth`` and ``pred``."""
    axis_bounds = expr("min(least(truth, pred)) AS axis_min"), expr(
        "max(greatest(truth, pred)) AS axis_max"
    )
    metrics_df = (
        filter_scorable_forecasts(forecasts_df)
        .groupBy(*group_cols)
        .agg(*accuracy_metrics(), *axis_bounds)
    )
    return metrics_df.select(*group_cols, "n_days", "axis_min", "axis_max", "r2")


def residual_histogram(
    residuals_df: DataFrame, bins: int = 40, keys: ColumnNames = SERIES_KEYS
) -> DataFrame:
    """Compute the histogram of ``residual``, with each series' mean and sample standard deviation on every row."""
    histogram_df = histogram(residuals_df, "residual", bins, keys)
    return histogram_df.withColumnsRenamed(
        {"mean_value": "residual_mean", "std_value": "residual_std"}
    )


def correct_bias(
    forecasts_df: DataFrame, group_cols: ColumnNames = (*SERIES_KEYS, MODEL_COL)
) -> DataFrame:
    """Return the test rows with ``correction`` (the group's mean validation residual) and ``corrected_pred``."""
    correction_sql = f"avg(if(split = 'val', truth - pred, NULL)) {over_partition(group_cols)} AS correction"
    return (
        forecasts_df.filter("split IN ('val', 'test')")
        .selectExpr("*", correction_sql)
        .filter("split = 'test'")
        .selectExpr("* EXCEPT (split)", "pred + correction AS corrected_pred")
    )


def compare_targets(
    forecasts_df: DataFrame, keys: ColumnNames = SERIES_KEYS
) -> DataFrame:
    """Score the ``diff``, ``level`` and bias-corrected ``level`` strategies on the test split."""
    variants_df = (
        correct_bias(forecasts_df, [*keys, "strategy"])
        .selectExpr(
            "*",
            "explode(if(strategy = 'level', array(false, true), array(false))) AS _corrected",
        )
        .selectExpr(
            *map(quoted, keys),
            "if(_corrected, 'level_corrected', strategy) AS strategy",
            "truth",
            "if(_corrected, corrected_pred, pred) AS pred",
            "if(_corrected, correction, 0D) AS correction",
        )
    )
    scores_df = variants_df.groupBy(*keys, "strategy").agg(
        *accuracy_metrics(),
        expr("avg(pred - truth) AS mean_bias"),
        expr("first(correction) AS correction"),
    )
    # A series without validation forecasts has no bias correction, so exclude it from the comparison.
    comparable_sql = (
        f"bool_and(correction IS NOT NULL) {over_partition(keys)} AS _comparable"
    )
    return (
        scores_df.selectExpr("*", comparable_sql)
        .filter("_comparable")
        .drop("_comparable", "rmse", "mae")
    )


def summarise_folds(
    fold_scores_df: DataFrame,
    models: ColumnNames = CROSS_VALIDATED_MODELS,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Compute the mean and sample standard deviation of mape and r2 across folds, for exactly ``models``, in order."""
    summary_df = fold_scores_df.groupBy(*keys, MODEL_COL).agg(
        expr("count(1) AS n_folds"),
        expr("avg(mape) AS mape_mean"),
        expr("stddev_samp(mape) AS mape_std"),
        expr("avg(r2) AS r2_mean"),
        expr("stddev_samp(r2) AS r2_std"),
    )
    return order_by_list(summary_df, MODEL_COL, models, "model_order", keys).fillna(
        0, "n_folds"
    )


def score_horizon(backtest_df: DataFrame, keys: ColumnNames = SERIES_KEYS) -> DataFrame:
    """Score each series and ``mode``. A mode with no scorable days still gets a row, with null scores."""
    long_df = unpivot_predictions(backtest_df, ("onestep", "recursive"), "mode")
    return long_df.groupBy(*keys, "mode").agg(*accuracy_metrics())


def error_by_lead(backtest_df: DataFrame) -> DataFrame:
    """Compute mean percentage errors per lead step across all series, on the days that both modes forecast."""
    comparable_df = backtest_df.filter(
        "truth <> 0 AND onestep_pred IS NOT NULL AND recursive_pred IS NOT NULL"
    )
    return comparable_df.groupBy("lead_step").agg(
        expr("count(1) AS n_series"),
        avg(forecast_errors(pred="onestep_pred")["abs_pct_error"]).alias(
            "onestep_mape"
        ),
        avg(forecast_errors(pred="recursive_pred")["abs_pct_error"]).alias(
            "recursive_mape"
        ),
        expr("avg(100 * (recursive_pred - truth) / abs(truth)) AS recursive_bias_pct"),
    )
