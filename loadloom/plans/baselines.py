"""Persistence, weekly naive and linear baseline forecasts, and analyses based on the linear model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from loadloom.columns import (
    BASELINES,
    TARGET_DIFF_COL,
    DATE_COL,
    MODEL_COL,
    SERIES_KEYS,
)
from loadloom.functions.statistics import accuracy_metrics
from loadloom.operators import (
    evaluation,
    features,
    horizon,
    linear,
    profiles,
    scaling,
    splits,
)
from loadloom.operators.calendar import RegionalHolidays
from loadloom.plans.preparation import CrossValidationDataset, HoldoutDataset
from loadloom.session import run_concurrently
from loadloom.sources.holidays import (
    HOLIDAY_TABLES,
    read_pinned_history,
    read_pinned_holidays,
    read_history,
    read_holidays,
)
from loadloom.sources.tables import validate_inputs
from loadloom.sources.workspace import Workspace


def score_baselines(labelled_df: DataFrame) -> DataFrame:
    """Compute accuracy metrics for the three baselines per series."""
    return evaluation.score(
        evaluation.unpivot_predictions(
            linear.forecast_baselines(labelled_df), BASELINES
        )
    )


def linear_fold_forecasts(labelled_folds: DataFrame) -> DataFrame:
    """Fit a linear model per fold and return long-format forecasts for its scored test days."""
    test_predictions = linear.fit_and_predict(
        labelled_folds.filter("split <> 'val'"), keys=CrossValidationDataset.keys
    )
    return splits.drop_warm_up_rows(test_predictions).selectExpr(
        *CrossValidationDataset.keys,
        f"'linear' AS {MODEL_COL}",
        "n_train",
        DATE_COL,
        "truth",
        f"prev + fitted_{TARGET_DIFF_COL} AS pred",
    )


def _load_or_fit_models(workspace: Workspace, days: DataFrame) -> DataFrame:
    return workspace.store(
        "linear_models", lambda: linear.fit_linear(splits.label_holdout(days))
    )


def linear_coefficients(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a linear model per series on the differenced target, save it with its scalers, and list the coefficients."""
    workspace = Workspace(spark, output_dir)
    return linear.list_coefficients(
        _load_or_fit_models(workspace, read_pinned_history(workspace, data_dir))
    )


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily test forecasts of the persistence, weekly naive and linear models."""
    return linear.forecast_baselines(
        splits.label_holdout(read_history(spark, data_dir))
    )


def baseline_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the three baselines per series on the same days as the neural networks, and write the scores as CSV."""
    workspace = Workspace(spark, output_dir)
    scores = score_baselines(
        splits.label_holdout(read_pinned_history(workspace, data_dir))
    )
    return workspace.store("baseline_metrics", scores, "csv")


def linear_target_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare level, bias-corrected level and differenced targets for the linear model."""
    forecasts = linear.forecast_both_targets(
        splits.label_holdout(read_history(spark, data_dir))
    )
    return evaluation.compare_targets(forecasts).drop("correction")


def linear_cross_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refit the scalers and linear model on each of four rolling yearly folds, and write the fold scores."""
    workspace = Workspace(spark, output_dir)
    folds = splits.label_folds(read_pinned_history(workspace, data_dir))
    scores = (
        linear_fold_forecasts(folds)
        .groupBy(*CrossValidationDataset.keys)
        .agg(expr("first(n_train) AS n_train"), *accuracy_metrics())
    )
    return workspace.store("linear_fold_scores", scores, "csv")


def linear_horizon_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each series' linear model on its last 30 days, with both one-step-ahead and recursive forecasts."""
    days = read_history(spark, data_dir)
    return horizon.backtest(
        days, horizon.linear_forecaster(linear.fit_linear(splits.label_holdout(days)))
    )


def _build_outlook(
    workspace: Workspace, data_dir: str
) -> tuple[DataFrame, horizon.Forecaster, DataFrame]:
    """Return the holiday-flagged history, a forecaster using the stored linear models, and its future forecasts."""
    days = workspace.input(data_dir, "daily_history")
    outlook = workspace.input(data_dir, "weather_outlook")
    holidays = read_pinned_holidays(workspace, data_dir)
    flagged_days = holidays.mark(days)
    forecaster = horizon.linear_forecaster(_load_or_fit_models(workspace, flagged_days))
    return (
        flagged_days,
        forecaster,
        horizon.forecast_ahead(days, forecaster, outlook, holidays=holidays).drop(
            "prev"
        ),
    )


def outlook_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast 30 days past the end of each series using the latest weather outlook, and write the forecasts."""
    workspace = Workspace(spark, output_dir)
    return workspace.store("outlook_forecasts", _build_outlook(workspace, data_dir)[2])


def outlook_intervals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    coverage: float = 0.9,
) -> DataFrame:
    """Add prediction intervals to each series' 30-day forecast, using errors from backtests starting at every test day."""
    workspace = Workspace(spark, output_dir)
    workspace.pin("bands", {"coverage": coverage})
    days, forecaster, forecasts = _build_outlook(workspace, data_dir)
    split_dates = splits.chronological_split(
        features.filter_complete_days(days).select(*SERIES_KEYS, DATE_COL)
    )
    origins = workspace.store(
        "replay_origins",
        split_dates.filter("split = 'test'").select(*SERIES_KEYS, DATE_COL),
    )
    errors = horizon.replayed_errors(days, origins, forecaster)
    return workspace.store(
        "outlook_intervals", horizon.with_bands(forecasts, errors, coverage)
    )


def analyse_holidays(
    workspace: Workspace, days: DataFrame, holidays: RegionalHolidays
) -> DataFrame:
    """Compute day-type counts, the holiday effect and linear model scores per series, using its region's holidays.

    Writes each region's calendar, the scalers and model input built with its holiday flags, and the result as CSV.
    """
    workspace.pin("holidays", holidays.describe())
    flagged_days = workspace.store("marked_days", holidays.mark(days))
    holdout = HoldoutDataset(workspace, flagged_days)
    day_type_counts = holidays.with_region(
        flagged_days.groupBy(*SERIES_KEYS).agg(
            expr("sum(is_holiday) AS n_holidays"),
            expr("sum(is_weekend) AS n_weekend_days"),
            expr("sum(is_workday) AS n_workdays"),
        )
    )
    effects, scores, *_ = run_concurrently(
        workspace.spark,
        lambda: workspace.store(
            "day_type_effects", profiles.day_type_effects(flagged_days)
        ),
        lambda: workspace.store(
            "baseline_metrics", score_baselines(holdout.labelled()), "csv"
        ),
        lambda: workspace.write("region_calendars", holidays.calendars(days)),
        holdout.prepared,
    )
    linear_scores = scores.filter(f"{MODEL_COL} = 'linear'")
    joined_df = day_type_counts.join(effects, list(SERIES_KEYS), "left").join(
        linear_scores, list(SERIES_KEYS), "left"
    )
    day_type_cols = ("n_holidays", "n_weekend_days", "n_workdays", "holiday_drop_pct")
    metric_exprs = ("coalesce(n_days, 0) AS n_scored", "rmse", "mae", "mape", "r2")
    return workspace.store(
        "holiday_study",
        joined_df.selectExpr(*SERIES_KEYS, "region", *day_type_cols, *metric_exprs),
        "csv",
    )


def holiday_table_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute holiday effects and model scores using the ``series_regions`` and ``region_holidays`` tables."""
    validate_inputs(spark, data_dir, "daily_history", *HOLIDAY_TABLES)
    workspace = Workspace(spark, output_dir)
    return analyse_holidays(
        workspace,
        workspace.input(data_dir, "daily_history"),
        read_holidays(spark, data_dir),
    )


def pooled_linear_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit one linear model on all series, so that short series benefit from longer ones, and forecast the test days."""
    holdout = HoldoutDataset.of_history(spark, data_dir, output_dir)
    scaled_df = holdout.scaled()

    def fit_coefficients() -> DataFrame:
        return spark.createDataFrame(
            linear.fit_pooled_linear(scaled_df).items(),
            "feature STRING, coefficient DOUBLE",
        )

    coefficients = dict(
        holdout.workspace.store("pooled_coefficients", fit_coefficients).collect()
    )
    predictions = linear.predict_pooled_linear(
        splits.drop_warm_up_rows(scaled_df.filter("split = 'test'")), coefficients
    )
    forecasts = scaling.restore_level(
        predictions.select(*SERIES_KEYS, DATE_COL, "prev", "truth", "output"),
        holdout.scalers(),
    )
    return holdout.workspace.store("pooled_linear_forecasts", forecasts)
