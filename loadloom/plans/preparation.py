"""Preparation of model input from daily series: features, splits, scalers, prepared rows and sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from loadloom.columns import DATE_COL, SERIES_KEYS, TOTAL_LOAD_COL
from loadloom.operators import features, history, scaling, sequences, splits
from loadloom.session import run_concurrently
from loadloom.sources.buckets import BucketSpec
from loadloom.sources.holidays import read_pinned_history, read_history
from loadloom.sources.tables import read_input
from loadloom.sources.workspace import Workspace


class HoldoutDataset:
    """Stored model input for a daily table, with a single chronological split per series.

    Each table is written on first access and shared by all jobs that use the workspace. Unscaled features are
    never stored: recomputing them from the narrow daily table is cheaper and leaves them partitioned by series,
    so only the scalers need to be moved for the join.
    """

    keys, prefix = SERIES_KEYS, ""
    _label, _copies = staticmethod(splits.label_holdout), 1

    def __init__(self, workspace: Workspace, days: DataFrame):
        self.workspace, self.days = workspace, days
        self._labelled = self._prepared = None

    @classmethod
    def of_history(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        """Create a dataset from the ``daily_history`` table in ``data_dir``."""
        workspace = Workspace(spark, output_dir)
        return cls(workspace, read_pinned_history(workspace, data_dir))

    def labelled(self) -> DataFrame:
        """Return the unscaled features of complete days, with ``split``, ``prev`` and ``truth``."""
        if self._labelled is None:
            self._labelled = self._label(self.days)
        return self._labelled

    def scalers(self) -> DataFrame:
        """Return the mean and scale of the features and the differenced target."""
        return self.workspace.store(
            f"{self.prefix}scalers",
            lambda: scaling.fit_scalers(self.labelled(), keys=self.keys),
        )

    def scaled(self) -> DataFrame:
        """Return the model input without storing it, for jobs that read a subset only once."""
        return scaling.prepare_model_input(self.labelled(), self.scalers(), self.keys)

    def prepared(self) -> DataFrame:
        """Return the stored model input, partitioned by split and bucketed by series to avoid a shuffle when scoring."""
        if self._prepared is None:
            if not self.workspace.has(stage := f"{self.prefix}prepared"):
                n_partitions = splits.estimate_labelling_partitions(
                    self.days, self._copies
                )
                bucket_spec = BucketSpec.like_shuffles(
                    self.workspace.spark, SERIES_KEYS, n_partitions
                )
                self.workspace.write(
                    stage, self.scaled, partition_by=["split"], buckets=bucket_spec
                )
            self._prepared = self.workspace.read(stage)
        return self._prepared


class CrossValidationDataset(HoldoutDataset):
    """Stored model input for cross-validation, where each fold of a series has its own splits and scalers."""

    keys, prefix = (*SERIES_KEYS, "fold"), "fold_"
    _label, _copies = staticmethod(splits.label_folds), splits.FOLDS


def history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the day-over-day difference, lags and trailing statistics of load to every day."""
    return history.with_history_features(
        read_input(spark, data_dir, "daily_history").select(
            *SERIES_KEYS, DATE_COL, TOTAL_LOAD_COL
        )
    )


def feature_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 46 model features and the differenced target, for days where none are missing."""
    return features.build_feature_frame(read_history(spark, data_dir))


def feature_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the row count and date range of each series' splits, with its basic feature list.

    Writes the ordered feature names, the dates in each split, and the number of incomplete days dropped.
    """
    workspace = Workspace(spark, output_dir)
    days = workspace.input(data_dir, "daily_history")
    split_dates = splits.chronological_split(
        features.filter_complete_days(days).select(*SERIES_KEYS, DATE_COL)
    )
    stored_dates, feature_lists = run_concurrently(
        spark,
        lambda: workspace.store("split_dates", split_dates, partition_by=["split"]),
        lambda: workspace.store("feature_lists", features.list_basic_features(days)),
    )
    dropped_counts = feature_lists.join(
        stored_dates.groupBy(*SERIES_KEYS).count(), list(SERIES_KEYS), "left"
    ).selectExpr(*SERIES_KEYS, "n_days", "n_days - coalesce(count, 0) AS n_dropped")
    feature_names = feature_lists.selectExpr(
        *SERIES_KEYS, "posexplode(features) AS (position, feature)"
    )
    run_concurrently(
        spark,
        lambda: workspace.write("feature_names", feature_names, "csv"),
        lambda: workspace.write("dropped_days", dropped_counts, "csv"),
    )
    split_stats = stored_dates.groupBy(*SERIES_KEYS, "split").agg(
        expr("count(1) AS n_rows"),
        F.min(DATE_COL).alias("first_date"),
        F.max(DATE_COL).alias("last_date"),
    )
    return split_stats.join(feature_lists, list(SERIES_KEYS)).selectExpr(
        *split_stats.columns,
        "bigint(size(features)) AS n_features",
        "array_join(features, ',') AS feature_names",
    )


def feature_scalers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit scalers for the features and the differenced target on each series' training rows, and store them."""
    return HoldoutDataset.of_history(spark, data_dir, output_dir).scalers()


def prepared_dataset(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the model input partitioned by split, with its scalers and test dates, for downstream jobs."""
    holdout = HoldoutDataset.of_history(spark, data_dir, output_dir)
    prepared_df = holdout.prepared()
    holdout.workspace.write(
        "test_dates",
        prepared_df.filter("split = 'test'").select(*SERIES_KEYS, DATE_COL),
        "csv",
    )
    return prepared_df.drop("split_row")


def sequence_windows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build 28-day input sequences within each split, and summarise every sample.

    Stores the prepared rows from which training and scoring jobs build the full matrices. Storing the
    matrices themselves would duplicate every row 28 times.
    """
    return sequences.sequence_windows(
        HoldoutDataset.of_history(spark, data_dir, output_dir).prepared()
    ).drop("matrix")


def rolling_origin_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each series' complete days to the train, val and test blocks of four expanding yearly folds."""
    dates = features.filter_complete_days(
        read_input(spark, data_dir, "daily_history")
    ).select(*SERIES_KEYS, DATE_COL)
    return splits.rolling_origin_folds(dates).select(
        *SERIES_KEYS, "fold", DATE_COL, "row_no", "split"
    )
