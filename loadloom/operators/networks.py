"""Parallel training and scoring of one neural network per series.

Tasks receive flat rows and build sequences as array views, which avoids shuffling a copy of each row per sequence.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadloom.columns import (
    DATE_COL,
    FEATURES,
    MODEL_COL,
    SEQUENCE_LENGTH,
    SERIES_KEYS,
    ColumnNames,
)
from loadloom.functions.sql_text import quoted
from loadloom.neural.descent import Descent, TrainingSettings
from loadloom.neural.layers import Network
from loadloom.neural.sliding import SlidingNetwork
from loadloom.neural.weights import ARCHITECTURES, Weights
from loadloom.operators.arrays import (
    list_column_to_matrix,
    pack_columns,
    sliding_windows,
    build_output_schema,
    tensor_records,
)
from loadloom.operators.scaling import get_partition_keys
from loadloom.operators.skew import join_group_stats
from loadloom.session import checkpoint_dataframe, task_count

# Schema of the saved networks. Weights are single precision, as in training.
TENSORS_TYPE = "ARRAY<STRUCT<tensor: STRING, dims: ARRAY<INT>, weights: ARRAY<FLOAT>>>"
LOSS_HISTORY_TYPE = "ARRAY<STRUCT<epoch: INT, learning_rate: DOUBLE, train_loss: DOUBLE, val_loss: DOUBLE>>"
MODEL_SCHEMA = (
    f"{MODEL_COL} STRING, params BIGINT, training_time DOUBLE, epoch_limit INT, best_epoch INT, "
    f"history {LOSS_HISTORY_TYPE}, tensors {TENSORS_TYPE}"
)

# One task per fit, up to this many tasks per core. The row limit bounds the work lost if an executor fails.
TRAINING_TASKS_PER_CORE = 64
ROWS_PER_TRAINING_TASK = 20_000

# Measured time per epoch, relative to the LSTM.
EPOCH_COSTS = {"bilstm": 1.0, "bigru": 0.85, "cnn_lstm": 1.25}

# Flattened weights by architecture, broadcast once to each executor.
SharedNetworks = Broadcast[dict[str, np.ndarray]]


class EarlyStopping:
    """Track a training run's loss history and best weights. Ties go to the earliest epoch."""

    def __init__(self, architecture: str, settings: TrainingSettings):
        self.settings = settings
        self.best = Weights(architecture, len(FEATURES))
        self.history = []
        self.best_epoch = 0
        self._started = time.perf_counter()

    @property
    def next_rate(self) -> float:
        return self.settings.rate(len(self.history) + 1)

    @property
    def last_epoch(self) -> int:
        """The epoch at which training stops unless the validation loss improves."""
        return min(self.settings.epoch_limit, self.best_epoch + self.settings.patience)

    @property
    def is_over(self) -> bool:
        return len(self.history) >= self.last_epoch

    def record(self, weights: Weights, train_loss: float, val_loss: float) -> None:
        entry = {"epoch": len(self.history) + 1, "learning_rate": self.next_rate}
        if not self.history or val_loss < self.history[self.best_epoch - 1]["val_loss"]:
            self.best.flat[:], self.best_epoch = weights.flat, entry["epoch"]
        self.history.append(
            entry | {"train_loss": float(train_loss), "val_loss": float(val_loss)}
        )

    def model_row(self) -> dict:
        """Return the training result as a row matching ``MODEL_SCHEMA``."""
        return {
            MODEL_COL: self.best.architecture,
            "params": self.best.n_trainable,
            "training_time": time.perf_counter() - self._started,
            "epoch_limit": self.settings.epoch_limit,
            "best_epoch": self.best_epoch,
            "history": self.history,
            "tensors": self.best.to_tensors(),
        }


def _get_split_features(table: pa.Table, split: str) -> tuple[np.ndarray, pa.Table]:
    """Return the date-ordered features of one series' split and the rows that have a full lookback window."""
    table = table.filter(pc.equal(table["split"], split)).sort_by(DATE_COL)
    samples = table.drop_columns("_features").slice(min(len(table), SEQUENCE_LENGTH))
    return list_column_to_matrix(table["_features"], len(FEATURES)), samples


def _build_sequences(table: pa.Table, split: str) -> tuple[np.ndarray, pa.Table]:
    """Return the input sequences and corresponding target rows of one series' split."""
    features, samples = _get_split_features(table, split)
    return sliding_windows(features), samples


def list_eligible_fits(
    prepared_df: DataFrame,
    architectures: ColumnNames = ARCHITECTURES,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Return the row count and ``cost`` per architecture for each series with samples in all three splits."""
    if unknown := set(architectures) - set(ARCHITECTURES):
        raise ValueError(
            f"unknown architectures {sorted(unknown)}; choose from {ARCHITECTURES}"
        )
    split_counts_df = prepared_df.groupBy(*keys).agg(
        *(
            expr(f"count_if(split = '{split}') AS _{split}")
            for split in ("train", "val", "test")
        )
    )
    costs_sql = ", ".join(
        f"'{name}', _train * {EPOCH_COSTS[name]}D" for name in architectures
    )
    return split_counts_df.where(
        f"least(_train, _val, _test) > {SEQUENCE_LENGTH}"
    ).selectExpr(
        *map(quoted, keys),
        "_train + _val AS n_rows",
        f"stack({len(architectures)}, {costs_sql}) AS ({MODEL_COL}, cost)",
    )


class FitQueue(NamedTuple):
    """Checkpointed ``fits``, each assigned a ``_task`` index below ``tasks``. Spark launches tasks in index order."""

    fits: DataFrame
    tasks: int

    def waves(self, max_tasks: int) -> Iterator[FitQueue]:
        """Yield consecutive, evenly sized batches of at most ``max_tasks`` tasks. An empty queue yields nothing."""
        boundaries = (
            np.linspace(0, self.tasks, math.ceil(self.tasks / max_tasks) + 1)
            .astype(int)
            .tolist()
        )
        for start, end in pairwise(boundaries):
            fits_df = self.fits.where(col("_task").between(start, end - 1))
            yield FitQueue(
                fits_df.withColumn("_task", col("_task") - start), end - start
            )


def schedule_fits(fits_df: DataFrame, keys: ColumnNames = SERIES_KEYS) -> FitQueue:
    """Schedule the fits of all architectures by descending cost to avoid stragglers.

    Tasks are assigned on this small table, so the wide training rows are read once and never sampled.
    """
    fits_df = checkpoint_dataframe(fits_df)
    n_fits, n_rows = fits_df.selectExpr("count(1)", "coalesce(sum(n_rows), 0)").first()
    max_tasks = max(
        task_count(fits_df.sparkSession, TRAINING_TASKS_PER_CORE),
        math.ceil(n_rows / ROWS_PER_TRAINING_TASK),
    )
    partitioned_df = fits_df.repartitionByRange(
        max(n_tasks := min(n_fits, max_tasks), 1), desc("cost"), *keys, MODEL_COL
    )
    return FitQueue(
        checkpoint_dataframe(
            partitioned_df.withColumn("_task", spark_partition_id()).drop("cost")
        ),
        n_tasks,
    )


def fit_networks(
    prepared_df: DataFrame,
    architectures: ColumnNames = ARCHITECTURES,
    settings: TrainingSettings = TrainingSettings(),
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Train each architecture on each series with samples in all three splits, returning one row per model."""
    return fit_queued_networks(
        prepared_df,
        schedule_fits(list_eligible_fits(prepared_df, architectures, keys), keys),
        settings,
        keys,
    )


def fit_queued_networks(
    prepared_df: DataFrame,
    queue: FitQueue,
    settings: TrainingSettings,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Train one model for each fit in ``queue``.

    Test rows never reach a training task. A fit depends only on its own rows and the seed, so a
    retried task produces the same model.
    """
    schema = build_output_schema(prepared_df, keys, MODEL_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def fit_series(table: pa.Table) -> pa.Table:
        architecture = table[MODEL_COL][0].as_py()
        rng = np.random.default_rng(settings.seed)
        early_stopping = EarlyStopping(architecture, settings)
        (train_inputs, train), (val_inputs, val) = _build_sequences(
            table, "train"
        ), _build_sequences(table, "val")
        weights = Weights.initial(architecture, len(FEATURES), rng)
        optimiser = Descent(weights, settings, rng)
        network = Network(weights)
        while not early_stopping.is_over:
            train_loss = optimiser.run_epoch(
                train_inputs, train["target"].to_numpy(), early_stopping.next_rate
            )
            val_errors = network.predict(val_inputs) - val["target"].to_numpy()
            early_stopping.record(weights, train_loss, np.mean(val_errors**2))
        key_values = table.select(keys).slice(0, 1).to_pylist()[0]
        return pa.Table.from_pylist(
            [key_values | early_stopping.model_row()], arrow_schema
        )

    train_val_df = prepared_df.where("split <> 'test'")
    train_val_df = train_val_df.select(
        *keys,
        DATE_COL,
        "split",
        "target",
        pack_columns(FEATURES, "float").alias("_features"),
    )
    fit_input_df = join_group_stats(train_val_df, queue.fits, keys, "n_rows").drop(
        "n_rows"
    )
    return (
        fit_input_df.repartitionById(max(queue.tasks, 1), "_task")
        .groupBy("_task", *keys, MODEL_COL)
        .applyInArrow(fit_series, schema)
    )


def loss_history(models_df: DataFrame, keys: ColumnNames = SERIES_KEYS) -> DataFrame:
    """Return one row per model and completed epoch, flagging the best epoch with ``is_best``."""
    return models_df.selectExpr(
        *map(quoted, keys), MODEL_COL, "inline(history)", "best_epoch", "epoch_limit"
    ).selectExpr(
        "* EXCEPT (best_epoch, epoch_limit)",
        "int(epoch = best_epoch) AS is_best",
        "epoch_limit",
    )


def _prepare_scoring_input(
    prepared_df: DataFrame, keys: ColumnNames
) -> tuple[DataFrame, StructType]:
    """Return the input DataFrame and output schema for the scoring tasks."""
    passthrough_cols = [*keys, DATE_COL, "split", "prev", "truth"]
    input_df = prepared_df.select(
        *passthrough_cols, pack_columns(FEATURES).alias("_features")
    )
    return input_df, build_output_schema(
        prepared_df,
        passthrough_cols,
        f"{MODEL_COL} STRING, params BIGINT, output DOUBLE",
    )


def _score(
    table: pa.Table, networks: list[SlidingNetwork], schema: pa.Schema
) -> pa.Table:
    predictions = [schema.empty_table()]
    for split in table["split"].unique().to_pylist():
        features, samples = _get_split_features(table, split)
        for network in networks:
            weights = network.weights
            metadata_cols = (
                pa.repeat(value, len(samples))
                for value in (weights.architecture, weights.n_trainable)
            )
            columns = [*samples.columns, *metadata_cols, network.predict(features)]
            predictions.append(pa.table(columns, schema=schema))
    return pa.concat_tables(predictions).combine_chunks()


def predict_networks(
    prepared_df: DataFrame, models_df: DataFrame, keys: ColumnNames = SERIES_KEYS
) -> DataFrame:
    """Predict the scaled ``output`` for every sample in ``prepared_df`` using each series' own models.

    If the input is already partitioned by series, as a stored prepared table is, only the models are shuffled.
    """
    input_df, schema = _prepare_scoring_input(prepared_df, keys)
    arrow_schema = to_arrow_schema(schema)
    partition_keys = get_partition_keys(keys)

    def score_series(series_rows: pa.Table, series_models: pa.Table) -> pa.Table:
        predictions = [arrow_schema.empty_table()]
        for model in series_models.to_struct_array() if len(series_models) else ():
            weights = Weights.from_tensors(
                model[MODEL_COL].as_py(),
                len(FEATURES),
                tensor_records(model["tensors"]),
            )
            model_input = (
                series_rows.filter(pc.equal(series_rows["fold"], model["fold"]))
                if "fold" in keys
                else series_rows
            )
            predictions.append(
                _score(
                    model_input,
                    [SlidingNetwork(weights, SEQUENCE_LENGTH)],
                    arrow_schema,
                )
            )
        return pa.concat_tables(predictions).combine_chunks()

    grouped_models = models_df.select(*keys, MODEL_COL, "tensors").groupBy(
        *partition_keys
    )
    return (
        input_df.groupBy(*partition_keys)
        .cogroup(grouped_models)
        .applyInArrow(score_series, schema)
    )


def predict_shared_networks(
    prepared_df: DataFrame,
    broadcast_weights: SharedNetworks,
    keys: ColumnNames = SERIES_KEYS,
) -> DataFrame:
    """Predict as in ``predict_networks``, using the same broadcast networks for all series."""
    input_df, schema = _prepare_scoring_input(prepared_df, keys)
    arrow_schema = to_arrow_schema(schema)
    networks = []

    def score_series(series_rows: pa.Table) -> pa.Table:
        # Build the networks once per task and reuse them across series.
        if not networks:
            restored_weights = (
                Weights.from_flat(name, len(FEATURES), flat)
                for name, flat in broadcast_weights.value.items()
            )
            networks.extend(
                SlidingNetwork(weights, SEQUENCE_LENGTH) for weights in restored_weights
            )
        return _score(series_rows, networks, arrow_schema)

    return input_df.groupBy(*keys).applyInArrow(score_series, schema)
