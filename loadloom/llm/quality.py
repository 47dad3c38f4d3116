"""Document quality classification using boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, crc32

from loadloom.llm.batches import pack, unpack
from loadloom.llm.boosted_trees import BoostedTrees, BoostingConfig, fit_trees
from loadloom.llm.rows import sample_by_hash, text_or_empty
from loadloom.llm.text_statistics import STATISTICS, text_statistics


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of IDs excluded from training. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 50_000,
    settings: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Train a model to predict ``labels`` (``doc_id``, ``quality`` 0 or 1) using only the ``text`` of ``docs``.

    The trees are fitted on the text statistics of a hash-based sample of at most ``sample_rows`` labelled IDs outside
    the holdout set. No text is shuffled, and the model is independent of row order and partitioning.

    Null IDs, null labels and labels without a document are ignored. Multiple labels for an ID are averaged, and
    documents are deduplicated by ID. If there are no labelled documents, every score is 0.5.
    """
    train_labels = labels.select("doc_id", "quality").dropna().filter(~is_held_out())
    sample = sample_by_hash(
        train_labels.groupBy("doc_id").agg(avg("quality").alias("label")),
        "doc_id",
        sample_rows,
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed_features = pack(
                text_statistics(batch["text"]).ravel(),
                np.arange(len(batch) + 1) * len(STATISTICS),
            )
            yield batch.drop_columns("text").append_column("values", packed_features)

    train_docs = docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    ).join(broadcast(sample), "doc_id")
    features = train_docs.mapInArrow(
        extract_features, "doc_id BIGINT, label DOUBLE, values BINARY"
    )
    train_table = (
        features.groupBy("doc_id", "label")
        .agg(F.min("values").alias("values"))
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = unpack(train_table["values"], np.float64)[0].reshape(
        -1, len(STATISTICS)
    )
    return fit_trees(feature_matrix, train_table["label"].to_numpy(), settings)


def quality_score(model: BoostedTrees, text_col: str = "text") -> Column:
    """Return the predicted probability that the full text is high quality. Null is scored as an empty string."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(text_statistics(texts)))

    return score(text_or_empty(text_col))


def score_documents(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row, including nulls and duplicates.

    ``predicted`` is 1 if the score is at least ``threshold``, and 0 otherwise. Empty input returns no rows.
    Other columns are ignored, regardless of their names.
    """
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: BoostedTrees, threshold: float = 0.5
) -> DataFrame:
    """Filter ``docs`` to rows scoring at least ``threshold``, preserving all columns. Requires no shuffle."""
    return docs.filter(quality_score(model) >= threshold)
