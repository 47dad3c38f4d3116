import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from loadloom.llm import queries
from loadloom.llm.boosted_trees import BoostingConfig, fit_trees
from loadloom.llm.quality import drop_low_quality, fit_quality_model, score_documents
from loadloom.llm.text_statistics import STATISTICS, text_statistics
from tests.compare import collect_sorted
from tests.llm.corpus import edge_case_documents, generate_text, table

LABEL_SCHEMA = "doc_id BIGINT, quality INT"

# Synthetic test data: every fourth document is low quality.
ROWS = [
    (
        key,
        (
            generate_text(key, 80)
            if key % 4
            else generate_text(key, 80).upper().replace(" ", "!! ")
        ),
        "a",
    )
    for key in range(120)
]


def held_out(doc_id) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_text_statistics_match_known_values_regardless_of_batch():
    text = "Aa aa aa.\n\n b1 b1\nb1 b1"
    single_stats = text_statistics(pa.array([text]))
    batch_stats = text_statistics(pa.array(["skip", "", "b1", text, " \n"])[1:])
    expected = {
        "bytes": 23,
        "words": 7,
        "digit_share": 4 / 23,
        "repeated_word_share": 3 / 7,
        "top_word_share": 4 / 7,
    }
    expected |= {
        "doubled_word_share": 3 / 6,
        "top_pair_share": 3 / 6,
        "repeated_line_share": 1 / 3,
    }
    assert {
        name: single_stats[0, STATISTICS.index(name)] for name in expected
    } == pytest.approx(expected)
    assert (batch_stats[2] == single_stats[0]).all() and not batch_stats[0].any()


def test_trees_learn_feature_interaction_and_predictions_match_manual_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = 1.0 * (features[:, 0] * features[:, 1] > 0.1)
    model = fit_trees(features[:2000], labels[:2000])
    assert np.mean((model.predict(features[2000:]) >= 0.5) == labels[2000:]) > 0.95
    for row in features[:20]:
        margin = model.prior
        for feature, threshold, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > threshold[node] else 1)
            margin += leaf[node - len(feature)]
        assert model.predict(row[None])[0] == pytest.approx(1 / (1 + np.exp(-margin)))


def test_split_gains_match_exhaustive_search():
    rng = np.random.default_rng(1)
    features = rng.integers(12, size=(900, 5)).astype(float)
    labels = 1.0 * (features @ [1, -0.7, 0.5, 0, 0] + rng.normal(0, 4, 900) > 5)
    model = fit_trees(features, labels, BoostingConfig(trees=1, depth=2))
    prior_prob = 1 / (1 + np.exp(-model.prior))
    right_mask = features[:, model.feature[0, 0]] > model.threshold[0, 0]

    def compute_split_gain(mask, feature, threshold):
        sides = mask & (features[:, feature] <= threshold), mask & (
            features[:, feature] > threshold
        )
        gains = [
            np.sum(labels[side] - prior_prob) ** 2
            / (side.sum() * prior_prob * (1 - prior_prob) + 1)
            for side in sides
        ]
        return sum(gains) * (min(side.sum() for side in sides) >= 3)

    for node, mask in enumerate([np.ones(900, bool), ~right_mask, right_mask]):
        best_gain = max(
            compute_split_gain(mask, feature, threshold)
            for feature in range(5)
            for threshold in range(12)
        )
        assert compute_split_gain(
            mask, model.feature[0, node], model.threshold[0, node]
        ) == pytest.approx(best_gain)


def test_job_is_accurate_on_held_out_documents(spark, sample_dir):
    scores_pdf = queries.quality_scores(spark, sample_dir).toPandas()
    assert (
        list(scores_pdf.held_out) == list(map(held_out, scores_pdf.doc_id))
        and scores_pdf.score.between(0, 1).all()
    )
    holdout_pdf = scores_pdf[scores_pdf.held_out].merge(
        pd.read_parquet(f"{sample_dir}/labels.parquet")
    )
    assert (
        (holdout_pdf.predicted == holdout_pdf.quality)
        .groupby(holdout_pdf.quality)
        .mean()
        > 0.85
    ).all()


def test_model_depends_only_on_training_split_texts_and_labels(spark):
    labels = [(key, int(key % 4 > 0)) for key in range(120)]
    corrupted_labels = [
        (key, 1 - label if held_out(key) else label) for key, label in labels
    ]
    corrupted_labels += [*corrupted_labels[:9], (None, 0), (1, None), (5000, 0)]
    other_source_rows = [(key, text, "other") for key, text, _ in ROWS[::-1]]
    model = fit_quality_model(table(spark, ROWS), table(spark, labels, LABEL_SCHEMA))
    perturbed_model = fit_quality_model(
        table(spark, other_source_rows * 2),
        table(spark, corrupted_labels, LABEL_SCHEMA),
    )
    assert (model.leaf == perturbed_model.leaf).all() and (
        model.threshold == perturbed_model.threshold
    ).all()

    docs_df = table(spark, ROWS)
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and collect_sorted(
        filtered_df, "doc_id"
    ) == [(key,) for key, label in labels if label]
    edge_case_scores = score_documents(
        table(spark, edge_case_documents()), model
    ).collect()
    assert len(edge_case_scores) == len(edge_case_documents())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in edge_case_scores
    )
    assert all(row.held_out == held_out(row.doc_id) for row in edge_case_scores)


def test_training_sample_size_is_bounded(spark):
    labels_df = table(spark, [(key, 1) for key in range(120)], LABEL_SCHEMA)
    model = fit_quality_model(
        table(spark, ROWS), labels_df, sample_rows=9, settings=BoostingConfig(trees=1)
    )
    assert model.prior == pytest.approx(np.log(10))


def test_scores_default_to_one_half_without_labels(spark):
    model = fit_quality_model(table(spark, ROWS), table(spark, [], LABEL_SCHEMA))
    assert (
        collect_sorted(
            score_documents(table(spark, ROWS[:2]), model), "score", "predicted"
        )
        == [(0.5, 1)] * 2
    )
    assert score_documents(table(spark, []), model).isEmpty()
