from collections import Counter

import pandas as pd
import pytest

import corpus_pipeline
from loadloom.sources.workspace import Workspace
from tests.failures import stopped_at
from tests.llm.corpus import (
    replace_random_words,
    edge_case_documents,
    generate_text,
    table,
)


def test_stages_consume_previous_output_and_resume_after_failure(
    spark, sample_dir, tmp_path
):
    with stopped_at("mix/"):
        corpus_pipeline.run(spark, sample_dir, str(tmp_path))
    workspace = Workspace(spark, str(tmp_path))
    receipt_before_resume = workspace.receipt("near_dedup")
    pieces = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).toPandas()
    assert workspace.receipt("near_dedup") == receipt_before_resume

    docs, labels = (
        pd.read_parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    filtered, exact_deduped, near_deduped, mixed = (
        workspace.read(name).toPandas() for name, _ in corpus_pipeline.STAGES[:-1]
    )
    for stage_input, stage_output in zip(
        (docs, filtered, exact_deduped, near_deduped),
        (filtered, exact_deduped, near_deduped, mixed),
    ):
        assert set(stage_output.itertuples(index=False)) < set(
            stage_input.itertuples(index=False)
        )
    retention_by_label = (
        labels.doc_id.isin(filtered.doc_id).groupby(labels.quality).mean()
    )
    assert retention_by_label[0] < 0.1 and retention_by_label[1] > 0.98
    assert sorted(exact_deduped.doc_id) == sorted(filtered.groupby("text").doc_id.max())
    assert (
        Counter(pieces.doc_id[pieces.start == 0]) == Counter(mixed.doc_id)
        and not mixed.doc_id.is_unique
    )


EDGE_CASE_ROWS = [
    *edge_case_documents(),
    (1, generate_text(1, 200), "a"),
    (2, replace_random_words(generate_text(1, 200), 1, seed=0), "b"),
]


@pytest.mark.parametrize(
    ("rows", "sizes"), [(EDGE_CASE_ROWS, [15, 11, 9]), ([], [0, 0, 0, 0, 0])]
)
def test_stages_preserve_schema_on_edge_cases_and_empty_input(
    spark, tmp_path, rows, sizes
):
    docs_df = table(spark, rows)
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    table(spark, [], "doc_id BIGINT, quality INT").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stage_dfs = [
        Workspace(spark, str(tmp_path / "out")).read(name)
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    assert [df.count() for df in stage_dfs[: len(sizes)]] == sizes
    assert stage_dfs[-1].where("start = 0").count() == stage_dfs[-2].count()
