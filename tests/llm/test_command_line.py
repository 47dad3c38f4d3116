import pandas as pd

from loadloom.llm.__main__ import main


def test_deduplicates_second_batch_against_existing_index(spark, tmp_path):
    for day, texts in enumerate([{1: "old"}, {2: "old", 3: "new"}]):
        (batch_dir := tmp_path / str(day)).mkdir()
        pd.DataFrame(texts.items(), columns=["doc_id", "text"]).to_parquet(
            batch_dir / "documents.parquet"
        )
        main(
            [
                "exact_copies",
                str(batch_dir),
                str(batch_dir / "result"),
                "--index",
                str(tmp_path / "index"),
            ]
        )
    assert pd.read_parquet(batch_dir / "result").set_index(
        "doc_id"
    ).keep_id.to_dict() == {2: 1, 3: 3}
