"""Tests for reading the dataset from plain CSV files. All files, including the malformed ones, are synthetic."""

import pytest

from loadloom.operators import skew
from loadloom.sources import load_csv
from loadloom.sources.csv_folder import open_folder
from tests.compare import collect_sorted
from tests.odd_tables import load_files
from tests.test_parsers_on_mutated_text import generate_mutations

FILES = {
    "2_20_1.csv": "Datetime,A_MW\n2018-03-09 05:00:00,1\n2018-03-09 06:00:00,2\n2018-03-10 00:00:00,3\nnonsense",
    "2/20/10.csv": "﻿Datetime,A_MW\r\n2018-03-09 06:00:00,NA\r\n2018-03-10 00:00:00,4\r\n2018-03-10 00:00:00,4",
    "2_21_2.csv": "Datetime,A_MW\n2018-03-09 06:00:00,8\n2019-01-01 00:00:00,9\n",
    "2_20_3.csv": "",
    "2_20_99.csv": "Datetime,A_KW\n2018-03-09 05:00:00,7",
    "notes.txt": "Datetime,A_MW\n2018-03-09 05:00:00,7",
}


def assert_matches_whole_file_read(spark, folder, texts: list[str], split_bytes: int):
    """Assert that reading in input splits matches whole-file parsing, and return the split summary."""
    for file_id, text in enumerate(texts):
        (folder / f"1_2_{file_id}.csv").write_bytes(text.encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    expected_df = load_csv.parse_lines(
        spark.createDataFrame(enumerate(texts), "file_id BIGINT, csv_text STRING")
    )
    with open_folder(session, str(folder)) as files:
        assert collect_sorted(files.lines(), *expected_df.columns) == collect_sorted(
            expected_df
        )
        assert collect_sorted(
            files.readings(), "file_id", "ts", "load_mw"
        ) == collect_sorted(load_csv.filter_valid_readings(expected_df))
        return files.splits.toPandas()


@pytest.mark.parametrize("broadcast_splits", [skew.BROADCAST_GROUPS, 2])
def test_large_file_split_across_tasks_preserves_rejects_and_line_numbers(
    spark, tmp_path, monkeypatch, broadcast_splits
):
    monkeypatch.setattr(skew, "BROADCAST_GROUPS", broadcast_splits)
    small_files = [
        file["csv_text"]
        for file in load_files()
        if file["csv_text"] not in (None, "\ufeff")
    ]
    header, _, body = small_files[0].partition("\n")
    large_files = [
        f"{header}\n{body * 100}2018-03-09 05:00:00,1\r",
        f"Datetime,A_KW\n{body * 30}",
        f"Datetime,A_MW\n{'é' * 9000}\n{body}\r",
    ]
    splits = assert_matches_whole_file_read(
        spark,
        tmp_path,
        [*large_files, *small_files, "Datetime,A_MW\r", "\n"],
        split_bytes=6000,
    )
    assert splits[splits.file_id == 0].task.nunique() >= 8


def test_mutated_files_match_whole_file_read(spark, tmp_path):
    texts = generate_mutations(
        "\ufeffDatetime,_MW\r\n2016-02-29 23:50:50,1\r\n", "\r\n\ufeff ", 500
    )
    assert_matches_whole_file_read(spark, tmp_path, texts, split_bytes=4000)


def test_files_are_read_once_and_readings_are_not_shuffled(spark, tmp_path, capsys):
    (tmp_path / "2_20_1.csv").write_text(FILES["2_20_1.csv"])
    with open_folder(spark, str(tmp_path)) as files:
        readings_df = files.readings()
        rejects_df = load_csv.rejects(files.lines())
        assert (readings_df.count(), rejects_df.count()) == (3, 1)
        assert readings_df.inputFiles() == rejects_df.inputFiles() == []
        readings_df.explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out
