"""Tests for table I/O, stages, versioned tables, and the rejects and reports of the ingest jobs."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import AnalysisException
from loadloom.sources.tables import read_table, write_table
from loadloom.sources.workspace import Workspace
from tests.compare import collect_sorted


def test_reads_csv_with_byte_order_mark(spark, tmp_path):
    (tmp_path / "days.csv").write_text(
        "cal_date,tavg\n2018-01-02,1.5\n2018-01-03,\n", encoding="utf-8-sig"
    )
    daily_df = read_table(
        spark, str(tmp_path / "days.csv"), "cal_date DATE, tavg DOUBLE", "csv"
    )
    assert collect_sorted(daily_df) == [
        (date(2018, 1, 2), 1.5),
        (date(2018, 1, 3), None),
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_stage_round_trip_preserves_schema_and_rows(spark, tmp_path, file_format):
    rows = [
        ("1", ' a,"b" ', 0.1 + 0.2, date(1500, 3, 1)),
        ("b", "", 1e-310, None),
        ("b", None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "part STRING, text STRING, number DOUBLE, day DATE"
    )
    stored_df = Workspace(spark, str(tmp_path)).store(
        "stage", df, file_format, partition_by=["part"]
    )
    assert stored_df.dtypes == df.dtypes and collect_sorted(
        stored_df
    ) == collect_sorted(df)


def test_existing_output_is_not_overwritten(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_table(spark.range(1), str(tmp_path))
    workspace = Workspace(spark, str(tmp_path))
    workspace.write("stage", spark.range(2))
    assert (
        workspace.store(
            "stage", lambda: pytest.fail("a finished stage was built again")
        ).count()
        == 2
    )


def get_input_stages(df) -> set[str]:
    return {path.split("/")[-4] for path in df.inputFiles()}
