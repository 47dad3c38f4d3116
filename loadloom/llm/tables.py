"""Read corpus tables and materialize intermediate tables to shared storage, where they survive executor loss."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from loadloom.session import default_settings, get_checkpoint_dir
from loadloom.sources.tables import input_path, read_table

# Shuffle files only waste disk space once a table is written. Small Arrow batches limit Python worker memory.
_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(15 << 20),
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the input directory with all of its columns."""
    return spark.read.parquet(input_path(data_dir, name))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to every executor."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Unlike a checkpoint, this allows column pruning on later reads."""
    path = new_scratch_path(df.sparkSession, "table")
    with default_settings(df.sparkSession, _MATERIALIZE_CONF):
        df.write.parquet(path, compression="zstd")
    return read_table(df.sparkSession, path, df.schema)


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique ``serial`` ID that distinguishes duplicate rows and is stable across retries."""
    return materialize(df.withColumn("serial", monotonically_increasing_id()))
