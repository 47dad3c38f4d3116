"""Parquet directories bucketed by key, so that joins and aggregations on that key avoid a shuffle.

Spark reads bucketing metadata only from the catalog, so a temporary table is registered over the directory while
it is written or opened. The table is external, so dropping it does not delete the files.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loadloom.columns import ColumnNames
from loadloom.functions.sql_text import quoted, format_string_literals
from loadloom.sources.folders import Folder

# Scaled values repeat only within a series. Compression exploits that, but file-wide dictionary encoding hides it.
_WRITE_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"spark_catalog.default.loadloom_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class BucketSpec(NamedTuple):
    """A layout of ``count`` buckets hashed on ``keys``, with each file sorted by those keys."""

    keys: ColumnNames
    count: int

    @classmethod
    def like_shuffles(
        cls, spark: SparkSession, keys: ColumnNames, num_tasks: int = 1
    ) -> BucketSpec:
        """Return a spec with one bucket per shuffle partition, rounded up to a multiple of ``num_tasks``.

        Data already hash-partitioned by ``keys`` across that many tasks then produces one file per bucket.
        """
        num_buckets = (
            math.ceil(int(spark.conf.get("spark.sql.shuffle.partitions")) / num_tasks)
            * num_tasks
        )
        return cls(
            keys,
            min(
                num_buckets,
                int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            ),
        )

    def write(self, df: DataFrame, path: str, partition_by: ColumnNames = ()) -> None:
        """Write ``df`` as bucketed Parquet without a shuffle. Raise ``FileExistsError`` if the path exists."""
        folder = Folder(df.sparkSession, path)
        if folder.exists():
            raise FileExistsError(folder.path)
        with _temporary_table(df.sparkSession) as table_name:
            writer = (
                df.write.options(**_WRITE_OPTIONS)
                .bucketBy(self.count, *self.keys)
                .sortBy(*self.keys)
            )
            writer.saveAsTable(
                table_name,
                "parquet",
                "errorifexists",
                list(partition_by),
                path=folder.uri,
            )

    def read(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: ColumnNames = (),
    ) -> DataFrame:
        """Read a directory that was written with this bucket spec, by any session."""
        columns_ddl = ", ".join(
            f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
        )
        partition_ddl = (
            f"PARTITIONED BY ({quoted(*partition_by)})" if partition_by else ""
        )
        bucket_ddl = f"CLUSTERED BY ({quoted(*self.keys)}) SORTED BY ({quoted(*self.keys)}) INTO {self.count} BUCKETS"
        # Partitions must be discovered by listing the directory, since the table is dropped before the rows are read.
        ddl_session = spark.newSession()
        ddl_session.conf.set("spark.sql.hive.manageFilesourcePartitions", "false")
        with _temporary_table(spark) as table_name:
            location = format_string_literals(Folder(spark, path).uri)
            ddl_session.sql(
                f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {partition_ddl} {bucket_ddl} LOCATION {location}"
            )
            return spark.table(table_name)
