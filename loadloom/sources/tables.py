"""Read and write Parquet and CSV tables with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructType

from loadloom.columns import ColumnNames
from loadloom.functions.sql_text import quoted
from loadloom.sources.folders import Folder
from loadloom.sources.schemas import INPUT_SCHEMAS

# An empty field is null regardless of nullValue. Setting it to an unused value preserves a quoted "" as a string.
_READ_OPTIONS = {
    "csv": {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "escape": '"',
        "nullValue": "\0",
    }
}
_WRITE_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
}


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, so that downstream operators need not handle NaN."""
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(field.name)}, NULL) AS {quoted(field.name)}"
                if isinstance(field.dataType, DoubleType)
                else quoted(field.name)
            )
            for field in df.schema
        )
    )


def read_table(
    spark: SparkSession,
    path: str | list[str],
    schema: StructType | str,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table. A CSV file needs a header that matches the schema, and may start with a byte-order mark."""
    return spark.read.load(
        path, file_format, schema, **_READ_OPTIONS.get(file_format, {})
    )


def write_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: ColumnNames = (),
) -> None:
    """Write a table, with a header for CSV. Fail rather than overwrite if the path exists."""
    df.write.save(
        path,
        file_format,
        "errorifexists",
        list(partition_by),
        **_WRITE_OPTIONS.get(file_format, {}),
    )


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema, replacing NaN with null."""
    return nan_to_null(
        read_table(spark, input_path(data_dir, table_name), INPUT_SCHEMAS[table_name])
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``path``, ``length`` and ``modified_ms`` of the data files at or under a path without opening them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(path))
    )
    files_df = files_df.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS modified_ms"
    )
    # Coalesce, or Spark would run as many tasks as a full scan of the files needs.
    return files_df.coalesce(spark.sparkContext.defaultParallelism)


def fingerprint_files(spark: SparkSession, path: str) -> dict:
    """Compute a fingerprint that changes whenever a data file at or under ``path`` is added, removed or rewritten."""
    folder = Folder(spark, path)
    if not folder.exists():
        raise FileNotFoundError(f"{folder.path} does not exist")
    totals_df = list_files(spark, path).selectExpr(
        "count(1) AS files",
        "sum(length) AS bytes",
        "bit_xor(xxhash64(path, length, modified_ms)) AS listing",
    )
    return {"path": folder.uri} | totals_df.first().asDict()


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read an input table as a streaming file source."""
    path = input_path(data_dir, table_name)
    if not Folder(spark, path).is_folder():
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = input_path(data_dir, "{" + table_name + "}")
    reader = spark.readStream.schema(INPUT_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nan_to_null(reader.parquet(path))


def validate_inputs(spark: SparkSession, data_dir: str, *table_names: str) -> None:
    """Fail fast if an input table is missing, or if a declared column is missing or has the wrong type."""
    errors = []
    for table_name in table_names:
        path = input_path(data_dir, table_name)
        if not Folder(spark, path).exists():
            errors.append(f"{path} does not exist")
            continue
        actual_types = dict(spark.read.parquet(path).dtypes)
        for field in StructType.fromDDL(INPUT_SCHEMAS[table_name]):
            expected_type = field.dataType.simpleString()
            if actual_types.get(field.name) != expected_type:
                errors.append(
                    f"{table_name}.{field.name} must be {expected_type}, but is {actual_types.get(field.name, 'absent')}"
                )
    if errors:
        raise ValueError("; ".join(errors))
