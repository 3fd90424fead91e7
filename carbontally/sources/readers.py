"""Batch and streaming readers for landed files that return exactly the columns of the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from carbontally.session import get_shuffle_partitions
from carbontally.sources.files import SharedPath
from carbontally.sources.row_ranges import BATCH_PART_COLUMN, RowRangeDataSource

_BATCH_BYTES_PER_TASK = 128 * 2**20


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(*[lit(None).cast(field.dataType).alias(field.name) for field in schema])
        .limit(0)
    )


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read a file or directory, failing the job on any record that does not match the schema."""
    return (
        spark.read.schema(schema)
        .format(file_format)
        .option("mode", "FAILFAST")
        .load(path)
        .select(*schema.names)
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a directory or a single file as a stream.

    Unless ``files_per_batch`` is set, micro-batches are limited by size so that each task gets a reasonable amount
    of a backlog.
    """
    if SharedPath(spark, path).is_file():
        # The file stream source requires a directory or a glob, so match the single file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    # Raise maxFileAge: by default Spark skips files modified more than a week before the newest file.
    reader = (
        spark.readStream.schema(schema)
        .format(file_format)
        .options(mode="FAILFAST", maxFileAge="36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger", get_shuffle_partitions(spark) * _BATCH_BYTES_PER_TASK
        )
    return reader.load(path).select(*schema.names)


def stream_rows(
    spark: SparkSession,
    path: str | SharedPath,
    schema: StructType,
    rows_per_batch: int,
    log_dir: str | SharedPath,
    max_parts: int = 1,
) -> DataFrame:
    """Stream a Parquet directory or file in micro-batches of at most ``rows_per_batch`` rows.

    ``log_dir`` stores the log of discovered files and must be kept with the stream's checkpoint. Use a
    processing-time trigger, since ``availableNow`` would stop the stream after its first batch.

    If ``max_parts`` is greater than 1, a long backlog is read up to that many batches at a time, identified by an
    added ``batch_part`` column. This is intended for consumers that commit each part separately.
    """
    if rows_per_batch < 1:
        raise ValueError("a batch must be allowed at least one row")
    spark.dataSource.register(RowRangeDataSource)
    scratch_dir = SharedPath(spark, log_dir).new_temporary_child("_copies")
    options = {
        "rows": rows_per_batch,
        "log": scratch_dir.parent.resolved(),
        "scratch": scratch_dir.resolved(),
    }
    if max_parts > 1:
        schema = StructType(
            [*schema.fields, StructField(BATCH_PART_COLUMN, LongType())]
        )
    reader = (
        spark.readStream.format(RowRangeDataSource.name())
        .schema(schema)
        .options(**options, parts=max_parts)
    )
    return reader.load(SharedPath(spark, path).resolved())
