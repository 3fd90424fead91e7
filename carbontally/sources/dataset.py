"""Readers for a data directory that stores each table as ``<name>.parquet``.

Each path is a Parquet file, a directory of Parquet files, or the output of the job that maintains the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carbontally.schemas import ORGANIZATIONS, TABLES
from carbontally.sources.files import SharedPath
from carbontally.sources.portions import AppendTable
from carbontally.sources.readers import read_files, stream_files
from carbontally.sources.totals_table import TotalsTable
from carbontally.sources.versions import VersionedDirectory

REGISTRY_TABLE = "organizations"

# Table and column names (in schema order) that the application database uses for the three main tables.
APPLICATION_VIEWS = {
    "organizations": ("Organization", ["id", "name", "createdAt"]),
    "emissions": ("Emission", ["id", "organizationId", "timestamp", "value"]),
    "stored_totals": (
        "AggregatedEmission",
        ["organizationId", "month", "totalEmissions"],
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_registry(spark: SparkSession, path: str | SharedPath) -> DataFrame:
    """Read the latest registry version published to ``path``, falling back to plain Parquet files."""
    version = VersionedDirectory(spark, path).current()
    return read_files(
        spark, str(version / REGISTRY_TABLE if version else path), ORGANIZATIONS
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`carbontally.schemas.TABLES`."""
    path = get_table_path(data_dir, name)
    if name == REGISTRY_TABLE:
        return read_registry(spark, path)
    if name == "stored_totals" and VersionedDirectory(spark, path).current():
        return TotalsTable(spark, path).read()
    append_table = AppendTable(spark, path, TABLES[name])
    return (
        append_table.read()
        if append_table.ranges()
        else read_files(spark, path, TABLES[name])
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an append-only table as a file stream."""
    return stream_files(
        spark,
        get_table_path(data_dir, name),
        TABLES[name],
        files_per_batch=files_per_batch,
    )


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table in the directory as a temp view, along with its :data:`APPLICATION_VIEWS` alias, if any."""
    for name in TABLES:
        if SharedPath(spark, get_table_path(data_dir, name)).exists():
            df = read_table(spark, data_dir, name)
            df.createOrReplaceTempView(name)
            if name in APPLICATION_VIEWS:
                view_name, columns = APPLICATION_VIEWS[name]
                df.toDF(*columns).createOrReplaceTempView(view_name)
