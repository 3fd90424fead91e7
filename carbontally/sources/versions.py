"""Versioned directories whose contents are replaced atomically."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from carbontally.sources.files import SharedPath

_VERSION_PREFIX = "version="


class VersionedDirectory:
    """A directory of immutable ``version=<n>`` subdirectories. The highest is current, and none is ever deleted."""

    def __init__(self, spark: SparkSession, path: str | SharedPath):
        self.spark = spark
        self.path = SharedPath(spark, path)

    def names(self) -> list[str]:
        """List the version directory names, oldest first."""
        return [
            f"{_VERSION_PREFIX}{number}"
            for number in self.path.children(_VERSION_PREFIX)
        ]

    def next_number(self) -> int:
        return max(map(int, self.path.children(_VERSION_PREFIX)), default=-1) + 1

    def current(self) -> SharedPath | None:
        names = self.names()
        return self.path / names[-1] if names else None

    def publish(self, write_fn: Callable[[SharedPath], None]) -> SharedPath:
        """Write a new version with ``write_fn``. The version becomes current only if the write succeeds."""
        name = f"{_VERSION_PREFIX}{self.next_number():08d}"
        with self.path.new_child(name) as staging_dir:
            write_fn(staging_dir)
        return self.path / name

    def publish_rows(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame as a new version in Parquet and read it back."""
        return self._read_back(
            df, self.publish(lambda staging_dir: df.write.parquet(str(staging_dir)))
        )

    def publish_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish several tables as one atomic version, each in a subdirectory named after it, and read them back."""

        def write_tables(staging_dir: SharedPath) -> None:
            for name, df in tables.items():
                df.write.parquet(str(staging_dir / name))

        version_dir = self.publish(write_tables)
        return {
            name: self._read_back(df, version_dir / name) for name, df in tables.items()
        }

    def _read_back(self, df: DataFrame, table_dir: SharedPath) -> DataFrame:
        return self.spark.read.schema(df.schema).parquet(str(table_dir))
