"""Path utilities for Hadoop file systems with atomic directory renames, which Spark checkpoints also require."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str | SharedPath):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> SharedPath:
        return SharedPath(self.spark, self._text.rpartition("/")[0])

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def _hadoop(self):
        path = self._java("org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        fs, path = self._hadoop()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._hadoop()
        return fs.isFile(path)

    def resolved(self) -> str:
        """Return the fully qualified URI, resolved through any mount table. The path must exist."""
        fs, path = self._hadoop()
        return fs.resolvePath(path).toString()

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree."""
        fs, path = self._hadoop()
        return fs.getContentSummary(path).getLength()

    def make_folder(self) -> SharedPath:
        fs, path = self._hadoop()
        fs.mkdirs(path)
        return self

    def children(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``, with the prefix removed."""
        fs, path = self._hadoop()
        if not fs.exists(path):
            return []
        # Concatenate in the JVM, because one Py4J call per entry would be slow for thousands of entries.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            fs.listStatus(path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (line.rpartition("/")[2] for line in listing.splitlines())
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def read_text(self) -> str:
        fs, path = self._hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        fs, path = self._hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def new_temporary_child(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = (self / f"{prefix}-{uuid.uuid4().hex}").make_folder()
        fs, path = temp_dir._hadoop()
        fs.deleteOnExit(path)
        return temp_dir

    @contextmanager
    def working_child(self, prefix: str) -> Iterator[SharedPath]:
        """Yield a new, uniquely named subdirectory and delete it when the block exits."""
        temp_dir = (self / f"{prefix}-{uuid.uuid4().hex}").make_folder()
        try:
            yield temp_dir
        finally:
            fs, path = temp_dir._hadoop()
            fs.delete(path, True)

    @contextmanager
    def new_child(self, name: str) -> Iterator[SharedPath]:
        """Yield a hidden staging path and atomically rename it to the child ``name`` if the block succeeds.

        Readers never see a partial write. On failure, only the staging path is deleted.
        """
        staging_dir = (self / "_drafts").make_folder() / uuid.uuid4().hex
        fs, staging_path = staging_dir._hadoop()
        try:
            yield staging_dir
            _, final_path = (self / name)._hadoop()
            if fs.exists(final_path) or not fs.rename(staging_path, final_path):
                raise FileExistsError(
                    f"could not publish {self / name}: another job is writing to {self}"
                )
        except BaseException:
            fs.delete(staging_path, True)
            raise

    @contextmanager
    def new_children(
        self, names: Sequence[str], on_publish: Callable[[], None]
    ) -> Iterator[SharedPath]:
        """Yield a hidden staging path and publish its subdirectories as the children ``names`` on success.

        Each is renamed atomically, in the order given, and ``on_publish`` is called after each rename. Any that
        were not written are published as empty directories.
        """
        with (self / "_drafts").working_child("children") as temp_dir:
            staging_dir = temp_dir / "draft"
            yield staging_dir
            (fs, _), to_hadoop_path = self._hadoop(), self._java(
                "org.apache.hadoop.fs.Path"
            )
            exists = fs.exists
            rename = fs.rename
            staged_names = set(staging_dir.children())
            for name in names:
                source = (
                    staging_dir / name
                    if name in staged_names
                    else (staging_dir / name).make_folder()
                )
                final_path = to_hadoop_path(str(self / name))
                if exists(final_path) or not rename(
                    to_hadoop_path(str(source)), final_path
                ):
                    raise FileExistsError(
                        f"could not publish {self / name}: another job is writing to {self}"
                    )
                on_publish()
