"""File operations using the Hadoop FileSystem API, which supports the same storage as Spark."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class FileStore:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._store = self._path(root).getFileSystem(self._conf)
        self.root: str = self._store.makeQualified(self._path(root)).toString()

    def _class(self, name: str) -> JavaObject:
        return getattr(self._jvm, name)

    def exists(self, folder: str) -> bool:
        """Return whether ``folder`` exists."""
        return self._store.exists(self._path(folder))

    def make(self, folder: str) -> None:
        """Create ``folder`` if it does not exist."""
        self._store.mkdirs(self._path(folder))

    def mark(self, folder: str, marker: str) -> None:
        """Create an empty file named ``marker`` in ``folder``."""
        self._store.createNewFile(self._path(f"{folder}/{marker}"))

    def post(self, folder: str, text: str) -> None:
        """Atomically write ``text`` to a uniquely named file in ``folder``."""
        file_name = uuid4().hex
        temp_path = self._path(f"{folder}/_{file_name}")
        stream = self._store.create(temp_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._store.rename(temp_path, self._path(f"{folder}/{file_name}")):
            raise OSError(f"could not add a file to {folder}")

    def marked(self, marker: str) -> list[str]:
        """List the root's immediate subfolders that contain a file named ``marker``."""
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.root)
        statuses = self._store.globStatus(self._path(f"{escaped_root}/*/{marker}"))
        return sorted(status.getPath().getParent().toString() for status in statuses)

    def make_temporary(self, prefix: str) -> str:
        """Create a unique temporary folder under the root, deleted when the application exits."""
        folder = f"{self.root}/{prefix}-{uuid4().hex}"
        self.make(folder)
        self._store.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a unique temporary folder under the root, deleted when the context exits."""
        folder = self.make_temporary(prefix)
        try:
            yield folder
        finally:
            self._store.delete(self._path(folder), True)

    def child_names(self, folder: str) -> list[str]:
        """List non-hidden entry names in ``folder``, or return an empty list if it is missing."""
        if not self.exists(folder):
            return []
        statuses = self._store.listStatus(self._path(folder))
        names = (status.getPath().getName() for status in statuses)
        return [name for name in names if _is_visible(name)]

    def parquet_layout(self, folder: str) -> str | None:
        """Return the footer schema of one Parquet file as text, or None if ``folder`` has none."""
        statuses = self._store.listStatusIterator(self._path(folder))
        while statuses.hasNext():
            status = statuses.next()
            if _is_visible(status.getPath().getName()):
                return self._footer_schema(status)
        return None

    @cached_property
    def _parquet_options(self) -> JavaObject:
        return (
            self._class("org.apache.parquet.HadoopReadOptions")
            .builder(self._conf)
            .build()
        )

    def _footer_schema(self, status: JavaObject) -> str:
        input_file_cls = self._class("org.apache.parquet.hadoop.util.HadoopInputFile")
        reader_cls = self._class("org.apache.parquet.hadoop.ParquetFileReader")
        reader = reader_cls.open(
            input_file_cls.fromStatus(status, self._conf), self._parquet_options
        )
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()


def list_files(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """List the non-empty files under a table's data folder, using the ``cold_objects`` schema.

    File contents are not read. The URI scheme is stripped from both ``scheme:/`` and
    ``scheme://`` paths.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    return files_df.select(
        F.regexp_replace("path", r"\A[\w+.-]+:(//)?", "").alias("object_path"),
        F.lit(table_name).alias("table_name"),
        F.lit(True).alias("is_file"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def _is_visible(name: str) -> bool:
    return not name.startswith(("_", "."))
