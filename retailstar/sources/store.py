"""Table storage: Parquet folders under one root, with the load's write modes.

``refresh`` replaces a table (truncate and reload); ``append`` adds rows;
``insert_if_absent`` appends only rows whose key is not stored yet, so a
rerun adds nothing. Increments can be written into their own ``_batch_id``
partition, which makes a replayed increment overwrite exactly its own rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.operators.relational import insert_if_absent

BATCH_COLUMN = "_batch_id"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return fs.exists(p)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _hadoop_fs(spark, path)
    fs.mkdirs(p)


def list_status(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(name, modification time, length) of the entries directly under ``path``."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted((s.getPath().getName(), s.getModificationTime(), s.getLen()) for s in fs.listStatus(p))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, str, int]]:
    """(path, name, length) of the regular files directly under ``path``, empty ones included."""
    fs, p = _hadoop_fs(spark, path)
    return sorted((s.getPath().toString(), s.getPath().getName(), s.getLen()) for s in fs.listStatus(p) if s.isFile())


class TableStore:
    """Parquet tables stored as ``<root>/<name>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, f"{self.path(name)}/_SUCCESS") or \
            (path_exists(self.spark, self.path(name)) and bool(list_status(self.spark, self.path(name))))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def refresh(self, df: DataFrame, name: str, keep_if_empty: bool = False) -> DataFrame:
        """Replace the table's contents and return the stored table.

        With ``keep_if_empty``, an empty input leaves a stored table as it is,
        so a missing feed does not wipe a dimension.
        """
        if keep_if_empty and self.exists(name) and df.isEmpty():
            return self.read(name)
        df.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))

    def insert_if_absent(self, df: DataFrame, name: str, keys: Sequence[str] | str) -> DataFrame:
        """Append the rows whose key is not stored; returns the rows written."""
        new = insert_if_absent(df, self.read_or_none(name), keys)
        new.write.mode("append").parquet(self.path(name))
        return new

    def write_batch(self, df: DataFrame, name: str, batch_id: int, keys: Sequence[str] | str) -> None:
        """Write one increment into partition ``_batch_id = batch_id``.

        Only keys stored by *earlier* increments count as present, so
        replaying an increment overwrites its own partition with the same rows
        instead of erasing them.
        """
        keys = [keys] if isinstance(keys, str) else list(keys)
        stored = self.read_or_none(name)
        if stored is not None:
            stored = stored.filter(F.col(BATCH_COLUMN) < batch_id)
        new = insert_if_absent(df, stored, keys)
        if BATCH_COLUMN in new.columns:
            new = new.drop(BATCH_COLUMN)
        # The partition folder is written on its own, so overwriting it never
        # touches the partitions it was computed from.
        new.write.mode("overwrite").parquet(f"{self.path(name)}/{BATCH_COLUMN}={batch_id}")

    def write_partition(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Write an increment's rows into partition ``_batch_id = batch_id`` and return them as stored.

        A replayed increment overwrites its own rows and touches no others.
        """
        path = f"{self.path(name)}/{BATCH_COLUMN}={batch_id}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
