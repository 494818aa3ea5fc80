"""Helpers shared by the corpus operators: tables, stored results, numbering, components."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.session import scratch_path

#: A word: a run of characters outside space and the controls 0x09-0x0D.
WORD = r"[^\x20\x09-\x0D]+"
ROW_GROUP_BYTES = 16 << 20
#: Bytes of rows that Python steps get at once. Spark's own limit lets every task hold tens of MB of texts, several times over.
BATCH_BYTES = 2 << 20
BATCH_LIMIT = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Has Spark remove a query's shuffle files when the query ends, not when the driver happens to collect its garbage.
REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder, for a session whose Python steps take batches of at most ``BATCH_BYTES``."""
    spark.conf.set(BATCH_LIMIT, BATCH_BYTES)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return it as written. A task buffers one small row group, also of long texts.

    What was shuffled for it is removed at once, as later steps read the written table.
    """
    conf = df.sparkSession.conf
    before = conf.get(REMOVE_SHUFFLES)
    conf.set(REMOVE_SHUFFLES, "true")
    try:
        df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    finally:
        conf.set(REMOVE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return the written table.

    Cuts the lineage: later steps read the files, also after an executor is lost.
    """
    return written(df, scratch_path(df.sparkSession, label))


class Workspace:
    """Stores tables like :func:`stored`, and removes them by label or, at the end of a ``with`` block, all.

    Results that outlive the block have to be stored elsewhere before it ends.
    """

    def __init__(self, spark: SparkSession):
        self.spark, self.folder = spark, scratch_path(spark, "work")

    def __call__(self, df: DataFrame, label: str) -> DataFrame:
        return written(df, f"{self.folder}/{label}/{uuid4().hex[:12]}")

    def drop(self, label: str = "") -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{label}".rstrip("/"))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        self.drop()


def salts(spark: SparkSession) -> int:
    """How many buckets a hot group is split into: as many as a shuffle has partitions."""
    return max(16, int(spark.conf.get("spark.sql.shuffle.partitions")))


def positions(df: DataFrame, group: Sequence[str], bucket: Sequence[str], order: Sequence[str | Column],
              name: str) -> DataFrame:
    """Add ``name``: 0-based gapless positions in each group, bucket after bucket.

    ``bucket`` splits every group into parts small enough for one task; only the
    parts' row counts meet in one place. Group and bucket columns must not be
    null. ``df`` is read twice, so pass a stored or cheap input.
    """
    keys = [*group, *bucket]
    before = Window.partitionBy(*group).orderBy(*bucket).rowsBetween(Window.unboundedPreceding, -1)
    starts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")) \
        .select(*keys, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.join(starts, keys).withColumn(name, (F.col("_start") + inside - 1).cast("long")).drop("_start")


def components(links: DataFrame, label: str = "components") -> DataFrame:
    """Connected components of ``links`` (columns a, b): rows (node, component), the smallest node.

    Alternates two steps until every node points at one root: every node hands its larger
    neighbours, then its smaller ones, to the smallest node it knows. Minima are
    aggregated on the map side and joined back, so a hub with very many links is
    never gathered. Every round's links are written, so none is computed twice.
    """
    with Workspace(links.sparkSession) as keep:
        edges = stored(rooted(links, keep, label), label)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def rooted(links: DataFrame, keep: Workspace, label: str) -> DataFrame:
    """Links (a, b) that lead every node of ``links`` but the roots straight to its component's smallest node."""
    edges = keep(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .where("a <> b").distinct(), label)

    def lowest(e: DataFrame) -> DataFrame:
        return e.groupBy("a").agg(F.min("b").alias("low"))

    while True:
        ends = edges.groupBy("a").agg(F.min("b").alias("low"), F.max("b").alias("high"))
        roots = edges.select(F.col("b").alias("a")).distinct()
        if ends.where("low < high").isEmpty() and roots.join(ends, "a", "left_semi").isEmpty():
            break  # every node points at one root
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = lowest(both).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")) \
            .where("a <> b").distinct()
        small = large.join(lowest(large), "a")
        edges = keep(small.select(F.col("b").alias("a"), F.col("low").alias("b"))
                     .unionByName(small.select("a", F.col("low").alias("b"))).where("a <> b").distinct(), label)
    return edges
