"""Tables in an external database, through Spark's JDBC source and sink.

For warehouses kept in a relational database rather than in Parquet. Reads
can be split into parallel range queries on a numeric column; writes use
batched inserts. The database's JDBC driver must be on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None,
               partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
               partitions: int | None = None) -> DataFrame:
    """Read ``table``; with a partition column the read is split into ``partitions`` range queries."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column:
        reader = reader.option("partitionColumn", partition_column).option("lowerBound", lower) \
            .option("upperBound", upper).option("numPartitions", partitions or 8)
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", properties: dict | None = None,
                batch_size: int = 10000) -> None:
    """Append to (or, with ``mode="overwrite"`` and ``truncate``, reload) ``table`` in batches."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode(mode).save()
