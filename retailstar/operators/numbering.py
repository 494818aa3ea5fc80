"""Gap-free numbering at scale: surrogate keys and positions within a group.

A global ``row_number()`` without ``partitionBy`` runs in a single task, so
it is used only after counting shows the input is small. Larger inputs are
range-partitioned on the ordering columns, sort inside each partition
and write the result to the reliable checkpoint folder. After that the data
is fixed: the partition index and each row's position inside its partition
(``monotonically_increasing_id`` keeps the position in its lower 33 bits) are
the same however often a task is retried. Counting rows per partition gives
each partition's offset, a table with one row per partition that is safe to
broadcast. Keys are therefore exact, dense, independent of the input
partitioning and stable under executor loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.session import checkpoint_dir

_PID, _MID, _OFF = "_nb_pid", "_nb_mid", "_nb_off"


def _sort_cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


# Up to this many rows, keys come from one ordered window: the input's size
# has been counted, so the single task is bounded.
SMALL_INPUT_ROWS = 1_000_000


def assign_surrogate_keys(df: DataFrame, order: Sequence[str | Column] | str, key: str,
                          start: int | Column = 1, partitions: int | None = None,
                          small_rows: int | None = None) -> DataFrame:
    """Add ``key`` numbering rows ``start, start+1, ...`` in ascending ``order``.

    Ties in ``order`` get distinct consecutive keys; give a unique order for
    keys that are stable across reruns. An increment passes ``start = current
    maximum + 1`` so existing keys never move. The key is the first column of
    the result. Inputs of at most ``small_rows`` rows (counted first) are
    numbered by one window; larger ones by range partitions (see module doc).
    ``small_rows`` defaults to ``SMALL_INPUT_ROWS``.
    """
    small_rows = SMALL_INPUT_ROWS if small_rows is None else small_rows
    spark = df.sparkSession
    order = [order] if isinstance(order, (str, Column)) else list(order)
    cols = df.columns
    base = start if isinstance(start, Column) else F.lit(start)
    if partitions is None and df.count() <= small_rows:
        # Bounded by the count above, so a window without partitioning is safe.
        rank = F.row_number().over(Window.orderBy(*_sort_cols(order)))
        return df.select((base.cast("long") + rank - 1).alias(key), *cols)
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *_sort_cols(order)).sortWithinPartitions(*_sort_cols(order))
    # Persist first so that writing the checkpoint does not compute the input twice.
    ranged = ranged.persist(StorageLevel.MEMORY_AND_DISK)
    fixed = ranged.checkpoint(eager=True)
    ranged.unpersist()
    tagged = fixed.select("*", F.spark_partition_id().alias(_PID),
                          F.monotonically_increasing_id().alias(_MID))
    sizes = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so the broadcast is safe.
    offsets = sizes.select(_PID, (F.sum("_n").over(
        Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1))).alias(_OFF)) \
        .fillna(0, subset=[_OFF])
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), _PID, "left") \
        .select((base.cast("long") + F.col(_OFF) + local).alias(key), *cols)
    return numbered


# A group with more rows than this is numbered by the split path below
# instead of in one window task.
HOT_GROUP_ROWS = 2_000_000


def number_within(df: DataFrame, group: Sequence[str] | str, order: Sequence[str | Column],
                  out: str, start: int = 1, hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Add ``out`` numbering rows ``start, ...`` inside each ``group`` by ``order``.

    The same numbers as ``row_number() OVER (PARTITION BY group ORDER BY
    order)``, without putting a hot group in one task. One aggregation finds
    the groups with more than ``hot_rows`` rows (at most ``N / hot_rows`` of
    them, so the list is small). Other groups are numbered by an ordinary
    window. Hot groups are numbered globally by (group, order) with
    :func:`assign_surrogate_keys`, which splits them over many tasks, and
    each group's first number is subtracted. NULL group values form a group.
    """
    group = [group] if isinstance(group, str) else list(group)
    cols = df.columns
    hot = df.groupBy(*group).agg(F.count(F.lit(1)).alias("_nb_n")).filter(F.col("_nb_n") > hot_rows) \
        .select(*group).collect()
    window = Window.partitionBy(*group).orderBy(*_sort_cols(order))
    if not hot:
        return df.withColumn(out, (F.row_number().over(window) + F.lit(start - 1)).cast("int"))
    schema = df.select(*group).schema
    alias = {g: f"_nb_k{i}" for i, g in enumerate(group)}
    hot_keys = df.sparkSession.createDataFrame(hot, schema) \
        .select(*[F.col(g).alias(a) for g, a in alias.items()]).withColumn("_nb_hot", F.lit(True))
    cond = [F.col(g).eqNullSafe(F.col(a)) for g, a in alias.items()]
    # At most N / hot_rows keys: a bounded table, safe to broadcast.
    marked = df.join(F.broadcast(hot_keys), cond, "left").drop(*alias.values())
    cold = marked.filter(F.col("_nb_hot").isNull()).select(*cols) \
        .withColumn(out, (F.row_number().over(window) + F.lit(start - 1)).cast("int"))
    numbered = assign_surrogate_keys(marked.filter(F.col("_nb_hot").isNotNull()).select(*cols),
                                     [*group, *order], "_nb_g")
    firsts = numbered.groupBy(*[F.col(g).alias(a) for g, a in alias.items()]) \
        .agg(F.min("_nb_g").alias("_nb_g0"))
    split = numbered.join(F.broadcast(firsts), cond, "inner") \
        .select(*cols, (F.col("_nb_g") - F.col("_nb_g0") + F.lit(start)).cast("int").alias(out))
    return cold.unionByName(split)
