"""Versions of records over time, and joins with the version that was valid at a moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailstar.operators.dedupe import dedupe_first


def versions(df: DataFrame, key: str, tracked: list[str] | None = None, at: str = "_ingested_at",
             order: str = "_row") -> DataFrame:
    """Rows (key, version, other columns, valid_from, valid_to): each key's states in time order.

    Of rows with one key and time only the greatest ``order`` counts. With ``tracked``, a row that
    agrees in these columns with the one before it adds nothing (NULL equals NULL). Each
    version ends where the next begins; the last has no end.
    """
    values = [c for c in df.columns if c not in (key, at, order)]
    rows = dedupe_first(df, [key, at], order=-F.col(order)).select(key, at, *values)
    time = Window.partitionBy(key).orderBy(at)
    if tracked:
        # The state before is kept in a struct, so that a state of NULLs only differs from none.
        state = F.struct(*tracked)
        rows = rows.withColumn("_before", F.lag(state).over(time)) \
            .where(F.col("_before").isNull() | ~state.eqNullSafe(F.col("_before")))
    return rows.select(key, F.row_number().over(time).alias("version"), *values, F.col(at).alias("valid_from"),
                       F.lead(at).over(time).alias("valid_to"))


def join_as_of(df: DataFrame, states: DataFrame, key: str, time: str | Column, columns: list[str]) -> DataFrame:
    """Add ``columns`` of the version of ``df``'s ``key`` that was valid at ``time``.

    Before the first version, and without a time, the first one counts. An unknown or NULL key gives
    NULL; every row stays once, as a key's periods neither overlap nor leave gaps. Both sides
    meet on the key alone, so a small history is broadcast and a hot key can be split.
    """
    moment = F.coalesce(F.col(time) if isinstance(time, str) else time, F.lit("0001-01-01").cast("timestamp_ntz"))
    right = states.select(F.col(key).alias("_as_key"), F.when(F.col("version") > 1, F.col("valid_from")).alias("_as_from"),
                          F.col("valid_to").alias("_as_to"), *[F.col(c).alias(f"_as_{c}") for c in columns])
    valid = (F.col(key) == F.col("_as_key")) & (F.col("_as_from").isNull() | (F.col("_as_from") <= F.col("_as_time"))) \
        & (F.col("_as_to").isNull() | (F.col("_as_time") < F.col("_as_to")))
    return df.withColumn("_as_time", moment).join(right, valid, "left") \
        .select(*df.columns, *[F.col(f"_as_{c}").alias(c) for c in columns])
