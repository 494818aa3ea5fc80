"""Sharding by weighted rendezvous hashing of stable record keys.

Every shard draws a score for a record from the hash of (key, shard); the
highest score wins. Scores do not depend on the other shards, so one more shard
takes records only into itself, and a shard's weight sets its share.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.common import positions, salts, stored, table


def shard_of(key: str | Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a key. A null key counts as a key of its own."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    key = F.coalesce((F.col(key) if isinstance(key, str) else key).cast("string"), F.lit("\x00null"))

    def score(shard: int, weight: float) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2 ** 53))
        return F.struct((F.lit(float(weight)) / -F.log(draw)).alias("score"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def assign_shards(df: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's gapless place in its shard.

    Equal keys share a shard, repeated rows get a slot each, and an empty input
    stays empty. Slots are numbered in hashed parts of every shard, so a hot key
    or shard is not gathered in one task. Keep ``df`` narrow: it is read twice.
    """
    parts = salts(df.sparkSession)
    salted = df.withColumn("shard", shard_of(key, weights)) \
        .withColumn("_part", F.pmod(F.xxhash64(*[F.col(c) for c in df.columns], F.rand(7)), F.lit(parts)))
    return positions(stored(salted, "shards"), ["shard"], ["_part"], df.columns, "slot").drop("_part")


def shard_report(spark: SparkSession, folder: str, shards: int = 8) -> DataFrame:
    """Shard, slot and the shard after growing by one for every document.

    ``size`` is the text's UTF-8 length plus 1 (a null text: 1).
    """
    docs = table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return assign_shards(docs, "doc_id", [1.0] * shards).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        shard_of("doc_id", [1.0] * (shards + 1)).alias("grown_shard"))
