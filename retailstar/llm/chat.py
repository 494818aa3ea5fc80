"""Chat rendering of logged conversations, each exchange once.

Chat logs often hold a conversation again after every turn. Such snapshots are
prefixes of the longest log. Every turn carries a rolling hash of all turns up to
it; a conversation whose full hash is another one's earlier hash is dropped by an
anti-join, and only maximal conversations are rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.llm.common import stored, table

TURN = ("<|im_start|>", "\n", "<|im_end|>\n")


def rendered_turn(role: Column, text: Column) -> Column:
    """One turn in chat markup. Markup inside a text is broken up, so that it can't open a turn."""
    start, middle, end = (F.lit(x) for x in TURN)
    plain = F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))
    return F.concat(start, F.coalesce(role, F.lit("unknown")), middle, plain, end)


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """Add ``place`` (from 1) and ``h1``, ``h2``: two 64-bit hashes of the conversation up to each turn."""
    by_turn = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = turns.withColumn("place", F.row_number().over(by_turn))
    content = [F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    so_far = by_turn.rowsBetween(Window.unboundedPreceding, 0)
    return placed.withColumn("h1", F.bit_xor(F.xxhash64(F.col("place"), *content)).over(so_far)) \
        .withColumn("h2", F.bit_xor(F.xxhash64(F.lit("2nd"), F.col("place"), *content)).over(so_far))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation that no longer one continues: conv_id, turns, logged, text.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Repeated
    rows count once. Turns that share a number are ordered by role and text. A row
    without conv_id is a conversation of its own. Equal conversations are rendered
    once, under the smallest conv_id; ``logged`` tells how many there were. A null
    role is "unknown", a null text is empty. A rendered conversation is one row,
    so one conversation has to fit in a task; their number and sharing don't matter.
    """
    known = turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct() \
        .withColumn("conv", F.to_json(F.struct("conv_id")))
    alone = turns.where("conv_id is null").select("conv_id", "turn", "role", "text") \
        .withColumn("conv", F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string")))
    hashed = stored(prefix_hashes(known.unionByName(alone)), "turns")

    whole = hashed.groupBy("conv", "conv_id").agg(F.max_by(F.struct("place", "h1", "h2"), "place").alias("last")) \
        .select("conv", "conv_id", "last.*")
    last = hashed.groupBy("conv").agg(F.max("place").alias("turns"))
    earlier = hashed.join(last, "conv").where("place < turns").select("place", "h1", "h2").distinct()
    first = F.struct(F.col("conv_id").isNull().alias("none"), "conv_id", "conv")
    kept = whole.groupBy("place", "h1", "h2").agg(F.min(first).alias("first"), F.count(F.lit(1)).alias("logged")) \
        .join(earlier, ["place", "h1", "h2"], "left_anti") \
        .select("first.conv", F.col("place").alias("turns"), "logged")

    parts = F.transform(F.sort_array(F.collect_list(F.struct("place", "rendered"))), lambda x: x["rendered"])
    return hashed.join(kept, "conv").withColumn("rendered", rendered_turn(F.col("role"), F.col("text"))) \
        .groupBy("conv", "conv_id", "turns", "logged").agg(F.concat_ws("", parts).alias("text")) \
        .select("conv_id", "turns", "logged", "text")


def chat_report(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's conversations, snapshots collapsed, in chat markup."""
    return maximal_conversations(table(spark, folder, "conversations"))
