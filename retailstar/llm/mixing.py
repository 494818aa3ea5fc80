"""Mixing sources to target weights: whole copies plus one seeded draw per document.

Word totals per source give each source its target and its repetition rate. A
document appears floor(rate) times and once more with probability equal to the
fraction. The extra copies are drawn with one seed per source and spread evenly
over its documents in order of size, so a source's words stay close to its target
even if a few documents hold most of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.common import WORD, positions, salts, stored, table


def word_count(text: str | Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and share the
    total by weight. None gets over ``most`` times its size; what it would get
    beyond is shared again among the rest until no source is above its limit.
    """
    # Ranks of the first characters' groups, so that very many sources are not sorted in one task.
    sizes = stored(sizes.withColumn("_none", F.col("source").isNull().cast("int"))
                   .withColumn("_head", F.coalesce(F.substring("source", 1, 8), F.lit("")))
                   .withColumn("_all", F.lit(0)), "sources")
    ranked = positions(sizes, ["_all"], ["_none", "_head"], ["source"], "_rank")
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.col("_rank") % len(weights) + 1).cast("int"))
    ranked = stored(ranked.select("source", "source_size", weight.alias("_weight"),
                                  (F.col("source_size") * float(most)).alias("_limit")), "sources")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        above = F.col("_weight") * level > F.col("_limit")
        count, taken, rest = ranked.agg(F.count_if(above), F.sum(F.when(above, F.col("_limit"))),
                                        F.sum(F.when(~above, F.col("_weight")))).first()
        if count == full or not rest:
            break
        full, level = count, (total - (taken or 0.0)) / rest
    return ranked.select("source", "source_size", F.least(F.col("_weight") * level, "_limit").alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), most: float = 3.0,
                text: str = "text", source: str = "source", seed: int = 11) -> DataFrame:
    """Every document with ``size``, ``source_size``, ``target`` and ``copies``, its number of copies.

    A null text has size 0; documents of size 0 are drawn like all others, unless
    their whole source is empty (no copies). A null source is a source. The result
    depends on the rows alone, not on their order or partitioning.
    """
    names = docs.columns
    kept = [F.col(f"`{c}`").alias(f"_in{i}") for i, c in enumerate(names)]  # the input may use our names
    parts = salts(docs.sparkSession)
    rows = docs.select(*kept, F.col(source).cast("string").alias("source"), word_count(text).alias("size"),
                       F.xxhash64(text, *[c for c, t in docs.dtypes if c != text and "map" not in t]).alias("_draw"))
    sizes = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rows = rows.withColumn("_none", F.col("source").isNull()) \
        .withColumn("_source", F.coalesce("source", F.lit(""))) \
        .withColumn("_class", F.floor(F.log2(F.col("size") + 1.0) * 4).cast("int")) \
        .withColumn("_part", F.pmod("_draw", F.lit(parts)))
    placed = positions(rows, ["_source", "_none"], ["_class", "_part"], ["_draw"], "_place")
    sizes = sizes.select(F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_none"),
                         "source_size", "target")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("_source", "_none", F.lit(seed)), F.lit(1_000_003)) / 1_000_003.0
    part = F.col("_rate") - F.floor("_rate")
    extra = F.floor((F.col("_place") + 1) * part + offset) - F.floor(F.col("_place") * part + offset)
    return placed.join(sizes, ["_source", "_none"]).withColumn("_rate", rate).select(
        *[F.col(f"_in{i}").alias(c) for i, c in enumerate(names) if c not in ("size", "source_size", "target", "copies")],
        "size", "source_size", "target", (F.floor("_rate") + extra).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the input's columns, each document as often as the mix takes it."""
    safe = [f"c{i}" for i in range(len(docs.columns))]  # the input may have columns of the names added here
    text, source = (safe[docs.columns.index(c)] for c in ("text", "source"))
    mixed = mix_sources(docs.toDF(*safe), text=text, source=source, **options)
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))) \
        .select(*safe).toDF(*docs.columns)


def mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Size, target and words taken for every document of the folder."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
