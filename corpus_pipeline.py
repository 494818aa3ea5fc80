"""From raw documents to packed training sequences, stage by stage.

Every stage takes (spark, docs, folder) and returns a DataFrame, which is stored
before the next stage reads it. ``folder`` holds the tables ``documents`` and
``labels``. All stages but the last return the columns of ``documents``, whatever their names.
Null and empty texts are judged like others, repeated rows each count, and an empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm import classifier, common, mixing, near_texts, packing, rules


def kept_by(judge: Callable[[DataFrame], DataFrame], verdict: str, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge`` marks as kept in its column ``verdict``; a column of that name stays as it is."""
    aside = verdict
    while aside in docs.columns:
        aside += "_"
    judged = judge(docs.withColumnRenamed(verdict, aside)).where(f"{verdict}.kept")
    return judged.select(*[F.col(aside).alias(c) if c == verdict else F.col(c) for c in docs.columns])


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the co-trained classifier rejects."""
    model = classifier.fit_classifier(docs, common.table(spark, folder, "labels"))
    return kept_by(lambda d: classifier.classify(d, model), "quality", docs)


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the learned quality rules reject.

    The rules are learned from all labelled documents of the folder: ``docs`` may hold
    too few bad ones by now to tell them from good ones.
    """
    forest = rules.fit_rules(common.table(spark, folder, "documents"), common.table(spark, folder, "labels"))
    return kept_by(lambda d: rules.judge(d, forest), "rules", docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    # The numbers are stored with the documents: counted again, they could come out differently.
    numbered = common.stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("doc")), "numbered")
    classes = near_texts.near_duplicates(numbered.select("row", "doc.doc_id", "doc.text"))
    return numbered.join(classes.where("kept").select("row"), "row").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents so that the sources meet their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of at most 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = common.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
