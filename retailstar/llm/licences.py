"""Licence lookup by canonical digest.

Texts are brought to one canonical form (case, punctuation, white space, copyright
lines and equivalent spellings no longer matter) and their SHA-256 digests are joined
with those of known licences. Whole texts are compared, never parts of them: a
document's text as a whole, and each of its lines as a text of its own, as licence
notices stand on a line.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.common import table
from retailstar.llm.licence_texts import KNOWN

#: Spellings that mean the same in a licence, as patterns over lower-case words.
SAME = {
    r"licenc(e|es|ed|ing|or|ee)\b": "licens$1",
    r"sub[ -]licens": "sublicens",
    r"non[ -]commercial": "noncommercial",
    r"copyright (holder|owner)": "copyright holder",
    r"\bper cent\b": "percent",
    r"https?://(www\.)?": "http ",
    r"\bv(ersion)?\.? ?(?=\d)": "version ",
}

#: Lines that only say who holds the copyright, with a year or a copyright sign, or "all rights reserved".
#: No part of the pattern runs across the end of a line.
COPYRIGHT = (r"(?m)^[^\w\n]*(copyright\b|\(c\)|©)[^\n]*(\d{4}|[<\[{](year|yyyy)[>\]}])[^\n]*$"
             r"|^[^\w\n]*(copyright *(\(c\)|©)|©)[^\n]*$"
             r"|^[^\w\n]*(copyright\b[^\n]*)?\ball rights reserved[^\w\n]*$")

#: A first line that only names a licence, such as "The MIT License (MIT)", with text after it.
TITLE = r"^\s*+(the )?([\w.-]+ ){1,5}licen[cs]e( \([\w. -]{1,40}\)| (version |v)?[\d.]+)?[ \t:\r]*\n(?=[\s\S]*\w)"

#: Numbers and letters of list items, which copies replace with bullets.
ITEM = r"(?m)^[^\w\n]*(\d{1,2}|[a-z])[.)][ \t]"

#: Names that BSD-style licences put in place of "the copyright holder".
HOLDER = {
    r"neither the names? of [^.]{1,300}? nor the names? of (its|any|their|other) ?contributors": "neither name nor contributors",
    r"provided by [^.]{1,200}? [\"'`“”]*as is\b": "provided as is",
    r"in no event shall [^.]{1,200}? be liable": "in no event shall holder be liable",
}


def canonical(text: Column) -> Column:
    """Lower-case words of a text in one spelling, single-spaced, without title, copyright lines and item numbers."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT, "")
    text = F.regexp_replace(F.regexp_replace(text, TITLE, ""), ITEM, " ")
    text = F.regexp_replace(text, r"\s+", " ")
    for pattern, same in (SAME | HOLDER).items():
        text = F.regexp_replace(text, pattern, same)
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def digest(text: Column) -> Column:
    return F.sha2(canonical(text), 256)


def known_digests(spark: SparkSession, known: Mapping[str, str]) -> DataFrame:
    """One row (digest, licence) per known text; where two names share a text, the first name.

    The terms of a licence are known with and without what follows their end, such as
    advice on how to apply them.
    """
    texts = {(name, part) for name, text in known.items() for part in (text, re.split(r"(?i)end of terms and conditions", text)[0])}
    rows = spark.createDataFrame(sorted(texts), "licence string, text string").where(canonical(F.col("text")) != "")
    return rows.groupBy(digest(F.col("text")).alias("digest")).agg(F.min("licence").alias("licence"))


def find_licences(docs: DataFrame, key: str = "doc_id", known: Mapping[str, str] = KNOWN) -> DataFrame:
    """One row per document: the key, ``licence`` of the whole text, ``notices`` on its lines.

    ``licence`` is null and ``notices`` empty where nothing matches; a null, empty or
    purely decorative text matches nothing. Repeated rows and keys get a row each.
    ``notices`` is sorted and names each licence once. The digests are broadcast:
    one row per entry of ``known``, whatever the size of the corpus.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(key).alias("_key"), "text")
    units = F.concat(F.array("text"), F.split("text", "\n"))
    texts = rows.select("_row", "_key", F.posexplode_outer(units).alias("unit", "_text")) \
        .withColumn("unit", F.coalesce("unit", F.lit(0)))  # a null text has no units
    found = texts.withColumn("digest", digest(F.col("_text"))) \
        .join(F.broadcast(known_digests(docs.sparkSession, known)), "digest", "left") \
        .where("unit = 0 or licence is not null")
    return found.groupBy("_row", "_key").agg(
        F.max(F.when(F.col("unit") == 0, F.col("licence"))).alias("licence"),
        F.sort_array(F.collect_set(F.when(F.col("unit") > 0, F.col("licence")))).alias("notices"),
    ).select(F.col("_key").alias(key), "licence", "notices")


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licence and licence notices of every document of the folder."""
    return find_licences(table(spark, folder, "documents"))
