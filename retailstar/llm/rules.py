"""Quality rules learned as gradient-boosted trees over document statistics.

Trees of fixed depth are trained on a bounded sample of labelled documents. Chosen
statistics act in one direction only: more repetition or more symbols never makes a
document better. The forest is flattened into numpy arrays of nodes, so whole
batches walk down all trees together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from retailstar.llm.common import table
from retailstar.llm.statistics import COUNTED, COUNTS, FEATURES, count_columns, count_texts, features, text_statistics

#: At most so many labelled documents are used for training.
LABELLED = 20_000

#: The direction in which a statistic may move the quality: -1 down, 1 up; others are free.
DIRECTIONS = {"symbol_share": -1, "dup_line_share": -1, "repeat_share": -1, "distinct_share": 1}

#: The share of good training documents that may score below the verdict's threshold.
LOST = 0.002


@dataclass
class Forest:
    """Complete binary trees: node i of a tree has the children 2i+1 and 2i+2."""

    feature: np.ndarray  # trees x inner nodes
    bound: np.ndarray  # trees x inner nodes; larger values go right
    value: np.ndarray  # trees x leaves
    start: float
    threshold: float = 0.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """The log-odds of good quality, one per row."""
        depth = int(np.log2(self.value.shape[1]))
        trees, rows = np.arange(len(self.value)), np.arange(len(x))[:, None]
        node = np.zeros((len(x), len(trees)), np.int64)
        for _ in range(depth):
            node = 2 * node + 1 + (x[rows, self.feature[trees, node]] > self.bound[trees, node])
        return self.start + self.value[trees, node - (2 ** depth - 1)].sum(axis=1)


def train_forest(x: np.ndarray, y: np.ndarray, directions: np.ndarray, trees: int = 60, depth: int = 3,
                 rate: float = 0.2, bins: int = 64, smooth: float = 5.0) -> Forest:
    """Boost log-loss trees on the rows of ``x``; ``directions`` holds -1, 0 or 1 per column.

    A split is allowed only if its two sides' values stand in the column's direction;
    the middle between them then bounds everything below, which keeps the whole tree
    monotonic. Labels of one kind, or no rows, give a forest that says so everywhere.
    """
    n, columns = x.shape
    share = (y.sum() + 1) / (n + 2)
    start = float(np.log(share / (1 - share)))
    inner, leaves = 2 ** depth - 1, 2 ** depth
    feature, bound = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    value = np.zeros((trees, leaves))
    if n == 0 or y.min() == y.max():
        return Forest(feature, bound, value, start)
    edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(columns)]
    binned = np.stack([np.searchsorted(e, x[:, j]) for j, e in enumerate(edges)], axis=1)
    score = np.full(n, start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = y - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        low, high = np.full(inner + leaves, -np.inf), np.full(inner + leaves, np.inf)
        for i in range(inner):
            rows = np.flatnonzero(node == i)
            best = (1e-6, None)
            total = slope[rows].sum(), bend[rows].sum()
            for j in range(columns):
                size = len(edges[j]) + 1
                g = np.cumsum(np.bincount(binned[rows, j], slope[rows], size))[:-1]
                h = np.cumsum(np.bincount(binned[rows, j], bend[rows], size))[:-1]
                left = np.clip(g / (h + smooth), low[i], high[i])
                right = np.clip((total[0] - g) / (total[1] - h + smooth), low[i], high[i])
                gain = g * left - (h + smooth) * left ** 2 / 2 + (total[0] - g) * right \
                    - (total[1] - h + smooth) * right ** 2 / 2
                gain[(right - left) * directions[j] < 0] = -np.inf
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (j, k, left[k], right[k]))
            low[[2 * i + 1, 2 * i + 2]], high[[2 * i + 1, 2 * i + 2]] = low[i], high[i]
            if best[1] is None:
                node[rows] = 2 * i + 1
                continue
            j, k, left, right = best[1]
            feature[t, i], bound[t, i] = j, edges[j][k]
            if directions[j]:
                middle = (left + right) / 2
                (high if directions[j] > 0 else low)[2 * i + 1] = middle
                (low if directions[j] > 0 else high)[2 * i + 2] = middle
            node[rows] = 2 * i + 1 + (binned[rows, j] > k)
        leaf = node - inner
        g, h = np.bincount(leaf, slope, leaves), np.bincount(leaf, bend, leaves)
        value[t] = rate * np.clip(g / (h + smooth), low[inner:], high[inner:])
        score += value[t][leaf]
    return Forest(feature, bound, value, start)


def label_sample(labels: DataFrame, rows: int) -> DataFrame:
    """At most ``rows`` of (doc_id, quality), chosen by the hash of doc_id.

    Labels without doc_id or quality are left out; a document with several labels
    takes the lowest.
    """
    return labels.where("doc_id is not null and quality is not null").groupBy("doc_id") \
        .agg(F.min("quality").alias("quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)


def fit_rules(docs: DataFrame, labels: DataFrame, rows: int = LABELLED) -> Forest:
    """Train on at most ``rows`` labelled documents and set the threshold of the verdict."""
    # The sample's size is bounded by ``rows``; of repeated documents one is taken.
    sample = docs.select("doc_id", "text").join(F.broadcast(label_sample(labels, rows)), "doc_id") \
        .dropDuplicates(["doc_id"]).select(text_statistics("text").alias("c"), "quality") \
        .select("c.*", "quality").toPandas()
    x, y = features(sample[list(COUNTS)].to_numpy(np.int64)), sample["quality"].to_numpy(float)
    forest = train_forest(x, y, np.array([DIRECTIONS.get(name, 0) for name in FEATURES]))
    if len(x) and y.any():
        forest.threshold = min(0.0, float(np.quantile(forest.score(x[y > 0]), LOST)))
    return forest


def base_failed(counts: Column) -> Column:
    """Too short, or over half its words in repeated three-word windows."""
    return (counts["n_words"] < 50) | (100 * counts["n_repeat_words"] > 50 * counts["n_words"])


def judge(docs: DataFrame, forest: Forest) -> DataFrame:
    """Add ``rules``: the counts, ``base_failed``, ``rule_score`` and ``kept`` of every document.

    A null text counts as empty and fails as too short. Rows are judged one by one,
    so repeated and reordered rows get the same verdicts.
    """
    # One step for both: each Python step of a task has a worker process of its own.
    @F.arrow_udf(StructType([*COUNTED.fields, StructField("rule_score", DoubleType())]))
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = count_texts(texts)
            yield pa.StructArray.from_arrays([*count_columns(counts), pa.array(forest.score(features(counts)))], names=[*COUNTS, "rule_score"])

    judged = docs.withColumn("_scored", scored("text"))
    failed = base_failed(F.col("_scored"))
    return judged.withColumn("rules", F.struct(*[f"_scored.{c}" for c in COUNTS], failed.alias("base_failed"), "_scored.rule_score",
                                               (~failed & (F.col("_scored.rule_score") >= forest.threshold)).alias("kept"))) \
        .drop("_scored")


def rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base verdict and verdict of every document of the folder."""
    docs = table(spark, folder, "documents")
    judged = judge(docs.select("doc_id", "text"), fit_rules(docs, table(spark, folder, "labels")))
    return judged.select("doc_id", *[f"rules.{c}" for c in COUNTS[:5]], "rules.base_failed", "rules.kept", "rules.rule_score")
