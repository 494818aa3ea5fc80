"""A quality classifier co-trained on two views of a document.

One classifier reads the text, the other the page's metadata (language, source,
length). Starting from labelled documents, each in turn labels the unlabelled ones it
is sure about for the other to learn from. Both are then calibrated on labelled
documents kept aside, and their evidence is added up for every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from retailstar.llm.common import table
from retailstar.llm.rules import label_sample
from retailstar.llm.statistics import count_slice, features
from retailstar.llm.words import slices, words

#: At most so many labelled documents, and as many unlabelled ones, are used for training.
LABELLED = 10_000
UNLABELLED = 10_000

WORD_BUCKETS = 128
LANG_BUCKETS, SOURCE_BUCKETS = 16, 64


def content_view(texts: pa.Array) -> np.ndarray:
    """Text statistics and the shares of hashed lower-case words, one row per text."""
    rows = [np.zeros((0, 10 + WORD_BUCKETS))]
    for part in slices(texts):
        hashes, owner, first = words(part, lower=True)
        bucket = (hashes >> np.uint64(33)).astype(np.int64) % WORD_BUCKETS
        bag = np.bincount(owner * WORD_BUCKETS + bucket, minlength=len(part) * WORD_BUCKETS).reshape(len(part), -1)
        shares = np.sqrt(bag / np.maximum(np.diff(first), 1)[:, None])
        rows.append(np.hstack([features(count_slice(part)), shares]))
    return np.concatenate(rows)


@F.arrow_udf(ArrayType(FloatType()))
def content_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        x = content_view(texts).astype(np.float32)
        yield pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1], x.ravel())


def metadata(docs: DataFrame) -> Column:
    """What the second view reads: buckets of language and source (null: its own) and the noted length."""
    def bucket(name: str, n: int) -> Column:
        return F.when(F.col(name).isNull(), 0).otherwise(1 + F.pmod(F.xxhash64(name), F.lit(n - 1))).cast("double")
    length = F.log1p(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0)).cast("double"))
    return F.struct(bucket("lang", LANG_BUCKETS).alias("lang"), bucket("source", SOURCE_BUCKETS).alias("source"),
                    length.alias("length"))


def metadata_view(m: pd.DataFrame) -> np.ndarray:
    lang, source = np.eye(LANG_BUCKETS), np.eye(SOURCE_BUCKETS)
    return np.hstack([lang[m["lang"].to_numpy(int)], source[m["source"].to_numpy(int)], m[["length"]].to_numpy(float)])


@dataclass
class Linear:
    """Logistic regression on standardised columns, then a calibrated slope and shift."""

    mean: np.ndarray
    scale: np.ndarray
    weight: np.ndarray  # the last one is the intercept
    slope: float = 1.0
    shift: float = 0.0

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return self.slope * ((x - self.mean) / self.scale @ self.weight[:-1] + self.weight[-1]) + self.shift


def fit_linear(x: np.ndarray, y: np.ndarray, penalty: float = 10.0, steps: int = 12) -> Linear:
    """Newton's method with a ridge penalty, which keeps separable data finite."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
    z = np.hstack([(x - mean) / scale, np.ones((len(x), 1))])
    ridge = np.full(z.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(z.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        bend = (z * (p * (1 - p) + 1e-9)[:, None]).T @ z + np.diag(ridge)
        w = w + np.linalg.solve(bend, z.T @ (y - p) - ridge * w)
    return Linear(mean, scale, w)


def calibrate(model: Linear, x: np.ndarray, y: np.ndarray) -> None:
    """Set slope and shift so that the log-odds fit labelled rows the model has not seen."""
    line = fit_linear(model.log_odds(x)[:, None], y, penalty=1.0)
    slope = max(0.0, float(line.weight[0] / line.scale[0]))
    model.slope, model.shift = slope, float(line.weight[1] - slope * line.mean[0])


def co_train(views: list[np.ndarray], y: np.ndarray, rounds: int = 4, sure: float = 0.97) -> list[Linear]:
    """Train one classifier per view; ``y`` is 0, 1 or, for unlabelled rows, -1.

    Every fourth labelled row is kept for calibration. In each round a view's
    classifier labels the unlabelled rows whose calibrated probability reaches
    ``sure``, and the other view trains on them as well.
    """
    labelled = np.flatnonzero(y >= 0)
    aside, seed = labelled[::4], np.setdiff1d(labelled, labelled[::4])
    pool, lent = np.flatnonzero(y < 0), [np.full(len(y), -1.0), np.full(len(y), -1.0)]
    models: list[Linear] = []
    for _ in range(rounds):
        models = []
        for view, given in zip(views, lent):
            rows = np.concatenate([seed, np.flatnonzero(given >= 0)])
            models.append(fit_linear(view[rows], np.where(y >= 0, y, given)[rows]))
            calibrate(models[-1], view[aside], y[aside])
        for i, (model, view) in enumerate(zip(models, views)):
            p = 1 / (1 + np.exp(-np.clip(model.log_odds(view[pool]), -30, 30)))
            lent[1 - i][pool] = np.where(p >= sure, 1.0, np.where(p <= 1 - sure, 0.0, -1.0))
    return models


@dataclass
class Classifier:
    content: Linear | None
    metadata: Linear | None
    prior: float  # log-odds of good quality among labelled documents


def fit_classifier(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED, unlabelled: int = UNLABELLED) -> Classifier:
    """Co-train on at most ``labelled`` labelled and ``unlabelled`` other documents.

    With fewer than eight labelled documents, or labels of one kind, there is
    nothing to learn: the classifier then answers with the prior alone.
    """
    known = label_sample(labels, labelled)
    others = docs.where("doc_id is not null").select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(unlabelled).withColumn("quality", F.lit(-1))
    # Both samples' sizes are bounded by the arguments.
    chosen = docs.select("doc_id", "text", "lang", "source", "n_chars").join(F.broadcast(known.unionByName(others)), "doc_id") \
        .dropDuplicates(["doc_id"])
    rows = chosen.select(content_features("text").alias("x"), metadata(chosen).alias("m"), "quality") \
        .select("x", "m.*", "quality").toPandas()
    y = rows["quality"].to_numpy(float)
    good, bad = (y == 1).sum(), (y == 0).sum()
    prior = float(np.log((good + 1) / (bad + 1)))
    if min(good, bad) < 4:
        return Classifier(None, None, prior)
    models = co_train([np.stack(rows["x"]).astype(float), metadata_view(rows)], y)
    return Classifier(*models, prior)


def classify(docs: DataFrame, model: Classifier) -> DataFrame:
    """Add ``quality``: the probability of good quality from both views, and ``kept``.

    The views' log-odds are added and their common prior is counted once. Null or
    empty texts and null metadata have values of their own and get a score like
    all others. Rows are scored one by one, so repeated rows agree.
    """
    prior, by_text, by_page = model.prior, model.content, model.metadata

    # One step for both: each Python step of a task has a worker process of its own.
    @F.arrow_udf("double")
    def log_odds(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, pages in batches:
            by = [np.full(len(texts), prior)] * 2
            if by_text:
                by[0] = by_text.log_odds(content_view(texts))
            if by_page:
                by[1] = by_page.log_odds(metadata_view(pd.DataFrame({c: pages.field(c).to_numpy() for c in ("lang", "source", "length")})))
            yield pa.array(by[0] + by[1] - prior)

    odds = F.col("_odds")
    return docs.withColumn("_odds", log_odds("text", metadata(docs))) \
        .withColumn("quality", F.struct((1 / (1 + F.exp(-odds))).alias("probability"), (odds >= 0).alias("kept"))) \
        .drop("_odds")


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of good quality and verdict for every document of the folder."""
    docs = table(spark, folder, "documents")
    model = fit_classifier(docs, table(spark, folder, "labels"))
    return classify(docs, model).select("doc_id", "quality.*")
