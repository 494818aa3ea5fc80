"""Ranked lexical search: the best documents of a collection for each of many queries.

Documents are read once, and of each only the query terms it holds are kept. A task then
goes through its documents in blocks. For a query it marks in a bit mask which terms each
document holds, and groups the documents by mask. All documents of a mask have the same
best possible score, so masks are evaluated from the most promising one down, until
the next can't reach the documents already found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.llm.common import stored, table
from retailstar.llm.words import LOWER, Slice, slices

#: Bytes of terms: ASCII letters and digits, and all of any other character.
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Queries searched for at once: their terms are sent to every task.
BLOCK_ITEMS = 2_000
TOP = 50


def terms(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of a slice's terms, the text of each, and where each text's terms begin."""
    starts, ends = part.spans(IN_TERM[part.data])
    owner, first = part.owners(starts)
    return part.hashes(starts, ends, LOWER[part.data]), owner, first


def query_terms(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct terms of each text, ascending."""
    out = []
    for part in slices(pa.array(texts, pa.string())):
        found, _, first = terms(part)
        out += [np.unique(found[a:b]) for a, b in zip(first[:-1], first[1:])]
    return out


def postings(docs: DataFrame, vocabulary: np.ndarray, key: str) -> DataFrame:
    """Rows (id, n, terms, counts): a document's length in terms, and how often it holds which terms of ``vocabulary``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                found, owner, first = terms(part)
                at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                hit = vocabulary[at] == found
                both, counts = np.unique(owner[hit] * len(vocabulary) + at[hit], return_counts=True)
                doc, term = np.divmod(both, len(vocabulary))
                bounds = pa.array(np.searchsorted(doc, np.arange(len(part) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(part.first, len(part)), pa.array(np.diff(first)),
                     pa.ListArray.from_arrays(bounds, pa.array(term.astype(np.int32))),
                     pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int32)))], ["id", "n", "terms", "counts"])

    kind = dict(docs.dtypes)[key]
    return docs.select(F.col(key).alias("id"), "text").mapInArrow(
        run, f"id {kind}, n long, terms array<int>, counts array<int>")


class Block:
    """Some documents as postings: the documents of each term, and what the term adds to their scores at weight 1."""

    def __init__(self, batch: pa.RecordBatch, n_terms: int, documents: int, total: int):
        lengths = batch.column("n").to_numpy().astype(object if 50 * documents >= 2 ** 40 else np.int64)
        scale = (50 + 50 * lengths * documents // total).astype(np.int64)
        lists = batch.column("terms")
        bounds = lists.offsets.to_numpy()
        term = lists.values.to_numpy()[bounds[0]:bounds[-1]]
        count = batch.column("counts").flatten().to_numpy().astype(np.int64)
        doc = np.repeat(np.arange(len(batch)), np.diff(bounds))
        value = 1_000_000_000 * count // (1_000 * count + 20 * scale[doc])
        order = np.argsort(term, kind="stable")
        self.doc, self.value = doc[order], value[order]
        self.first = np.searchsorted(term[order], np.arange(n_terms + 1))
        self.size = len(batch)
        self.most = np.zeros(n_terms, np.int64)  # the most that a term adds to any document here
        held = np.flatnonzero(np.diff(self.first))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.value, self.first[held])

    def of(self, term: int) -> slice:
        return slice(self.first[term], self.first[term + 1])

    def by_mask(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every document, its group of those that hold the same terms, and for each group its terms as bits."""
        group, masks = np.zeros(self.size, np.int64), np.zeros((1, 0), np.uint64)
        for word in range(0, len(query), 64):
            mask = np.zeros(self.size, np.uint64)
            for bit, term in enumerate(query[word:word + 64]):
                mask[self.doc[self.of(term)]] |= np.uint64(1 << bit)
            distinct, code = np.unique(mask, return_inverse=True)
            if word:
                both, code = np.unique(group * len(distinct) + code, return_inverse=True)
                masks = np.column_stack([masks[both // len(distinct)], distinct[both % len(distinct)]])
            else:
                masks = distinct[:, None]
            group = code
        return group, masks

    def scores(self, docs: np.ndarray, query: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """The scores of some documents, given in ascending order."""
        total = np.zeros(len(docs), np.int64)
        for term, weight in zip(query, weights):
            held = self.doc[self.of(term)]
            if len(held):
                at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
                total += np.where(held[at] == docs, weight * self.value[self.of(term)][at], 0)
        return total

    def best(self, query: np.ndarray, weights: np.ndarray, top: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores: all that can be among the ``top`` best here with a score of at least ``least``."""
        none = np.zeros(0, np.int64)
        most = weights * self.most[query]
        if most.sum() < least:
            return none, none
        group, masks = self.by_mask(query)
        bits = np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")[:, :len(query)]
        bound = bits @ most  # the best score that each mask allows
        by_bound = np.argsort(-bound, kind="stable")
        rank = np.empty(len(by_bound), np.int64)
        rank[by_bound] = np.arange(len(by_bound))
        docs = np.argsort(rank[group], kind="stable")
        ends, bound = np.cumsum(np.bincount(group)[by_bound]), bound[by_bound]
        found, scores, at = none, none, 0
        while at < len(bound) and bound[at] >= least:
            start = ends[at - 1] if at else 0
            # Whole masks, until there are enough documents to raise the bar.
            after = min(int(np.searchsorted(ends, start + top)) + 1, int(np.searchsorted(-bound, -least, "right")))
            some = np.sort(docs[start:ends[after - 1]])
            found, scores = np.append(found, some), np.append(scores, self.scores(some, query, weights))
            if len(scores) >= top:
                least = max(least, int(np.partition(scores, -top)[-top]))
            at = after
        return found[scores >= least], scores[scores >= least]


def search_block(items: list[np.ndarray], docs: DataFrame, key: str, top: int) -> DataFrame:
    """Rows (item, id, score): each task's best documents for the items, given as their distinct terms."""
    vocabulary = np.unique(np.concatenate([*items, np.zeros(1, np.uint64)]))
    held = stored(postings(docs, vocabulary, key), "postings")
    size = held.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    documents, total = size[0], max(1, size[1] or 0)
    frequency = np.zeros(len(vocabulary), np.int64)
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the items' terms at most
        frequency[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in frequency.tolist()])
    queries = [np.searchsorted(vocabulary, x) for x in items]
    kind = dict(held.dtypes)["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple[pa.Array, np.ndarray]] = [None] * len(queries)
        for batch in batches:
            block, ids = Block(batch, len(weight), documents, total), batch.column("id")
            for i, query in enumerate(queries):
                full = kept[i] is not None and len(kept[i][1]) >= top
                found, scores = block.best(query, weight[query], top, int(kept[i][1][-1]) if full else 1)
                if len(found):
                    names = ids.take(pa.array(found))
                    if kept[i] is not None:
                        names, scores = pa.concat_arrays([kept[i][0], names]), np.append(kept[i][1], scores)
                    rows = pa.table({"id": names, "score": scores})
                    order = rows.sort_by([("score", "descending"), ("id", "ascending")]).slice(0, top)
                    kept[i] = order["id"].combine_chunks(), order["score"].to_numpy()
        for i, best in enumerate(kept):
            if best is not None:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(best[1]), i, np.int32)), best[0], pa.array(best[1])], ["item", "id", "score"])

    return held.where(F.size("terms") > 0).mapInArrow(run, f"item int, id {kind}, score long")


def search(items: DataFrame, docs: DataFrame, top: int = TOP, item_key: str = "item_id", key: str = "doc_id",
           block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Rows (item_key, rank, key, score): for each item its ``top`` best documents with a score above 0.

    Both inputs have a key and a ``text``; other columns are ignored. Equal scores rank by
    ascending key, null last. A null text has no terms; items without terms, or without a
    document that shares one, have no rows. Items that repeat key and text count once;
    of those that repeat only the key, the terms are put together. Repeated documents rank once each.
    """
    spark = items.sparkSession
    items = items.select(F.col(item_key).alias("item"), "text").groupBy("item") \
        .agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text"))
    kind = dict(items.dtypes)["item"]
    blocks, found = max(1, math.ceil(items.count() / block_items)), None
    for block in range(blocks):
        # A block's size varies a little with the hash; its terms are all that a task holds of the items.
        part = items.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item").collect()
        names = spark.createDataFrame([(i, r["item"]) for i, r in enumerate(part)], f"item int, name {kind}")
        best = search_block(query_terms([r["text"] for r in part]), docs, key, top) \
            .join(F.broadcast(names), "item").select(F.col("name").alias("item"), "id", "score")
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top) \
        .select(F.col("item").alias(item_key), "rank", F.col("id").alias(key), "score")


def search_report(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's best documents for each of its benchmark items."""
    return search(table(spark, folder, "benchmark"), table(spark, folder, "documents"))
