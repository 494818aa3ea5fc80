"""Compressed vectors: a few small integers per vector that name entries of learned codebooks.

A vector is cut into equal parts, and each part position has a codebook of its own.
Everything is computed in whole numbers, so a code depends neither on the order of
the rows nor on the machine. Matrix products still run at the speed of floating point:
integers are broken into limbs so short that no sum of products reaches 2**53, where
doubles stop being exact, and the products are put together again in 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.common import stored, table

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """``x`` as doubles below 2**bits in size, the lowest limb first: x = sum(limb[i] << i * bits)."""
    out = []
    while True:
        rest = x >> bits
        if not (rest + (rest < 0)).any():  # what is left fits one signed limb
            return [*out, x.astype(np.float64)]
        out.append((x - (rest << bits)).astype(np.float64))
        x = rest


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of 64-bit integers, exact wherever the result fits 64 bits."""
    bits = (53 - max(1, a.shape[1]).bit_length()) // 2
    right = limbs(b, bits)
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(right):
            if (i + j) * bits < 64:
                total += (x @ y.T).astype(np.int64) << ((i + j) * bits)
    return total


def nearest(x: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first nearest entry of ``book`` for each row of ``x``, and the squared distance to it."""
    distance = (book * book).sum(axis=1) - 2 * exact_products(x, book)
    found = distance.argmin(axis=1)
    return found, distance[np.arange(len(x)), found] + (x * x).sum(axis=1)


def largest(dims: int) -> int:
    """Integers of this size still have squared distances, over ``dims`` components, that fit 64 bits."""
    return int((2 ** 60 / max(1, dims)) ** 0.5)


def whole_numbers(rows: DataFrame, dims: int) -> DataFrame:
    """Rows (id, label, x) of rows (id, label, vector): ``x`` holds ``dims`` 32-bit integers, floor(4096 * component)."""
    kinds = dict(rows.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector")
            bounds = vectors.offsets.to_numpy()
            sizes = np.diff(bounds)
            at = np.repeat(np.arange(len(sizes)) * dims - bounds[:-1], sizes) + np.arange(bounds[0], bounds[-1])
            x = np.zeros(len(sizes) * dims, "<i4")
            values = vectors.values.to_numpy(zero_copy_only=False)[bounds[0]:bounds[-1]].astype(np.float64)
            x[at] = np.floor(SCALE * values)
            blob = pa.Array.from_buffers(pa.binary(), len(sizes), [
                None, pa.py_buffer((np.arange(len(sizes) + 1) * dims * 4).astype(np.int32)), pa.py_buffer(x)])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), blob], ["id", "label", "x"])

    return rows.select("id", "label", "vector").mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, x binary")


def parts_of(blobs: pa.Array, parts: int) -> np.ndarray:
    """The vectors of a batch as 64-bit integers, indexed by part, vector and place in the part."""
    x = np.frombuffer(b"".join(blobs.to_pylist()), "<i4").astype(np.int64)
    return x.reshape(len(blobs), parts, -1).transpose(1, 0, 2)


def next_books(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Replaces each entry by the mean, rounded down, of the parts nearest to it; unused ones stay.

    Every task hands on one sum per component of the codebooks, however many vectors it holds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, uses = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for p, x in enumerate(parts_of(batch.column("x"), len(books))):
                found, _ = nearest(x, books[p])
                order = np.argsort(found, kind="stable")
                used, first, count = np.unique(found[order], return_index=True, return_counts=True)
                if len(used):
                    sums[p, used] += np.add.reduceat(x[order], first, axis=0)
                    uses[p, used] += count
        part, entry, place = np.indices(books.shape).reshape(3, -1).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(place), pa.array(sums.ravel()), pa.array(uses[part, entry])],
            ["part", "entry", "place", "total", "uses"])

    sums = vectors.select("x").mapInArrow(run, "part int, entry int, place int, total long, uses long") \
        .groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("uses").alias("uses"))
    out = books.copy()
    for r in sums.where("uses > 0").collect():  # at most as many rows as the codebooks have components
        out[r.part, r.entry, r.place] = int(r.total) // r.uses
    return out


def compress_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Rows (key, label, codes, error) and the codebooks, indexed by part, entry and place in the part.

    ``codes`` holds the entry of each part, ``error`` the squared distance to the entries in
    units of 1/4096. Codebooks start as the parts of the vectors with the smallest keys (null
    last; equal keys by their components). Left out are vectors that are null, hold null or
    non-finite components, or components so large that distances exceed 64 bits (beyond
    32,768 for 64 components). Shorter vectors count as if filled up with zeros.
    Repeated rows are coded once each; an empty table gives none.
    """
    v = F.col(vector)
    size = df.agg(F.max(F.size(v))).first()[0] or 0
    dims = -(-max(size, 1) // parts) * parts
    most = min(largest(dims), 2 ** 31 - 1) / SCALE
    usable = v.isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < most))
    rows = df.where(usable).select(F.col(key).alias("id"), F.col(label).alias("label"), v.alias("vector"))
    vectors = stored(whole_numbers(rows, dims), "vectors")
    first = [r.x for r in vectors.orderBy(F.col("id").asc_nulls_last(), "x").limit(entries).collect()]
    books = parts_of(pa.array(first, pa.binary()), parts) if first else np.zeros((parts, 1, dims // parts), np.int64)
    for _ in range(rounds if first else 0):
        books = next_books(vectors, books)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, errors = zip(*(nearest(x, book) for x, book in zip(parts_of(batch.column("x"), parts), books)))
            codes = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * parts),
                                             pa.array(np.stack(found, 1).ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), codes, pa.array(sum(errors))], ["id", "label", "codes", "error"])

    kinds = dict(vectors.dtypes)
    coded = vectors.mapInArrow(run, f"id {kinds['id']}, label {kinds['label']}, codes array<int>, error long")
    return coded.select(F.col("id").alias(key), F.col("label").alias(label), "codes", "error"), books


def code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every vector of the folder, the error of all vectors with its label, and the codebooks' checksum."""
    coded, books = compress_vectors(table(spark, folder, "embeddings"))
    coded = stored(coded, "codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))) \
        .select("vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
