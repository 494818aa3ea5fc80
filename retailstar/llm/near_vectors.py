"""Near-duplicate embeddings by exact cosine, in tiles and leading dimensions first.

Vectors are rotated so that the dimensions that vary most come first. Tiles of vectors
are compared pairwise: the product over the leading dimensions, plus the product of
what the remaining ones can add at most (their norms), rules out nearly all pairs
early; only what is left is followed to the end and decided in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.common import components, positions, salts, stored, table

TILE = 4096
#: The rotation is fitted on so many vectors. It decides the speed alone: every rotation gives the same links.
FITTED = 10_000
CODE_BITS = 12


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null or empty, all components finite, not all zero."""
    broken = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~broken & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(sample: np.ndarray) -> np.ndarray:
    """Principal axes of unit vectors as columns, the one that varies most first."""
    return np.linalg.eigh(sample.T @ sample)[1][:, ::-1]


def unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that no square overflows
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def close_pairs(x: np.ndarray, y: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rotated unit vectors whose cosine reaches the threshold."""
    d = x.shape[1]
    steps = sorted({max(1, 3 * d // 8), max(1, 5 * d // 8), d})
    slack = 1e-5  # of single precision in the first step

    def ends(z: np.ndarray, k: int) -> np.ndarray:
        return np.sqrt(np.maximum(0, 1 - (z[:, :k] ** 2).sum(axis=1)))

    k = steps[0]
    lead_x = np.hstack([x[:, :k], ends(x, k)[:, None]]).astype(np.float32)
    lead_y = np.hstack([y[:, :k], ends(y, k)[:, None]]).astype(np.float32)
    a, b = np.divmod(np.flatnonzero(lead_x @ lead_y.T >= threshold - slack), len(y))
    for k in steps[1:]:
        rest_x, rest_y, kept = ends(x, k), ends(y, k), []
        for i in range(0, len(a), 1 << 16):
            u, v = a[i:i + (1 << 16)], b[i:i + (1 << 16)]
            product = np.einsum("ij,ij->i", x[u, :k], y[v, :k])
            kept.append(product + (rest_x[u] * rest_y[v] + slack if k < d else 0) >= threshold)
        keep = np.concatenate(kept) if kept else np.zeros(0, bool)
        a, b = a[keep], b[keep]
    return a, b


def join_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked items; every item points at its group's smallest index."""
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        open_ = low < high
        if not open_.any():
            break
        np.minimum.at(root, high[open_], low[open_])
        while (root[root] != root).any():
            root = root[root]
    return root


def compare_tiles(left: pa.StructScalar, right: pa.StructScalar, axes: np.ndarray, same: bool,
                  threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(node, number of linked vectors, a node of its group) for the nodes of two tiles that have links.

    Very similar vectors can make as many pairs as the tile is large, squared; they are
    counted here and leave one row per vector.
    """
    def open_tile(tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = tile.values
        vectors = rows.field("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64)
        return rows.field("node").to_numpy(), rows.field("copies").to_numpy(), unit(vectors.reshape(len(rows), -1)) @ axes

    nodes, copies, x = open_tile(left)
    y, shift = x, 0
    if not same:
        other, more, y = open_tile(right)
        shift, nodes, copies = len(x), np.concatenate([nodes, other]), np.concatenate([copies, more])
    links, root = np.zeros(len(nodes)), np.arange(len(nodes))
    for i in range(0, len(x), 512):
        a, b = close_pairs(x[i:i + 512], y, threshold)
        a, b = a + i, b + shift
        if same:
            a, b = a[a < b], b[a < b]
        links += np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
        root = join_roots(root, a, b)
    found = np.flatnonzero(links)
    return nodes[found], links[found].astype(np.int64), nodes[root[found]]


def link_vectors(df: DataFrame, threshold: float = 0.9, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per input row: key, n_links, component_id, kept.

    ``n_links`` counts the other rows within the threshold, ``component_id`` is the
    smallest key that links lead to, ``kept`` marks the row with that key. Vectors
    without a direction (null, zero, null or non-finite parts) link with nothing;
    vectors of different length neither. Equal vectors are compared once, and are
    linked with each other. Other columns are ignored.
    """
    spark = df.sparkSession
    rows = df.select(F.col(key).alias("id"), F.col(vector).alias("vector"), usable(F.col(vector)).alias("ok"))
    rows = rows.withColumn("h1", F.xxhash64("vector")).withColumn("h2", F.xxhash64(F.lit("2nd"), "vector"))
    alone = rows.where("not ok").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    distinct = stored(rows.where("ok").groupBy("h1", "h2").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("vector").alias("vector"),
    ).withColumn("node", F.monotonically_increasing_id()).withColumn("dims", F.size("vector")), "vectors")

    axes: dict[int, np.ndarray] = {}
    sample = distinct.select("h1", "dims", "vector").orderBy("h1").limit(FITTED).toPandas()
    for dims, group in sample.groupby("dims"):
        axes[int(dims)] = rotation(unit(np.stack(group["vector"]).astype(np.float64)))

    @F.arrow_udf("int")
    def code(vectors: pa.Array) -> pa.Array:
        """Signs along the leading axes: near-duplicates mostly share them, and so a tile."""
        out = np.zeros(len(vectors), np.int32)
        sizes = np.diff(vectors.offsets.to_numpy())
        for dims in np.unique(sizes):
            at = np.flatnonzero(sizes == dims)
            x = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)
            lead = x @ axes.get(int(dims), np.eye(dims))[:, :CODE_BITS] > 0
            out[at] = lead @ (1 << np.arange(lead.shape[1])[::-1])
        return pa.array(out)

    coded = stored(distinct.select("node", "copies", "vector", "dims", code("vector").alias("code"),
                                   F.pmod("h1", F.lit(salts(spark))).alias("part")), "vectors")
    placed = positions(coded, ["dims"], ["code", "part"], ["node"], "place")
    tiles = stored(placed.groupBy("dims", F.floor(F.col("place") / TILE).alias("tile"))
                   .agg(F.collect_list(F.struct("node", "copies", "vector")).alias("rows")), "tiles")
    last = tiles.groupBy("dims").agg(F.max("tile").alias("last"))
    pairs = tiles.select("dims", "tile").join(last, "dims") \
        .select("dims", F.col("tile").alias("i"), F.explode(F.sequence("tile", "last")).alias("j"))
    n_pairs = pairs.count()
    both = pairs.join(tiles.select("dims", F.col("tile").alias("i"), F.col("rows").alias("left")), ["dims", "i"]) \
        .join(tiles.select("dims", F.col("tile").alias("j"), F.col("rows").alias("right")), ["dims", "j"]) \
        .repartition(max(1, n_pairs), "dims", "i", "j")  # a pair of tiles is a task's worth of work

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dims, i, j, left, right in zip(*(batch.column(c) for c in ("dims", "i", "j", "left", "right"))):
                turned = axes.get(dims.as_py(), np.eye(dims.as_py()))
                found = compare_tiles(left, right, turned, i == j, threshold)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["node", "links", "other"])

    links = stored(both.select("dims", "i", "j", "left", "right")
                   .mapInArrow(compare, "node long, links long, other long"), "links")
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(links.select(F.col("node").alias("a"), F.col("other").alias("b")))
    known = distinct.select("h1", "h2", "id", "copies", "node").join(counted, "node", "left").join(groups, "node", "left") \
        .withColumn("component", F.coalesce("component", "node"))
    names = known.groupBy("component").agg(F.min("id").alias("component_id"))
    known = known.join(names, "component").select(
        "h1", "h2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.where("ok").join(known, ["h1", "h2"]).select("id", "n_links", "component_id").unionByName(alone) \
        .select(F.col("id").alias(key), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every vector of the folder."""
    return link_vectors(table(spark, folder, "embeddings"))
