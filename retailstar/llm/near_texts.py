"""Near-duplicate texts by order min-hash, verified by banded alignment.

A text is a sequence of five-word k-mers, each labelled with its occurrence number.
One sketch value samples the k-mers with the smallest hashes and keeps them in text
order, so it survives small edits but not reordering. Texts that share a value are
candidates; those it misses are found by a join on each text's first k-mers. Two texts
are linked if an alignment of their k-mer sequences within a diagonal band keeps at
least 80 % of all k-mers of both.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.llm.common import Workspace, components, stored, table
from retailstar.llm.statistics import repeated
from retailstar.llm.words import Slice, mix, slices, words

SHINGLE = 5
SIMILARITY = 0.8
#: Sketch values per text, and k-mers per value. Texts of similarity 0.8 share a value
#: with probability of about 0.8**3.
VALUES, SAMPLED = 20, 3
NEXT = (1,)

#: Texts chosen by hash that all others of a large group are compared with.
LEADERS = 3
#: Groups of up to so many texts are compared completely.
SMALL = 8

#: One text in so many, but at least about ``SAMPLE``, and at most ``ORDERED`` of their k-mers tell which k-mers are common.
#: With a fixed number of texts, k-mers of ever larger groups would count as rare as the table grows.
RATE, SAMPLE, ORDERED = 16, 4_000, 200_000
#: A k-mer's texts are split into parts of about so many.
PART = 256
#: About so many k-mers are handled at once.
BATCH = 1 << 17
#: Bits per k-mer, and at most, of the filter that tells which k-mers can stand in several components.
FILTER, LARGEST = 8, 1 << 27

#: 64-bit words of a text's parities, and how many are left when they are folded.
PARITIES, FOLDED = 16, 4

_SEEDS = mix(np.arange(1, VALUES + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_NONE = np.uint64(2 ** 64 - 1)


def shingles(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the k-mers of a slice's texts, and where each text's begin.

    A text of fewer than five words has one k-mer of all its words; one without words has none.
    """
    hashes, owner, first = words(part, lower=True)
    n = np.diff(first)
    out = mix(hashes)
    index, left = np.arange(len(hashes)), first[1:][owner] - np.arange(len(hashes))
    for step in range(1, SHINGLE):
        there = left > step
        out[there] = mix(out[there] + hashes[index[there] + step])
    keep = (left >= SHINGLE) | (index == first[:-1][owner])
    sizes = np.where(n > 0, np.maximum(n - SHINGLE + 1, 1), 0)
    return out[keep], np.concatenate([[0], np.cumsum(sizes)])


def sketches(kmers: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The sketch values, one row per text that has k-mers."""
    full = np.flatnonzero(np.diff(first))
    starts, sizes = first[:-1][full], np.diff(first)[full]
    owner = np.repeat(np.arange(len(full)), sizes)
    label = np.zeros(len(kmers), np.uint64)
    again = np.flatnonzero(repeated(kmers ^ mix(owner.astype(np.uint64) + np.uint64(1))))
    if len(again):
        order = again[np.lexsort((again, kmers[again], owner[again]))]
        new = np.ones(len(order), bool)
        new[1:] = (kmers[order][1:] != kmers[order][:-1]) | (owner[order][1:] != owner[order][:-1])
        run = np.flatnonzero(new)
        label[order] = np.arange(len(order)) - np.repeat(run, np.diff(np.append(run, len(order))))
    labelled = kmers + label * np.uint64(0xD6E8FEB86659FD93)
    values = np.empty((len(full), VALUES), np.uint64)
    for v, seed in enumerate(_SEEDS):
        x = (labelled ^ seed) * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(29)
        picked = []
        for _ in range(SAMPLED):
            low = np.minimum.reduceat(x, starts)
            at = np.flatnonzero(x == low[owner])
            at = at[np.unique(owner[at], return_index=True)[1]]
            picked.append(np.where(low == _NONE, -1, at))
            x[at] = _NONE
        places = np.sort(np.stack(picked), axis=0)
        value = np.full(len(full), seed)
        for place in places:
            value = np.where(place < 0, value, mix(value + labelled[place]))
        values[:, v] = value
    return values


def parities(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One bit per class of 32-bit k-mer hashes: whether the text has an odd number of them. One row per text that has k-mers.

    Two texts differ in at least as many k-mers as in bits.
    """
    starts = first[:-1][np.diff(first) > 0]
    word, bit = hashes & np.uint32(PARITIES - 1), np.uint64(1) << (hashes >> np.uint32(8) & np.uint32(63)).astype(np.uint64)
    return np.stack([np.bitwise_xor.reduceat(np.where(word == w, bit, np.uint64(0)), starts) for w in range(PARITIES)], axis=1)


def kept_kmers(a: np.ndarray, b: np.ndarray, need: int) -> int:
    """How many k-mers of ``a`` an alignment within the band keeps in ``b``; 0 if under ``need``.

    Equal ends are matched first. The band is as wide as ``need`` allows: a path that
    leaves it drops too many k-mers. One integer holds a column of the band, a 0 bit
    for each kept k-mer, and moves down with the diagonal.
    """
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    head = int(differ[0]) if len(differ) else n
    a, b, n = a[head:], b[head:], n - head
    differ = np.flatnonzero(a[len(a) - n:][::-1] != b[len(b) - n:][::-1])
    tail = int(differ[0]) if len(differ) else n
    a, b = a[:len(a) - tail], b[:len(b) - tail]
    kept, need = head + tail, need - head - tail
    if need <= 0 and not (len(a) and len(b)):
        return kept
    coarse = a.dtype == np.uint8
    if coarse:
        shared = np.minimum(np.bincount(a, minlength=256), np.bincount(b, minlength=256)).sum()
    else:
        both = np.intersect1d(a, b)
        shared = min(np.isin(a, both).sum(), np.isin(b, both).sum())
    if shared < need:
        return 0
    up, down = len(b) - max(need, 0), len(a) - max(need, 0)  # k-mers that b and a may drop
    # Where each value stands in a: few values stand in many places, and many values in few.
    places: dict[int, list[int]] = {}
    masks: dict[int, int] = {}
    if coarse:
        masks = {x: int.from_bytes(np.packbits(a == x, bitorder="little").tobytes(), "little") for x in np.unique(a).tolist()}
    else:
        for i, x in enumerate(a.tolist()):
            places.setdefault(x, []).append(i)
    column, base, width = 0, 0, 0  # the band covers rows base to base + width of a
    for j, y in enumerate(b.tolist()):
        low, high = max(0, j - up), min(len(a), j + down + 1)
        if low > base:
            gone = min(low - base, width)
            kept += gone - (column & ((1 << gone) - 1)).bit_count()
            column >>= gone
            width -= gone
            base = low
        if high - base > width:
            column |= ((1 << (high - base - width)) - 1) << width
            width = high - base
        match, at = masks.get(y, 0) >> base, places.get(y, ())
        for i in range(bisect_left(at, base), len(at)):
            if at[i] >= base + width:
                break
            match |= 1 << (at[i] - base)
        match &= column
        if match:
            column = ((column + match) | (column - match)) & ((1 << width) - 1)
    kept += width - column.bit_count()
    return kept if kept >= need + head + tail else 0


def similar(a: np.ndarray, b: np.ndarray, threshold: float = SIMILARITY) -> bool:
    """Whether the kept k-mers are at least ``threshold`` of all k-mers of both texts."""
    need = int(np.ceil(threshold * (len(a) + len(b)) / (1 + threshold) - 1e-9))
    return need <= min(len(a), len(b)) and kept_kmers(a, b, need) >= need > 0


def sketch_texts(docs: DataFrame) -> DataFrame:
    """Rows (row, id, h1, h2, n, sketch, parity, coarse, kmers) of docs with (row, id, text).

    ``kmers`` holds 32-bit hashes, ``coarse`` their lowest bytes, ``parity`` their :func:`parities`.
    """
    kind = dict(docs.dtypes)["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                kmers, first = shingles(part)
                full = np.diff(first) > 0
                values = sketches(kmers, first) if full.any() else np.zeros((0, VALUES), np.uint64)
                short = (kmers >> np.uint64(32)).astype("<u4")
                odd = parities(short, first) if full.any() else np.zeros((0, PARITIES), np.uint64)
                blob = pa.Array.from_buffers(pa.binary(), len(part), [
                    None, pa.py_buffer((first * 4).astype(np.int32)), pa.py_buffer(short)])
                coarse = pa.Array.from_buffers(pa.binary(), len(part), [
                    None, pa.py_buffer(first.astype(np.int32)), pa.py_buffer(short.astype(np.uint8))])
                offsets = np.concatenate([[0], np.cumsum(full)]).astype(np.int32)
                rows = batch.slice(part.first, len(part))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(c) for c in ("row", "id", "h1", "h2")),
                     pa.array(np.diff(first)), *(pa.ListArray.from_arrays(offsets * x.shape[1], x.ravel().view(np.int64)) for x in (values, odd)), coarse, blob],
                    ["row", "id", "h1", "h2", "n", "sketch", "parity", "coarse", "kmers"])

    hashed = docs.withColumn("text", F.coalesce("text", F.lit(""))) \
        .select("row", "id", "text", F.xxhash64("text").alias("h1"), F.xxhash64(F.lit("2nd"), "text").alias("h2"))
    return hashed.mapInArrow(run, f"row long, id {kind}, h1 long, h2 long, n long, sketch array<long>, parity array<long>, coarse binary, kmers binary")


def needed(na: Column, nb: Column) -> Column:
    """How many k-mers two similar texts of ``na`` and ``nb`` k-mers have in common at least."""
    return F.ceil((na + nb) * (SIMILARITY / (1 + SIMILARITY)) - 1e-6)


def can_be_similar(na: Column, nb: Column, x: Sequence[Column], y: Sequence[Column]) -> Column:
    """Whether two texts are of similar length and their parities ``x`` and ``y`` differ in few enough bits."""
    differ = reduce(add, (F.bit_count(p.bitwiseXOR(q)) for p, q in zip(x, y)))
    return (needed(na, nb) <= F.least(na, nb)) & (differ <= na + nb - 2 * needed(na, nb))


def verified(pairs: DataFrame, texts: DataFrame, keep: Workspace) -> DataFrame:
    """The pairs (a, b) of nodes whose texts are similar; ``pairs`` and ``texts`` (node, n, parity, coarse, kmers) are stored tables.

    Most pairs are ruled out before their texts are moved: by length and parities, and then by one byte of each
    k-mer. Equal k-mers have equal bytes, so bytes that align too badly settle it.
    """
    def run(batches: Iterator[pa.RecordBatch], kind: str) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [similar(np.frombuffer(x.as_buffer(), kind), np.frombuffer(y.as_buffer(), kind))
                    for x, y in zip(batch.column("x"), batch.column("y"))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def aligned(some: DataFrame, column: str, kind: str) -> DataFrame:
        left, right = (texts.select(F.col("node").alias(s), F.col(column).alias(t)).join(some.select(s).distinct(), s, "left_semi")
                       for s, t in (("a", "x"), ("b", "y")))
        return some.join(left, "a").join(right, "b").select("a", "b", "x", "y") \
            .mapInArrow(lambda batches: run(batches, kind), "a long, b long")

    left, right = (texts.select(F.col("node").alias(s), F.struct("n", "parity").alias(t)) for s, t in (("a", "x"), ("b", "y")))
    near = pairs.join(left, "a").join(right, "b").where(can_be_similar(F.col("x.n"), F.col("y.n"), *(
        [F.get(f"{t}.parity", F.lit(i)) for i in range(PARITIES)] for t in "xy"))).select("a", "b")
    return aligned(keep(aligned(keep(near, "near"), "coarse", "u1"), "near"), "kmers", "<u4")


def group_keys(sketch: Column) -> Column:
    """Keys of a text's groups: pairs of its sketch values.

    Two common values of 20 single out similar texts much better than one does: texts
    that only share a passage rarely meet. Those of similarity 0.8 share ten values
    on average, and rarely miss all 20 pairs; :func:`remaining_pairs` finds those that do.
    """
    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(VALUES - 1)), lambda i: F.array(*[
        F.xxhash64(i, F.lit(n), F.get(sketch, i), F.get(sketch, (i + step) % VALUES)) for n, step in enumerate(NEXT)])))


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Pairs (a, b) to compare in the groups of ``members`` (key, node, component, size, weight).

    In small groups every text meets every other, in larger ones a few leaders: the text
    with the largest groups, as the original of many edited copies shares values with all
    of them, and others by hash. Texts of one component don't meet again.
    """
    few = members.where(F.col("size") <= SMALL).groupBy("key") \
        .agg(F.sort_array(F.collect_list(F.struct("node", "component"))).alias("all")) \
        .select("all", F.posexplode("all").alias("i", "x")) \
        .select("x", F.explode(F.slice("all", F.col("i") + 2, SMALL)).alias("y")) \
        .where("x.component <> y.component").select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))
    many = members.where(F.col("size") > SMALL)
    orders = [F.col("weight"), *[F.xxhash64("node", F.lit(i)) for i in range(LEADERS)]]
    leaders = many.groupBy("key").agg(F.array_distinct(F.array(*[
        F.max_by(F.struct("node", "component"), F.struct(order, F.col("node"))) for order in orders])).alias("leaders"))
    # A text is in at most as many groups as it has keys, so its leaders fit in one row.
    met = many.join(leaders, "key").groupBy("node", "component") \
        .agg(F.array_distinct(F.flatten(F.collect_set("leaders"))).alias("leaders"))
    led = met.withColumn("leader", F.explode(F.filter("leaders", lambda x: x["component"] != F.col("component")))) \
        .select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b"))
    return few.unionByName(led).distinct()


def labelled_kmers(kmers: np.ndarray) -> np.ndarray:
    """Different 64-bit values for a text's k-mers, ascending; the n-th copies of one k-mer are equal in all texts."""
    ordered = np.sort(kmers).astype(np.uint64)
    new = np.ones(len(ordered), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    run = np.flatnonzero(new)
    copy = np.arange(len(ordered)) - np.repeat(run, np.diff(np.append(run, len(ordered))))
    return np.sort(mix(ordered | copy.astype(np.uint64) << np.uint64(32))).view(np.int64)


def short_batches(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about ``BATCH`` k-mers in ``column``, or more if one text has more."""
    for batch in batches:
        ends = np.cumsum([len(x.as_buffer()) // 4 for x in batch.column(column)])
        cuts = np.flatnonzero(np.diff(ends // BATCH)) + 1 if len(ends) else []
        for start, end in zip([0, *cuts], [*cuts, len(ends)]):
            yield batch.slice(start, end - start)


def kmer_filter(kmers: DataFrame) -> np.ndarray:
    """A bit map with the bits of all ``kmers`` set, picked by their last bits. Its size is bounded; a full one lets more k-mers pass."""
    bits = min(LARGEST, max(1 << 15, 1 << (FILTER * kmers.count()).bit_length()))
    place = F.col("kmer").bitwiseAND(F.lit(bits - 1))
    found = np.zeros((bits >> 15, 1 << 12), np.uint8)
    for part, block in kmers.groupBy(F.shiftright(place, 15).alias("part")) \
            .agg(F.bitmap_construct_agg(place.bitwiseAND(F.lit((1 << 15) - 1)))).collect():
        found[part] = np.frombuffer(block, np.uint8)
    return found.ravel()


def ordered(batches: Iterator[pa.RecordBatch], common: np.ndarray, seen: np.ndarray, whole: bool = False) -> Iterator[pa.RecordBatch]:
    """The batches with ``firsts`` instead of ``kmers``: the first k-mers of every text in one order for all texts.

    K-mers are ordered by how often they were ``seen``, those not in ``common`` first. A
    similar text lacks at most a fifth of the k-mers, so one more than that are taken.
    """
    for batch in short_batches(batches, "kmers"):
        firsts, others = [], [c for c in batch.schema.names if c != "kmers"]
        for blob in batch.column("kmers"):
            x = labelled_kmers(np.frombuffer(blob.as_buffer(), "<u4"))
            if len(common):
                at = np.minimum(np.searchsorted(common, x), len(common) - 1)
                x = x[np.argsort(np.where(common[at] == x, seen[at], 0), kind="stable")]
            firsts.append((x if whole else x[:len(x) - int(np.ceil(SIMILARITY * len(x) - 1e-6)) + 1]).tobytes())
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), pa.array(firsts, pa.binary())], [*others, "firsts"])


def placed(batches: Iterator[pa.RecordBatch], only: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Rows (kmer, node, component, place) of :func:`ordered` batches, without k-mers that the :func:`kmer_filter` ``only`` rules out."""
    for batch in short_batches(batches, "firsts"):
        taken = [len(x.as_buffer()) // 8 for x in batch.column("firsts")]
        kmers = np.frombuffer(b"".join(x.as_buffer() for x in batch.column("firsts")), np.int64)
        rows = np.repeat(np.arange(len(taken)), taken)
        place = (np.arange(len(rows)) - np.repeat(np.cumsum(taken) - taken, taken)).astype(np.int32)
        if only is not None:
            bit = kmers & (8 * len(only) - 1)
            left = (only[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
            kmers, rows, place = kmers[left], rows[left], place[left]
        yield pa.RecordBatch.from_arrays(
            [pa.array(kmers), batch.column("node").take(pa.array(rows)), batch.column("component").take(pa.array(rows)), pa.array(place)],
            ["kmer", "node", "component", "place"])


PLACED = "kmer long, node long, component long, place int"


def first_kmers(nodes: DataFrame, common: np.ndarray, seen: np.ndarray) -> DataFrame:
    """``nodes`` with their first k-mers, :func:`ordered`, in ``firsts`` instead of all in ``kmers``."""
    return nodes.mapInArrow(lambda batches: ordered(batches, common, seen), nodes.drop("kmers").withColumn("firsts", F.lit(b"")).schema)


def prefixes(nodes: DataFrame, common: np.ndarray, seen: np.ndarray, whole: bool = False, only: np.ndarray | None = None) -> DataFrame:
    """The first k-mers, or the ``whole`` texts, of ``nodes`` (node, component, kmers) in rows, in one step."""
    return nodes.select("node", "component", "kmers").mapInArrow(lambda batches: placed(ordered(batches, common, seen, whole), only), PLACED)


def remaining_pairs(nodes: DataFrame, keep: Workspace, groups: DataFrame | None = None) -> DataFrame:
    """All pairs (a, b) of ``nodes`` (node, component, n, parity, kmers) that can be similar and lie in different components.

    ``groups`` (node, component) can give the components instead, and counts out the nodes that it lacks. It
    meets the first k-mers only, so whole texts are neither moved nor stored again.

    Similar texts have a k-mer in common among their first ones. Up to the first common
    one all k-mers differ, which bounds how far back it can stand in both. Where the first k-mers
    of one text end before the other's, all that both have in common are counted, which bounds
    the rest. The order puts common k-mers last; it comes from a sample and decides only how many
    pairs are made. The texts of a frequent k-mer are split over many tasks.
    """
    def parted(rows: DataFrame) -> DataFrame:
        return rows if groups is None else rows.join(groups, "node")

    none = np.zeros(0, np.int64)
    step = max(1, min(RATE, (nodes if groups is None else groups).count() // SAMPLE))
    often = prefixes(parted(nodes.where(F.pmod(F.xxhash64("node"), F.lit(step)) == 0)), none, none, whole=True) \
        .groupBy("kmer").count().where("count > 2").orderBy(F.desc("count"), "kmer").limit(ORDERED) \
        .toPandas().sort_values("kmer")
    folded = [reduce(Column.bitwiseXOR, (F.get("parity", F.lit(j)) for j in range(i, PARITIES, FOLDED))).alias(f"odd{i}") for i in range(FOLDED)]
    given = [c for c in ("node", "component", "kmers") if c in nodes.columns]
    firsts = keep(parted(first_kmers(nodes.select(*given, F.col("n").cast("int").alias("n"), *folded),
                                     often["kmer"].to_numpy(), often["count"].to_numpy())), "firsts")

    def spread(only: np.ndarray | None = None) -> DataFrame:
        return firsts.select("node", "component", "firsts").mapInArrow(lambda batches: placed(batches, only), PLACED)

    # Most k-mers stand in one component only. They are counted away before a row is written.
    met = keep(spread().groupBy("kmer").agg(
        F.count(F.lit(1)).alias("texts"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").select("kmer", F.ceil(F.col("texts") / PART).cast("int").alias("parts")), "shared")
    shared = keep(spread(kmer_filter(met)).select("kmer", "node", "place").join(met, "kmer")
                  .join(firsts.drop("firsts"), "node"), "prefixes")
    keep.drop("firsts")
    one = F.struct("node", "component", "n", "place", *[f"odd{i}" for i in range(FOLDED)])
    left = shared.select("kmer", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"), one.alias("x"))
    right = shared.select("kmer", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), one.alias("y"))
    pairs = left.join(right, ["kmer", "part"]) \
        .where((F.col("x.node") < F.col("y.node")) & (F.col("x.component") != F.col("y.component"))
               & can_be_similar(F.col("x.n"), F.col("y.n"), *([F.col(f"{t}.odd{i}") for i in range(FOLDED)] for t in "xy"))) \
        .groupBy(F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.n").alias("na"), F.col("y.n").alias("nb")) \
        .agg(F.count(F.lit(1)).alias("common"), F.min(F.col("x.place") + F.col("y.place")).alias("before"))
    need = needed(F.col("na"), F.col("nb"))
    rest = F.ceil(SIMILARITY * F.greatest("na", "nb") - 1e-6) - 1  # k-mers behind the first ones
    return pairs.where((F.col("before") <= F.col("na") + F.col("nb") - 2 * need) & (need <= F.col("common") + rest)).select("a", "b")


def link_texts(nodes: DataFrame, chosen: DataFrame, keep: Workspace) -> DataFrame:
    """(node, component) of the similar texts among those ``chosen`` (node) of ``nodes`` (node, n, sketch, parity, coarse, kmers), stored tables.

    Texts with common sketch values form groups, and a few pairs per member link most
    similar texts. Then all pairs that can be similar and are not in one component yet
    are compared, so no link between two components is missed.
    """
    members = nodes.select("node", "sketch").join(chosen, "node", "left_semi") \
        .select("node", F.col("node").alias("component"), F.explode(group_keys(F.col("sketch"))).alias("key"))
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = keep(members.join(sizes, "key"), "groups")
    weight = members.groupBy("node").agg(F.sum("size").alias("weight"))
    tried = keep(candidate_pairs(members.join(weight, "node")), "pairs")
    keep.drop("groups")
    links = keep(verified(tried, nodes, keep), "links")
    groups = components(links)
    parts = keep(chosen.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component")), "parts")
    pairs = keep(remaining_pairs(nodes, keep, parts).join(tried, ["a", "b"], "left_anti"), "pairs")
    keep.drop("prefixes")
    found = keep(verified(pairs, nodes, keep), "links")
    return groups if found.isEmpty() else components(links.unionByName(found))


def near_duplicates(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """Rows (row, key, class_id, kept): every document with the smallest key of its class.

    ``docs`` has a unique ``row`` besides the key and text. Equal texts share a class,
    null and empty ones too; texts without words differ from all others. ``kept`` marks
    one document per class, the one with the smallest key (null last), also where
    keys repeat.
    """
    with Workspace(docs.sparkSession) as keep:
        # Rows with equal texts stay in this table and are left out by their numbers: k-mers take most of the room.
        nodes = keep(sketch_texts(docs.select("row", F.col(key).alias("id"), "text")).withColumnRenamed("row", "node"), "nodes")
        hashes = keep(nodes.select(F.col("node").alias("row"), "id", "h1", "h2"), "hashes")
        texts = keep(hashes.groupBy("h1", "h2").agg(F.min("row").alias("node")), "texts")
        classes = texts.join(link_texts(nodes.where("n > 0").drop("id", "h1", "h2"), texts.select("node"), keep), "node", "left") \
            .select("h1", "h2", F.coalesce("component", "node").alias("class"))
        rows = stored(hashes.join(classes, ["h1", "h2"]).drop("h1", "h2"), "classes")
    first = rows.groupBy("class").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "row")).alias("first"))
    return rows.join(first, "class").select(
        "row", F.col("id").alias(key), F.col("first.id").alias("class_id"), (F.col("row") == F.col("first.row")).alias("kept"))


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of the folder."""
    docs = table(spark, folder, "documents").select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return near_duplicates(docs).drop("row")
