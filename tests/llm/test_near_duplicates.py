"""Near-duplicate texts and vectors against comparing everything with everything."""

from __future__ import annotations

import random
import time

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from retailstar.llm import near_texts, near_vectors
from retailstar.llm.common import Workspace, components, stored
from retailstar.llm.words import slices


def kept(a, b):
    """The longest common subsequence, cell by cell."""
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for j, y in enumerate(b):
            new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
        row = new
    return row[-1]


def test_banded_alignment_decides_like_a_full_one():
    rng = np.random.default_rng(3)
    for _ in range(1500):
        a = rng.integers(0, rng.choice([3, 30, 1000]), rng.integers(1, 50)).astype("<u4")
        b = a.tolist()
        for _ in range(rng.integers(0, 7)):
            i = int(rng.integers(0, len(b) + 1))
            b[i:i + int(rng.integers(0, 2))] = [int(rng.integers(0, 1000))] * int(rng.integers(0, 2))
        b = np.array(b or [1], "<u4")
        same = kept(a.tolist(), b.tolist())
        assert near_texts.similar(a, b) == (same / (len(a) + len(b) - same) >= 0.8 - 1e-12)
        short, other = a.astype(np.uint8), b.astype(np.uint8)
        same = kept(short.tolist(), other.tolist())
        assert near_texts.similar(short, other) == (same / (len(a) + len(b) - same) >= 0.8 - 1e-12)


def test_edited_copies_share_a_class_and_others_do_not(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=60)  # shared by texts that are otherwise different
    rows, family = [], {}
    for f in range(12):
        base = rng.choices(words, k=200) + (passage if f % 2 else [])
        for copy in range(12 if f == 0 else 3):
            text = list(base)
            for _ in range(copy and 2):
                text[rng.randrange(len(text))] = "edited"
            family[len(rows)] = f
            rows.append((len(rows), " ".join(text)))
    rows += [(100, ""), (101, None), (102, "two words"), (103, "Two words"), (104, "two  words"), (105, " \n"), (None, "two words")]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row long, doc_id long, text string")
    got = near_texts.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    first = {f: min(i for i, g in family.items() if g == f) for f in range(12)}
    for r in got:
        if r.doc_id in family:
            assert r.class_id == first[family[r.doc_id]] and r.kept == (r.doc_id == r.class_id)
    odd = {r.doc_id: r.class_id for r in got if r.doc_id not in family}
    assert odd == {100: 100, 101: 100, 102: 102, 103: 102, 104: 102, 105: 105, None: 102}
    assert near_texts.near_duplicates(docs.limit(0)).collect() == []


def test_links_in_a_large_group_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "PART", 16, raising=False)
    rng = random.Random(9)
    base = [f"w{i}" for i in range(200)]
    texts = []
    for i in range(160):  # most pairs of copies are just too different, some just similar enough
        text = list(base)
        for at in rng.sample(range(200), 3):
            text[at] = f"edit{i}"
        texts.append(" ".join(text))
    part = next(slices(pa.array(texts)))
    kmers, first = near_texts.shingles(part)
    short = [(kmers[i:j] >> np.uint64(32)).astype("<u4") for i, j in zip(first, first[1:])]
    want = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if want[i] != want[j] and near_texts.similar(short[i], short[j]):
                low, high = sorted((want[i], want[j]))
                want = [low if c == high else c for c in want]
    assert 1 < len(set(want)) < len(texts)
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "row long, doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_texts.near_duplicates(docs).collect()} == dict(enumerate(want))


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "TILE", 16)
    rng = np.random.default_rng(1)
    x = rng.normal(size=(25, 8)).repeat(3, axis=0)
    x[::3] += rng.normal(scale=0.25, size=(25, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(200, [0.0] * 8), (201, None), (202, []), (203, [1.0, None] + [0.0] * 6), (204, [float("nan")] * 8),
             (205, [1.0, 0.0]), (206, [2.0, 0.0]), (None, x[1].tolist())]
    got = near_vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(got) == len(rows)
    good = [i for i, (k, v) in enumerate(rows) if v and None not in v and np.isfinite(v).all() and any(v)]
    near = {i: {j for j in good if j != i and len(rows[i][1]) == len(rows[j][1]) and
                np.dot(rows[i][1], rows[j][1]) >= 0.9 * np.linalg.norm(rows[i][1]) * np.linalg.norm(rows[j][1])} for i in good}
    by_id = {r.vec_id: r for r in got}
    for i, (key, _) in enumerate(rows):
        reached, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        component = min(k for k in (rows[j][0] for j in reached) if k is not None)
        assert (by_id[key].n_links, by_id[key].component_id, by_id[key].kept) == (len(near.get(i, ())), component, key == component)


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(300, 300)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 160)}}


def test_texts_that_share_a_rare_passage_are_ruled_out_before_they_are_compared(spark, monkeypatch):
    monkeypatch.setattr(near_texts, "SAMPLE", 1)  # too few texts to tell that the passage is common
    rng = random.Random(4)
    passage = [f"p{i}" for i in range(40)]
    texts = [" ".join([f"t{i}w{j}" for j in range(160)] + passage) for i in range(60)]
    edited = [w if rng.random() > 0.02 else "edited" for w in texts[7].split()]  # a similar text, to be kept
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate([*texts, " ".join(edited)])], "row long, id long, text string")
    nodes = near_texts.sketch_texts(docs).select(
        F.col("row").alias("node"), F.col("row").alias("component"), "n", "parity", "kmers")
    with Workspace(spark) as keep:
        pairs = {(r.a, r.b) for r in near_texts.remaining_pairs(keep(nodes, "nodes"), keep).collect()}
    assert pairs == {(7, 60)}


def test_kmers_of_one_component_are_left_out_before_they_are_moved(spark):
    # Made-up texts: 40 of random words, of which two share most words.
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 10**9, 60)) for _ in range(39)]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate([*texts, texts[0] + " more"])], "row long, id long, text string")
    nodes = near_texts.sketch_texts(docs).select(F.col("row").alias("node"), F.col("row").alias("component"), "n", "parity", "kmers")
    none = np.zeros(0, np.int64)
    rows = {(r.kmer, r.node, r.place) for r in near_texts.prefixes(nodes, none, none).collect()}
    shared = {k for k, node, _ in rows if node == 0} & {k for k, node, _ in rows if node == 39}
    only = near_texts.kmer_filter(spark.createDataFrame([(k,) for k in shared], "kmer long"))
    left = {(r.kmer, r.node, r.place) for r in near_texts.prefixes(nodes, none, none, only=only).collect()}
    assert {r for r in rows if r[0] in shared} <= left <= rows and len(left) < len(rows) / 4


def test_long_batches_are_split_by_their_kmers():
    sizes = [near_texts.BATCH // 2] * 5 + [0, 3 * near_texts.BATCH, 1]
    batch = pa.RecordBatch.from_pydict({"node": range(len(sizes)), "kmers": [bytes(4 * n) for n in sizes]})
    parts = list(near_texts.short_batches(iter([batch, batch.slice(0, 0)]), "kmers"))
    assert [x for p in parts for x in p.column("node").to_pylist()] == list(range(len(sizes)))
    found = [[len(x.as_py()) // 4 for x in p.column("kmers")] for p in parts]
    assert all(sum(x) - max(x, default=0) <= near_texts.BATCH for x in found) and len(parts) > 3


def test_kmers_of_whole_texts_are_stored_once_and_shuffles_removed(spark, monkeypatch):
    with_kmers, store = [], Workspace.__call__

    def recorded(self, df, label):
        with_kmers.extend([label] * ("kmers" in df.columns))
        return store(self, df, label)

    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for i in range(files.size()) if (name := files.apply(i).getName()).startswith("shuffle_")}

    monkeypatch.setattr(Workspace, "__call__", recorded)
    texts = [" ".join(f"t{i % 30}w{j}" for j in range(60)) + " more" * (i // 30) for i in range(90)]
    docs = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], "row long, doc_id long, text string")
    assert {r.doc_id: r.class_id for r in near_texts.near_duplicates(docs).collect()} == {i: i % 30 for i in range(90)}
    assert with_kmers == ["nodes"]
    before = shuffled()
    counts = stored(docs.groupBy("text").count(), "counts")
    end = time.monotonic() + 10  # files are removed in the background
    while shuffled() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert shuffled() <= before and counts.count() == 90
