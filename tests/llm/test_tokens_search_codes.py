"""Token files, ranked search and vector codes against plain computations on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from retailstar.llm import codes, search, tokens


def test_token_files_hold_the_tokenizer_s_ids_in_key_order(spark, tmp_path):
    texts = ["", None, "one", "a  b \n c's  ", "x　 y <|endoftext|>z", "a   <|endoftext|>  b", "many words here " * 400,
             " lead", "one", "é" * 90, "<|endoftext|>", "tail <|endoftext|", "\n\n next\n", "two  "]
    rows = [(i * 7 % len(texts), t, i, "m") for i, t in enumerate(texts)] + [(3, "again", 50, None), (3, "again", 50, None), (None, "no key", 51, "m")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, c0 int, start string").repartition(3)
    path = str(tmp_path / "tokens")
    tokens.write_tokens(docs, path, metadata=["c0"])
    got = tokens.read_tokens(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter((key, extra, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0) for key, text, extra, _ in rows)
    assert Counter((r.doc_id, r.c0, *r.ids) for r in got) == want
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda k: (k is not None, k))
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    sums = {r.start: r.crc for r in tokens.read_tokens(spark, path).select("start", tokens.ids_crc32("ids").alias("crc")).collect()}
    assert all(sums[r.start] == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in got)


def test_token_files_of_nothing(spark, tmp_path):
    tokens.write_tokens(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "none"))
    assert tokens.read_tokens(spark, str(tmp_path / "none")).collect() == []


def test_lengths_are_read_without_tokens(spark, tmp_path):
    docs = spark.range(100).selectExpr("id as doc_id", "repeat('word ', 50) as text")
    tokens.write_tokens(docs, str(tmp_path / "t"))
    lengths = tokens.read_tokens(spark, str(tmp_path / "t")).where("doc_id = 7").select("doc_id", "start", "n_tokens")
    plan = lengths._jdf.queryExecution().executedPlan().toString()
    assert "ids" not in plan and "EqualTo(doc_id,7)" in plan
    assert [tuple(r) for r in lengths.collect()] == [(7, 7 * 52, 52)]


def plain_search(items, docs, top):
    """Every document scored for every item."""
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    split = [(k, Counter(pattern.findall((t or "").translate(lower)))) for k, t in docs]
    n, total = sum(bool(c) for _, c in split), sum(c.total() for _, c in split)
    df = Counter(t for _, c in split for t in c)
    out = []
    for item, text in items:
        found = []
        for key, c in split:
            m = 50 + 50 * c.total() * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in set(pattern.findall((text or "").translate(lower))) if c[t])
            if score > 0:
                found.append((-score, key is None, key or 0, key))
        out += [(item, i + 1, f[3], -f[0]) for i, f in enumerate(sorted(found)[:top])]
    return out


def test_search_equals_scoring_everything(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(150)] + ["É", "é", "Straße", "naïve"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(rng.choices(words, weights, k=rng.randrange(1, 60)))) for i in range(700)]
    docs += [(800 + i, docs[i][1].upper()) for i in range(30)] + [(900, None), (901, ""), (902, " -- "), (None, docs[0][1]), (5, docs[5][1])]
    items = [(i, ", ".join(rng.choices(words, k=rng.choice([1, 5, 90])))) for i in range(12)]
    items += [(50, None), (51, "nowhere"), (52, "W1 w1-W1"), (53, " ".join(words))]
    found = search.search(spark.createDataFrame(items, "item_id long, text string"),
                          spark.createDataFrame(docs, "doc_id long, text string").repartition(3), top=9, block_items=5)
    assert sorted(map(tuple, found.collect()), key=lambda r: r[:2]) == plain_search(items, docs, 9)


def test_search_in_nothing_and_for_nothing(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(items, docs.limit(0)).collect() == []
    assert search.search(items.limit(0), docs).collect() == []
    assert [tuple(r)[:3] for r in search.search(items, docs).collect()] == [(1, 1, 1)]


@settings(max_examples=80, deadline=None)
@given(st.integers(0, 2 ** 32), st.integers(1, 40), st.sampled_from([3, 12, 27]))
def test_products_of_limbs_are_exact(seed, dims, bits):
    rng = np.random.default_rng(seed)
    a, b = rng.integers(-2 ** bits, 2 ** bits, (5, dims)), rng.integers(-2 ** bits, 2 ** bits, (3, dims))
    assert codes.exact_products(a, b).tolist() == (a.astype(object) @ b.astype(object).T).tolist()


def plain_codes(rows, dims, parts=8, entries=16, rounds=6):
    kept = [(k, [math.floor(4096 * x) for x in v] + [0] * (dims - len(v)), label) for k, v, label in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (r[0] is None, r[0]))
    cut = [[x[p * dims // parts:(p + 1) * dims // parts] for p in range(parts)] for _, x, _ in kept]
    books = [[c[p] for c in cut[:entries]] for p in range(parts)]

    def assign(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = defaultdict(list)
            for c in cut:
                groups[assign(c[p], books[p])[1]].append(c[p])
            for i, group in groups.items():
                books[p][i] = [sum(column) // len(group) for column in zip(*group)]
    out, by_label = [], Counter()
    for (key, _, label), c in zip(kept, cut):
        best = [assign(x, book) for x, book in zip(c, books)]
        out.append((key, "".join(f"{i:02x}" for _, i in best), sum(d for d, _ in best), label))
        by_label[label] += out[-1][2]
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    return {(k, code, error, by_label[label], digest) for k, code, error, label in out}


def test_codes_equal_a_plain_computation(spark, tmp_path):
    rng = np.random.default_rng(5)
    rows = [(i, (rng.normal(size=16) * rng.choice([0.1, 1, 900])).tolist(), int(rng.integers(3))) for i in range(120)]
    rows += [(200, None, 1), (201, [1.0, None], 1), (202, [float("nan")] * 16, 2), (203, [float("inf")] * 16, None),
             (204, [], None), (205, [0.5, -0.5], None), (206, rows[3][1], 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(4).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert {tuple(r) for r in codes.code_report(spark, str(tmp_path)).collect()} == plain_codes(rows, 16)


def test_codes_of_few_and_no_vectors(spark):
    few = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], "vec_id long, embedding array<float>, label int")
    coded, books = codes.compress_vectors(few)
    assert [(r.codes, r.error) for r in coded.collect()] == [([0] * 8, 0)] * 2 and books.shape == (8, 2, 1)
    assert codes.compress_vectors(few.limit(0))[0].collect() == []
