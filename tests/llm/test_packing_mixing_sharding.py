"""Packing, source mixing and sharding on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from retailstar.llm import mixing, packing, sharding

DOCS = "doc_id long, text string, source string"


def test_pieces_hold_the_tokenizer_s_ids_and_fill_sequences_without_gaps(spark):
    texts = ["", None, "one", "a  b \n c's  ", "x　 y <|endoftext|>", "many words here " * 40, " lead", "one", "é" * 90]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)] + [(None, "no id", "s"), (2, "one", "s")], DOCS)
    rows = packing.pack_documents(docs, capacity=32).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc = defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
    for i, text in enumerate(texts):
        pieces = sorted(by_doc[i], key=lambda r: r.piece)
        pieces = pieces[:1] if i == 2 else pieces  # the repeated row
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for r in pieces]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.length for r in pieces[1:]] == [32] * (len(pieces) - 1)
    assert len(by_doc[2]) == 2 and len(by_doc[None]) == 1
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 32


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=9))
def test_packing_needs_as_few_sequences_as_trying_everything(lengths):
    def fewest(rest, rooms):
        if not rest:
            return len(rooms)
        tries = [fewest(rest[1:], rooms + (12 - rest[0],))]
        for i, room in enumerate(rooms):
            if room >= rest[0]:
                tries.append(fewest(rest[1:], rooms[:i] + (room - rest[0],) + rooms[i + 1:]))
        return min(tries)

    packed = packing.pack_lengths(Counter(lengths), 12)
    assert sum(packed.values()) == fewest(tuple(sorted(lengths, reverse=True)), ())
    assert sum((Counter({s: n * k for s, k in Counter(f).items()}) for f, n in packed.items()), Counter()) == Counter(lengths)


def test_sequences_that_can_be_filled_exactly_are():
    assert list(packing.completions({5: 1, 4: 1, 3: 1, 2: 1}, 10, 3)) == [(5, 3, 2), (5, 4)]
    for seed in range(40):
        rng, counts = random.Random(seed), Counter()
        for _ in range(20):
            cuts = [0, *sorted(rng.sample(range(1, 1024), rng.randrange(1, 6))), 1024]
            counts.update(b - a for a, b in zip(cuts, cuts[1:]))
        assert packing.pack_lengths(counts, 1024).total() == 20


def test_packing_nothing(spark):
    assert packing.pack_documents(spark.createDataFrame([], DOCS)).collect() == []


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, "w " * (1 + i % 7), s) for i, s in enumerate(["a"] * 300 + ["b"] * 200 + ["c"] * 5 + [None] * 40)]
    docs = spark.createDataFrame(rows + [(None, None, "d"), (1, "w", "d")], DOCS)
    out = mixing.mix_sources(docs).collect()
    assert len(out) == len(rows) + 2
    taken, size, target = Counter(), Counter(), {}
    for r in out:
        taken[r.source] += r.size * r.copies
        size[r.source] += r.size
        target[r.source] = r.target
        assert r.copies <= 3 and r.size == len((r.text or "").split())
    total, weights, full = sum(size.values()), {"a": 1, "b": 2, "c": 3, "d": 1, None: 2}, set()
    while True:  # share by weight again and again
        level = (total - sum(3 * size[s] for s in full)) / sum(w for s, w in weights.items() if s not in full)
        over = {s for s, w in weights.items() if s not in full and w * level > 3 * size[s]}
        if not over:
            break
        full |= over
    for s, w in weights.items():
        want = 3 * size[s] if s in full else w * level
        assert abs(target[s] - want) < 1e-6 and abs(taken[s] - want) <= 8
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert Counter((r.doc_id, r.source, r.copies) for r in out) == Counter((r.doc_id, r.source, r.copies) for r in again)
    copies = Counter(r.doc_id for r in mixing.mixed_documents(docs).collect())
    assert copies == Counter({k: v for k, v in (sum((Counter({r.doc_id: r.copies}) for r in out), Counter())).items() if v})


def test_mix_of_nothing(spark):
    assert mixing.mix_sources(spark.createDataFrame([], DOCS)).collect() == []
    assert [r.copies for r in mixing.mix_sources(spark.createDataFrame([(1, "", "a")], DOCS)).collect()] == [0]


def test_shards_have_gapless_slots_and_grow_into_the_new_one(spark):
    docs = spark.createDataFrame([(i,) for i in range(2000)] + [(None,)] * 50 + [(7,)] * 50, "doc_id long")
    rows = sharding.assign_shards(docs, "doc_id", [1.0, 1.0, 2.0]).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len({r.shard for r in rows if r.doc_id == 7}) == len({r.shard for r in rows if r.doc_id is None}) == 1
    assert 0.45 < sum(r.shard == 2 for r in rows if r.doc_id) / 2049 < 0.56
    moved = docs.select(sharding.shard_of("doc_id", [1.0] * 8).alias("a"), sharding.shard_of("doc_id", [1.0] * 9).alias("b"))
    assert {r.b for r in moved.where("a <> b").collect()} == {8}
    assert sharding.assign_shards(docs.limit(0), "doc_id", [1.0]).collect() == []


def test_shard_report_sizes(spark, small):
    row = sharding.shard_report(spark, small).orderBy("doc_id").first()
    text = spark.read.parquet(f"{small}/documents.parquet").orderBy("doc_id").first().text.encode()
    assert (row["size"], row.text_crc32) == (len(text) + 1, zlib.crc32(text))
