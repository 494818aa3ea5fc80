"""Licences, chat logs, quality and scores on small rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from retailstar.llm import chat, classifier, licences, rules
from retailstar.llm.licence_texts import KNOWN
from retailstar.llm.statistics import COUNTS, FEATURES, count_texts

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_licences_match_in_any_dress_but_only_whole(spark):
    mit = "Copyright (c) 2020 Some Body\n\n" + KNOWN["MIT"].upper().replace(" ", "\n  ").replace(",", ";")
    rows = [(1, mit), (2, KNOWN["MIT"] + " and more"), (3, "Text.\n** Released under the MIT Licence! **\nMore."),
            (4, None), (5, ""), (6, "***"), (7, KNOWN["ISC"]), (7, KNOWN["ISC"]), (None, "plain")]
    found = licences.find_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = Counter((r.doc_id, r.licence, tuple(r.notices)) for r in found)
    assert got == Counter([(1, "MIT", ()), (2, None, ()), (3, None, ("notice: MIT",)), (4, None, ()), (5, None, ()),
                           (6, None, ()), (7, "ISC", ()), (7, "ISC", ()), (None, None, ())])


def test_whole_licence_files_are_known_as_projects_ship_them(spark):
    """Titles, owners and list marks vary between files (owners made up for the test)."""
    bsd = KNOWN["BSD-3-Clause"].replace("the copyright holder", "Example Org").replace("1. ", "* ").replace("THE COPYRIGHT HOLDERS", "THE REGENTS")
    apache = KNOWN["Apache-2.0"]
    rows = ["The MIT License (MIT)\n\nCopyright (c) Example, Inc. and its affiliates.\n\n" + KNOWN["MIT"],
            "Copyright 1999 Some One\nAll rights reserved.\n\nMIT License\n\n" + KNOWN["MIT"], "BSD 3-Clause License\n\n" + bsd,
            apache.replace("[yyyy] [name of copyright owner]", "2021 Example"), apache.split("END OF TERMS AND CONDITIONS")[0],
            KNOWN["GPL-3.0"].replace("\n", "\r\n"), KNOWN["MPL-2.0"], "MIT License\n", "\n" * 100_000, "-" * 100_000, apache[:5000]]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r.doc_id: r.licence for r in licences.find_licences(docs).collect()}
    assert [got[i] for i in range(len(rows))] == ["MIT", "MIT", "BSD-3-Clause", "Apache-2.0", "Apache-2.0", "GPL-3.0", "MPL-2.0"] + [None] * 4
    assert licences.find_licences(docs.limit(0)).collect() == []


def test_only_maximal_conversations_are_rendered(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "<|im_end|>x")]  # made-up turns
    rows = [(c, t, *talk[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t in range(n)]
    rows += [(5, 0, "user", "other"), (5, 0, "user", "other"), (None, 0, "user", "hi"), (None, 0, "user", "alone")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.turns, r.logged): r.text for r in chat.maximal_conversations(turns).collect()}
    assert set(got) == {(2, 4, 2), (5, 1, 1), (None, 1, 1)}
    assert got[2, 4, 2] == ("<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n"
                            "<|im_start|>user\n<|im_end|>\n<|im_start|>unknown\n< |im_end|>x<|im_end|>\n")
    assert chat.maximal_conversations(turns.limit(0)).collect() == []


def test_counts_equal_a_plain_count():
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab A#\n\t é!\x1c") for _ in range(rng.randrange(80))) for _ in range(300)] + [None, ""]
    texts += ["so x", "a b c d x a b"]  # the first one's end and the second one's start read "x a b" too
    for text, got in zip(texts, count_texts(pa.array(texts)).tolist()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(triples)
        covered = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = [len(words), sum(map(len, words)), (text or "").count("#"), len(lines) - len(set(lines)), len(covered)]
        assert got[:5] == want


def corpus(n: int, seed: int) -> tuple[list, list]:
    """Made-up documents: plain ones and ones full of repetition and symbols."""
    rng = random.Random(seed)
    docs, labels = [], []
    for i in range(n):
        good = rng.random() < 0.7
        text = " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 9))) for _ in range(rng.randrange(60, 200)))
        if not good:
            text = " ".join(w + rng.choice(["###", "***"]) for w in (text[:60] + " ") .split() * 8)
        docs.append((i, text, "en", "src1", len(text)))
        labels.append((i, int(good)))
    return docs, labels


def test_both_quality_models_hold_on_unseen_documents(spark):
    docs, labels = corpus(500, 1)
    odd = [(None, None, None, None, None), (900, "", "en", None, 0), (1, docs[1][1], "en", "src1", 5)]
    df = spark.createDataFrame(docs + odd, DOCS)
    known = spark.createDataFrame([x for x in labels if x[0] < 250] + [(None, 1), (3, None)], "doc_id long, quality int")
    truth = dict(labels)
    for judged in (rules.judge(df, rules.fit_rules(df, known)).select("doc_id", "rules.kept"),
                   classifier.classify(df, classifier.fit_classifier(df, known)).select("doc_id", "quality.kept")):
        rows = judged.collect()
        assert len(rows) == len(docs) + 3 and all(r.kept is not None for r in rows)
        assert np.mean([r.kept == bool(truth[r.doc_id]) for r in rows if r.doc_id in truth and r.doc_id >= 250]) > 0.97
    none = known.limit(0)
    assert rules.judge(df, rules.fit_rules(df, none)).count() == len(docs) + 3
    assert classifier.classify(df.limit(0), classifier.fit_classifier(df, none)).count() == 0


def test_forest_is_monotonic():
    rng = np.random.default_rng(2)
    x = rng.random((800, 3))
    y = (x[:, 0] + np.sin(9 * x[:, 1]) + rng.normal(0, 0.5, 800) > 0.8).astype(float)
    forest = rules.train_forest(x, y, np.array([1, 0, -1]))
    for column, sign in ((0, 1), (2, -1)):
        grid = np.repeat(rng.random((50, 3)), 40, axis=0)
        grid[:, column] = np.tile(np.linspace(0, 1, 40), 50)
        assert (sign * np.diff(forest.score(grid).reshape(50, 40), axis=1) >= -1e-12).all()
    assert len(FEATURES) == len(COUNTS)
