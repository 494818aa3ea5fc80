"""Stages of the corpus pipeline on small tables made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline


def test_rules_still_reject_when_an_earlier_stage_dropped_the_bad_examples(spark, tmp_path):
    rng = random.Random(8)
    rows = []
    for i in range(300):  # every third text is bad: full of symbols, but long enough and without repetition
        mark = "##" if i % 3 == 0 else ""
        text = " ".join("".join(rng.choices("abcdefgh", k=6)) + mark for _ in range(rng.randrange(60, 120)))
        rows.append((i, text, "en", "src1", len(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    left = docs.where("doc_id % 3 > 0 or doc_id >= 240")
    kept = {r.doc_id for r in corpus_pipeline.keep_by_rules(spark, left, str(tmp_path)).collect()}
    assert kept == {i for i in range(300) if i % 3 > 0}


def test_stages_keep_the_documents_columns_and_take_empty_tables(spark, tmp_path):
    rng = random.Random(4)
    rows = [(i, " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80)) + ("" if i % 3 else " ## ## ## " * 9), "en",
             f"s{i % 3}", 500, "mine", "own", i) for i in range(120)]
    rows += [(rows[0][0], *rows[0][1:]), (500, None, None, None, None, None, None, None), (501, "", "en", "s1", 0, "", "", 1)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, quality string, rules string, row int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)], "doc_id long, quality int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        assert set(map(tuple, kept.collect())) <= {tuple(r) for r in rows}
        assert stage(spark, docs.limit(0), str(tmp_path)).collect() == []
    once = corpus_pipeline.drop_near_duplicates(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in once) == [*range(120), 500]
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0
