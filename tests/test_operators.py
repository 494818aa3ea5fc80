"""Operators against brute-force versions on small rows built here, odd rows included."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from retailstar.operators.dedupe import dedupe_first, dedupe_latest
from retailstar.operators.numbering import assign_surrogate_keys, number_within
from retailstar.operators.relational import Contract, enforce_contract, insert_if_absent
from retailstar.plans.quality import product_candidates
from retailstar.sources.raw import read_staging


def _rows(n=500, hot_share=0.34, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        # One key holds about a third of all rows; a few keys are NULL.
        key = "hot" if rnd.random() < hot_share else (None if rnd.random() < 0.02 else f"k{rnd.randint(0, 60):03d}")
        out.append((key, rnd.choice([None, "b", "a", "c"]), i))
    return out


def test_surrogate_keys_dense_and_ordered(spark):
    df = spark.createDataFrame([(f"id{i:05d}",) for i in random.Random(1).sample(range(10000), 777)], "id string")
    for parts, small in ((1, 0), (3, 0), (16, 0), (4, 10_000)):
        keyed = assign_surrogate_keys(df.repartition(parts), ["id"], "k", partitions=parts if not small else None,
                                      small_rows=small).collect()
        ids = [r["id"] for r in sorted(keyed, key=lambda r: r["k"])]
        assert [r["k"] for r in sorted(keyed, key=lambda r: r["k"])] == list(range(1, 778))
        assert ids == sorted(ids)


def test_surrogate_keys_continue_from_start(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "id string")
    got = {r["id"]: r["k"] for r in assign_surrogate_keys(df, ["id"], "k", start=11).collect()}
    assert got == {"a": 11, "b": 12, "c": 13}


def test_number_within_equals_window(spark):
    df = spark.createDataFrame(_rows(), "g string, v string, _row long")
    order = [F.col("v").asc_nulls_last(), F.col("_row")]
    w = Window.partitionBy("g").orderBy(*order)
    brute = {r["_row"]: r["n"] for r in df.withColumn("n", F.row_number().over(w)).collect()}
    # A low budget sends the hot group (a third of the rows) through the split path.
    for budget in (50, 10_000):
        ours = {r["_row"]: r["n"] for r in number_within(df, "g", order, "n", hot_rows=budget).collect()}
        assert ours == brute
    zero = {r["_row"]: r["n"] for r in number_within(df, "g", order, "n", start=0, hot_rows=50).collect()}
    assert zero == {k: v - 1 for k, v in brute.items()}


def test_dedupe_first_and_latest(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, v string, _row long")
    first = {r["g"]: r["_row"] for r in dedupe_first(df, "g").collect()}
    expected = {}
    for g, _v, r in rows:
        expected.setdefault(g, r)
    assert first == expected
    latest = {r["g"]: r["_row"] for r in dedupe_latest(df.fillna("", subset=["v"]), "g", "v").collect()}
    best = {}
    for g, v, r in rows:
        v = v or ""
        if g not in best or v > best[g][0] or (v == best[g][0] and r < best[g][1]):
            best[g] = (v, r)
    assert latest == {g: r for g, (_v, r) in best.items()}


def test_insert_if_absent_keeps_stored_rows(spark):
    stored = spark.createDataFrame([("a", 1)], "id string, v int")
    new = spark.createDataFrame([("a", 2), ("b", 3)], "id string, v int")
    assert sorted(tuple(r) for r in insert_if_absent(new, stored, "id").collect()) == [("b", 3)]


def test_enforce_contract_splits_every_row(spark):
    parents = spark.createDataFrame([("o1",)], "order_id string")
    df = spark.createDataFrame([("l1", "o1", "5", 1), ("l1", "o1", "5", 2), ("l2", "o9", "x", 3),
                                (None, "o1", "1", 4), ("l3", "o1", "y" * 300, 5)],
                               "line_item_id string, order_id string, qty string, _row long")
    c = Contract("lines", types={"qty": "int"}, lengths={"qty": 255}, primary_key=["line_item_id"],
                 foreign_keys={"order_id": (parents, "order_id")}, order="_row")
    ok, bad = enforce_contract(df, c)
    assert ok.count() + bad.count() == df.count()
    assert [r["_row"] for r in ok.collect()] == [1]
    reasons = {r["_row"]: r["reject_reason"] for r in bad.collect()}
    assert reasons[2] == "duplicate_key" and reasons[4] == "null_key:line_item_id"
    assert reasons[3].startswith("type:") and reasons[5].startswith("type:")


def test_warehouse_keys_independent_of_partitions_and_path(spark, small, monkeypatch):
    from retailstar.operators import numbering
    from retailstar.plans.warehouse import Warehouse
    base = Warehouse(spark, small)
    expected = {n: sorted(tuple(r) for r in base[n].collect()) for n in ("dim_user", "fact_sales")}
    old = spark.conf.get("spark.sql.shuffle.partitions")
    # Force the range-partition path for every key and use another partition count.
    monkeypatch.setattr(numbering, "SMALL_INPUT_ROWS", 0)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        fresh = Warehouse(spark, small)
        for name, rows in expected.items():
            assert sorted(tuple(r) for r in fresh[name].collect()) == rows, name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


def test_insert_if_absent_takes_each_key_once(spark):
    from retailstar.operators.relational import insert_if_absent
    new = spark.createDataFrame([(1, "a"), (1, "b"), (None, "c"), (2, "d")], "k int, v string")
    stored = insert_if_absent(new, None, "k")
    assert stored.count() == 3
    assert insert_if_absent(new, stored, "k").count() == 0
    assert [r.v for r in insert_if_absent(new, stored.where("k = 1"), "k").orderBy("v").collect()] == ["c", "d"]


def test_product_contract_finds_planted_faults(spark, small):
    """Of the staged products, a repeated ID, a price that is no number and a missing ID (made up) are rejected."""
    raw = read_staging(spark, small, "biz_products_raw")
    first = raw.where("product_id is not null").orderBy("_row").first()
    planted = [(f" {first.product_id} ", "Again", "office", "1.00"), ("NEW-1", "Pen", "office", "cheap"), (None, "Pen", "office", "1.00"),
               ("NEW-2", "Pen", "office", "$1.00")]
    rows = spark.createDataFrame([(*p, 10**9 + i) for i, p in enumerate(planted)],
                                 "product_id string, product_name string, product_type string, price string, _row long")
    contract = Contract("core_products", types={"price": "decimal(10,2)"}, primary_key=["product_id"], order="_row")
    candidates = product_candidates(raw.select(*rows.columns).unionByName(rows))
    ok, bad = enforce_contract(candidates, contract)
    assert {r._row - 10**9: r.reject_reason for r in bad.where("_row >= 1000000000").collect()} \
        == {0: "duplicate_key", 1: "type:price", 2: "null_key:product_id"}
    assert ok.where("_row = 1000000003").count() == 1 and ok.count() + bad.count() == candidates.count()
