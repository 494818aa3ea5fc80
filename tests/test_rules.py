"""Hand-worked orders through both load profiles and the weekly ranges."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from retailstar.plans import chunks, ods
from retailstar.plans.warehouse import Warehouse
from retailstar.sources.raw import STAGING_COLUMNS, staging_schema

T0 = dt.datetime(2024, 3, 2, 1, 0)


def staged(spark, table, rows):
    cols = STAGING_COLUMNS[table]
    full = []
    for i, r in enumerate(rows):
        values = [r.get(c) for c in cols]
        full.append((*values, r.get("_ingested_at", T0), r.get("_source_file", f"{table}.csv"), r.get("_row", i)))
    return spark.createDataFrame(full, staging_schema(table))


def one_order(spark):
    # One made-up order: user U1, campaign C1 (10%), three price and three product rows.
    return {
        "ops_orders_raw": staged(spark, "ops_orders_raw", [
            {"order_id": "O1", "user_id": "U1", "estimated_arrival": "13days", "transaction_date": "2024-03-01"}]),
        "ops_order_delays_raw": staged(spark, "ops_order_delays_raw", [{"order_id": "O1", "delay_in_days": "2"}]),
        "ent_order_merchants_raw": staged(spark, "ent_order_merchants_raw", []),
        "mkt_campaign_transactions_raw": staged(spark, "mkt_campaign_transactions_raw", [
            {"order_id": "O1", "campaign_id": "C1", "availed": "1"}]),
        "ops_order_item_prices_raw": staged(spark, "ops_order_item_prices_raw", [
            {"order_id": "O1", "price": "9.50", "quantity": "2pcs"}, {"order_id": "O1", "price": "10.00", "quantity": "3"},
            {"order_id": "O1", "price": "95.00", "quantity": "abc"}]),
        "ops_order_item_products_raw": staged(spark, "ops_order_item_products_raw", [
            {"order_id": "O1", "product_id": "P1"}, {"order_id": "O1", "product_id": "P2"},
            {"order_id": "O1", "product_id": "P3"}]),
        "mkt_campaigns_raw": staged(spark, "mkt_campaigns_raw", [
            {"campaign_id": "C1", "campaign_name": "Spring", "discount": "10%"}]),
        "biz_products_raw": staged(spark, "biz_products_raw", [
            {"product_id": p, "product_name": p, "price": "1"} for p in ("P1", "P2", "P3")]),
        "cust_user_profiles_raw": staged(spark, "cust_user_profiles_raw", [{"user_id": "U1", "name": "Ann"}]),
        "cust_credit_cards_raw": staged(spark, "cust_credit_cards_raw", []),
        "cust_user_jobs_raw": staged(spark, "cust_user_jobs_raw", []),
        "ent_merchants_raw": staged(spark, "ent_merchants_raw", []),
        "ent_staff_raw": staged(spark, "ent_staff_raw", []),
    }


def test_one_order_both_profiles(spark):
    tables = one_order(spark)
    chunked = Warehouse(spark, profile="chunked", staging=tables)
    lines = sorted((r["product_id"], r["quantity"], r["price"]) for r in chunked["core_line_items"].collect())
    assert lines == [("P1", 3, Decimal("10.00")), ("P2", 2, Decimal("9.50")), ("P3", 1, Decimal("95.00"))]
    o = chunked["core_orders"].first()
    assert o["estimated_arrival"] == dt.datetime(2024, 3, 14) and o["actual_arrival"] == dt.datetime(2024, 3, 16)
    f = chunked["fact_campaign_response"].first()
    assert (f["order_total_amount"], f["order_discount_amount"], f["order_net_amount"]) == \
        (Decimal("144.00"), Decimal("14.40"), Decimal("129.60"))

    batch = Warehouse(spark, profile="batch", staging=tables)
    lines = sorted((r["product_id"], r["quantity"], r["price"]) for r in batch["core_line_items"].collect())
    assert lines == [("P1", 2, Decimal("9.50")), ("P2", 3, Decimal("10.00"))]
    o = batch["core_orders"].first()
    assert o["estimated_arrival"] is None and o["actual_arrival"] is None


def test_products_dedupe_before_validation(spark):
    raw = staged(spark, "biz_products_raw", [{"product_id": "P1", "product_name": "x", "price": "free"},
                                             {"product_id": "P1", "product_name": "x", "price": "5"}])
    assert ods.core_products(raw).count() == 0


def test_weekly_ranges_count_back_from_latest(spark):
    dates = ["2024-03-01 10:00:00", "2024-03-09", "2024-03-15 23:59:59", "bad", None]
    orders = staged(spark, "ops_orders_raw", [{"order_id": f"O{i}", "transaction_date": d} for i, d in enumerate(dates)])
    got = [tuple(r) for r in chunks.weekly_chunks_of(orders).orderBy("chunk_id").collect()]
    assert got == [(1, dt.date(2024, 3, 9), dt.date(2024, 3, 15), 2), (2, dt.date(2024, 3, 1), dt.date(2024, 3, 1), 1)]


def test_weekly_ranges_without_dates(spark):
    orders = staged(spark, "ops_orders_raw", [{"order_id": "O1", "transaction_date": "soon"}])
    assert [tuple(r) for r in chunks.weekly_chunks_of(orders).collect()] == [(1, None, None, 0)]


def test_empty_feed_keeps_stored_dimension(spark):
    from retailstar.session import scratch_path
    from retailstar.sources.store import TableStore
    store = TableStore(spark, scratch_path(spark, "keep-dimension"))
    full = one_order(spark)
    Warehouse(spark, staging=full, store=store)["dim_campaign"]
    empty = dict(full, mkt_campaigns_raw=staged(spark, "mkt_campaigns_raw", []))
    kept = Warehouse(spark, staging=empty, store=store)["dim_campaign"]
    assert [r["campaign_id"] for r in kept.collect()] == ["C1"]


def test_empty_catalog_refuses_product_dimension(spark):
    import pytest
    from retailstar.plans.star import EmptyInputError
    empty = dict(one_order(spark), biz_products_raw=staged(spark, "biz_products_raw", []))
    with pytest.raises(EmptyInputError):
        Warehouse(spark, staging=empty)["dim_product"]
