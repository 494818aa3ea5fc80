"""Incremental loads against brute force: increments applied one at a time."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from retailstar.plans import ods
from retailstar.streaming.backfill import chunked_backfill, load_ledger
from retailstar.plans.warehouse import Warehouse
from test_rules import staged

T = [dt.datetime(2024, 3, d, 1, 0) for d in range(1, 6)]


def feed(spark):
    # Made-up rows over five load times: late side rows, a late product row, a
    # re-sent order with a later time, a padded ID and an order that never qualifies.
    return {
        "ops_orders_raw": staged(spark, "ops_orders_raw", [
            {"order_id": "A", "user_id": "U1", "transaction_date": "2024-03-01 09:00:00", "estimated_arrival": "3days", "_ingested_at": T[1], "_row": 1},
            {"order_id": "B", "user_id": "U2", "transaction_date": "2024-03-02", "estimated_arrival": "2 days", "_ingested_at": T[1], "_row": 2},
            {"order_id": "A", "user_id": "U9", "transaction_date": "2024-03-03 10:00:00", "_ingested_at": T[3], "_row": 3},
            {"order_id": " C", "user_id": "U3", "transaction_date": "2024-03-03", "_ingested_at": T[2], "_row": 4},
            {"order_id": "D", "user_id": "U4", "transaction_date": "03/03/2024", "_ingested_at": T[2], "_row": 5},
            {"order_id": "C", "user_id": "U5", "transaction_date": "2024-03-04", "_ingested_at": T[4], "_row": 6},
        ]),
        "ops_order_delays_raw": staged(spark, "ops_order_delays_raw", [
            {"order_id": "A", "delay_in_days": "2", "_ingested_at": T[2], "_row": 10},
            {"order_id": "B", "delay_in_days": "1", "_ingested_at": T[0], "_row": 11},
        ]),
        "ent_order_merchants_raw": staged(spark, "ent_order_merchants_raw", [
            {"order_id": "B", "merchant_id": "M1", "staff_id": "S1", "_ingested_at": T[1], "_row": 20},
        ]),
        "mkt_campaign_transactions_raw": staged(spark, "mkt_campaign_transactions_raw", [
            {"order_id": "A", "campaign_id": "C1", "availed": "1", "_ingested_at": T[0], "_row": 30},
        ]),
        "ops_order_item_prices_raw": staged(spark, "ops_order_item_prices_raw", [
            {"order_id": "A", "price": "5.00", "quantity": "2", "_ingested_at": T[0], "_row": 40},
            {"order_id": "A", "price": "3.00", "quantity": "1", "_ingested_at": T[3], "_row": 41},
            {"order_id": "B", "price": "7.50", "quantity": "x3", "_ingested_at": T[1], "_row": 42},
            {"order_id": " C", "price": "free", "quantity": "1", "_ingested_at": T[2], "_row": 43},
            {"order_id": " C", "price": "2.00", "quantity": "1", "_ingested_at": T[2], "_row": 44},
            {"order_id": "D", "price": "9.00", "quantity": "1", "_ingested_at": T[2], "_row": 45},
        ]),
        "ops_order_item_products_raw": staged(spark, "ops_order_item_products_raw", [
            {"order_id": "A", "product_id": "P1", "_ingested_at": T[0], "_row": 50},
            {"order_id": "A", "product_id": "P2", "_ingested_at": T[4], "_row": 51},
            {"order_id": "B", "product_id": "P3", "_ingested_at": T[2], "_row": 52},
            {"order_id": " C", "product_id": "P4", "_ingested_at": T[2], "_row": 53},
            {"order_id": " C", "product_id": "P5", "_ingested_at": T[2], "_row": 54},
        ]),
    }


def upto(df, t):
    return df.filter(F.col("_ingested_at") <= F.lit(t))


def one_at_a_time(spark, tables):
    """Apply the weekly rules increment by increment, inserting unseen keys only."""
    orders, lines = {}, {}
    for t in T:
        now = {k: upto(v, t) for k, v in tables.items()}
        built = ods.core_orders_chunked(now["ops_orders_raw"], now["ops_order_delays_raw"],
                                        now["ent_order_merchants_raw"], now["mkt_campaign_transactions_raw"])
        for r in built.collect():
            orders.setdefault(r["order_id"], tuple(r))
        built = ods.core_line_items_chunked(now["ops_order_item_prices_raw"], now["ops_order_item_products_raw"],
                                            now["ops_orders_raw"])
        for r in sorted(built.collect(), key=lambda r: r["line_item_id"]):
            lines.setdefault(r["line_item_id"], tuple(r))
    return orders, lines


def stored(loader):
    return ({r["order_id"]: tuple(r) for r in loader.table("core_orders").select(*ods.ORDER_COLUMNS).collect()},
            {r["line_item_id"]: tuple(r) for r in loader.table("core_line_items").select(*ods.LINE_COLUMNS).collect()})


def test_backfill_equals_weekly_rules(spark, small):
    w = Warehouse.shared(spark, small)
    got = chunked_backfill(spark, small)
    assert got.exceptAll(w["core_orders"]).count() == 0 and w["core_orders"].exceptAll(got).count() == 0
    statuses = {r["status"] for r in load_ledger(spark, small).collect()}
    assert statuses == {"complete"}
