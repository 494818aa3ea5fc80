"""Backfill of the order backlog range by range, with a load ledger.

The weekly loader processes the 7-day ranges of :mod:`retailstar.plans.chunks`
newest first and inserts only order IDs (and line-item IDs) not yet stored.
Several consecutive ranges can run in one pass: within a pass the newest row
of a stripped ID wins exactly as across passes, so the result does not depend
on how many ranges run per pass. Every stage a range reaches is appended to
an event table; the ledger is the latest stage per range with the time each
stage finished.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions import parse as P
from retailstar.plans import chunks, ods
from retailstar.plans.warehouse import Warehouse
from retailstar.session import scratch_path
from retailstar.sources.store import TableStore

STAGES = ["pending_staging", "staging_complete", "skipped", "ods_complete", "dims_complete", "complete"]
EVENT_SCHEMA = "chunk_id int, stage string, finished_at timestamp_ntz"


def _events(spark: SparkSession, ids: list[int], stage: str) -> DataFrame:
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    return spark.createDataFrame([(i, stage, now) for i in ids], EVENT_SCHEMA)


def run_backfill(wh: Warehouse, store: TableStore, ranges_per_pass: int | None = None,
                 passes: int = 4) -> TableStore:
    """Load every range newest first into ``store``; returns the store.

    The store ends up holding ``core_orders``, ``core_line_items``,
    ``load_events`` and ``chunks`` (the ranges with their order counts).
    """
    spark = wh.spark
    orders = wh["ops_orders_raw"]
    ranges = store.refresh(chunks.weekly_chunks_of(orders), "chunks")
    validated = chunks.validate_chunks_of(orders, ranges)
    # One small record per weekly range reaches the driver to schedule the passes.
    plan = sorted((r["chunk_id"], r["date_range_start"], r["date_range_end"], r["status"])
                  for r in ranges.join(validated, "chunk_id").collect())
    store.append(_events(spark, [p[0] for p in plan], "pending_staging"), "load_events")
    for status in ("staging_complete", "skipped"):
        ids = [p[0] for p in plan if p[3] == status]
        if ids:
            store.append(_events(spark, ids, status), "load_events")
    ready = [p for p in plan if p[3] == "staging_complete" and p[1] is not None]
    size = ranges_per_pass or max(1, math.ceil(len(ready) / passes))
    sides = (wh["ops_order_delays_raw"], wh["ent_order_merchants_raw"], wh["mkt_campaign_transactions_raw"])
    for i in range(0, len(ready), size):
        group = ready[i:i + size]
        lo, hi = min(p[1] for p in group), max(p[2] for p in group)
        rows = ods.chunked_order_rows(orders).filter(P.iso_prefix_date("transaction_date").between(lo, hi))
        store.insert_if_absent(ods.core_orders_chunked(rows, *sides), "core_orders", "order_id")
        lines = ods.core_line_items_chunked(wh["ops_order_item_prices_raw"], wh["ops_order_item_products_raw"], rows)
        store.insert_if_absent(lines, "core_line_items", "line_item_id")
        store.append(_events(spark, [p[0] for p in group], "ods_complete"), "load_events")
    done = [p[0] for p in ready]
    if done:
        for name in ("dim_user", "dim_product", "dim_merchant", "dim_staff", "dim_campaign"):
            wh[name]
        store.append(_events(spark, done, "dims_complete"), "load_events")
        loaded = Warehouse(spark, profile="chunked", staging=wh._staging)
        loaded._tables.update({n: wh[n] for n in ("dim_user", "dim_product", "dim_merchant", "dim_staff",
                                                   "dim_campaign", "core_campaigns")})
        loaded._tables["core_orders"] = store.read("core_orders")
        loaded._tables["core_line_items"] = store.read("core_line_items")
        for fact in ("fact_orders", "fact_sales", "fact_campaign_response"):
            store.refresh(loaded[fact], fact)
        store.append(_events(spark, done, "complete"), "load_events")
    return store


def load_ledger_of(store: TableStore) -> DataFrame:
    """Per range: latest stage reached, order count and when each stage finished."""
    ev = store.read("load_events")
    rank = F.array_position(F.array(*[F.lit(s) for s in STAGES]), F.col("stage"))
    per = ev.groupBy("chunk_id").agg(
        F.max_by("stage", F.struct(rank, "finished_at")).alias("status"),
        *[F.max(F.when(F.col("stage") == s, F.col("finished_at"))).alias(f"{s}_at")
          for s in ("staging_complete", "ods_complete", "dims_complete", "complete")])
    return store.read("chunks").join(per, "chunk_id", "left").select(
        "chunk_id", "date_range_start", "date_range_end", "order_count", "status",
        F.col("staging_complete_at").alias("staging_loaded_at"), F.col("ods_complete_at").alias("ods_loaded_at"),
        F.col("dims_complete_at").alias("dw_dims_loaded_at"), F.col("complete_at").alias("facts_loaded_at"))


_RUNS: dict[tuple, TableStore] = {}


def shared_backfill(spark: SparkSession, source: str) -> TableStore:
    """The session's backfill of ``source``, run once while the folder is unchanged."""
    wh = Warehouse.shared(spark, source)
    key = (id(wh),)
    if key not in _RUNS:
        _RUNS[key] = run_backfill(wh, TableStore(spark, scratch_path(spark, "backfill")))
    return _RUNS[key]


def chunked_backfill(spark: SparkSession, source: str) -> DataFrame:
    """All historical orders loaded range by range, newest range first, insert-if-absent."""
    return shared_backfill(spark, source).read("core_orders").select(*ods.ORDER_COLUMNS)


def load_ledger(spark: SparkSession, source: str) -> DataFrame:
    """Latest stage and stage times per load range after a backfill."""
    return load_ledger_of(shared_backfill(spark, source))


def chunk_status_summary_after_load(spark: SparkSession, source: str) -> DataFrame:
    """Ranges and orders per status, read from the ledger of a complete backfill."""
    return chunks.chunk_status_summary_of(load_ledger(spark, source))
