"""Data-quality and audit jobs: orphans, repeats, rejects, lateness and leakage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions import parse as P
from retailstar.functions.text import is_blank_or_nan, strip_text, title_case
from retailstar.operators.dedupe import dedupe_first
from retailstar.operators.numbering import assign_surrogate_keys
from retailstar.operators.relational import Contract, enforce_contract
from retailstar.plans import ods
from retailstar.sources.raw import STAGING_COLUMNS
from retailstar.plans.warehouse import Warehouse

# Jobs of this module that take (spark, staging folder).
JOBS = ['orphan_reference_report', 'duplicate_records_by_file', 'late_arrival_lag', 'reject_summary', 'customer_tokenization_audit', 'dense_surrogate_keys', 'enforce_ods_contracts']


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _reference_counts(label: str, refs: DataFrame, col: str, targets: DataFrame, key: str) -> DataFrame:
    known = targets.select(strip_text(key).alias("_known")).distinct().withColumn("_hit", F.lit(True))
    checked = refs.select(F.col(col).alias("_ref")).join(known, F.col("_ref") == F.col("_known"), "left")
    return checked.agg(F.count_if(F.col("_ref").isNull()).alias("null_refs"),
                       F.count_if(F.col("_ref").isNotNull() & F.col("_hit").isNull()).alias("orphan_refs")) \
        .select(F.lit(label).alias("reference"), "null_refs", "orphan_refs")


def orphan_reference_report(spark: SparkSession, source: str) -> DataFrame:
    """Orders and lines whose references point to no known row, per reference."""
    w = Warehouse.shared(spark, source)
    orders, lines = w["core_orders"], w["core_line_items"]
    return _union([
        _reference_counts("orders.user_id", orders, "user_id", w["core_users"], "user_id"),
        _reference_counts("orders.merchant_id", orders, "merchant_id", w["core_merchants"], "merchant_id"),
        _reference_counts("orders.staff_id", orders, "staff_id", w["core_staff"], "staff_id"),
        _reference_counts("orders.campaign_id", orders, "campaign_id", w["core_campaigns"], "campaign_id"),
        _reference_counts("line_items.product_id", lines, "product_id", w["core_products"], "product_id"),
        _reference_counts("line_items.order_id", lines, "order_id", orders, "order_id"),
    ])


# Staging tables audited for repeated records, with their business keys.
DUPLICATE_KEYS = {"ops_orders_raw": "order_id", "biz_products_raw": "product_id",
                  "cust_user_profiles_raw": "user_id", "mkt_campaigns_raw": "campaign_id"}


def duplicate_records_of(raw: DataFrame, table: str, key: str) -> DataFrame:
    business = [c for c in STAGING_COLUMNS[table] if c != "raw_index"]
    df = raw.select(*business, "_source_file", "_row").withColumn("_key", strip_text(key)) \
        .filter(F.col("_key").isNotNull())
    first = dedupe_first(df.select("_key", *business, "_row"), "_key") \
        .select("_key", F.col("_row").alias("_first_row"),
                *[F.col(c).alias(f"_first_{c}") for c in business])
    joined = df.join(first, "_key")
    repeat = F.col("_row") != F.col("_first_row")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_first_{c}")) for c in business])
    return joined.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(repeat).alias("repeats"),
        F.count_if(repeat & same).alias("exact_repeats")) \
        .select(F.lit(table).alias("table_name"), "_source_file", "rows", "repeats", "exact_repeats")


def duplicate_records_by_file(spark: SparkSession, source: str) -> DataFrame:
    """Per source file, how many rows repeat an earlier record of the same key."""
    w = Warehouse.shared(spark, source)
    return _union([duplicate_records_of(w[t], t, k) for t, k in DUPLICATE_KEYS.items()])


def late_arrival_lag(spark: SparkSession, source: str) -> DataFrame:
    """Days between an order's date and the load of its record, per load month."""
    o = Warehouse.shared(spark, source)["ops_orders_raw"]
    d = P.iso_prefix_date("transaction_date")
    rows = o.select(F.datediff(F.col("_ingested_at").cast("date"), d).alias("lag"), "_ingested_at") \
        .filter(F.col("lag").isNotNull())
    return rows.groupBy(F.year("_ingested_at").cast("int").alias("year"),
                        F.month("_ingested_at").cast("int").alias("month")) \
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("lag") > 7).alias("late_rows"),
             F.max("lag").cast("int").alias("max_lag_days"), F.avg("lag").cast("double").alias("avg_lag_days"))


# Builders audited for dropped rows: the table each builds and its staging input.
REJECT_TARGETS = {"core_products": ("core_products", "biz_products_raw"),
                  "core_campaigns": ("core_campaigns", "mkt_campaigns_raw"),
                  "core_users": ("core_users", "cust_user_profiles_raw"),
                  "core_orders_chunked": ("core_orders", "ops_orders_raw"),
                  "core_line_items_chunked": ("core_line_items", "ops_order_item_prices_raw")}


def reject_summary(spark: SparkSession, source: str) -> DataFrame:
    """Rows dropped between staging and the operational store, per target table."""
    w = Warehouse.shared(spark, source)
    parts = []
    for target, (table, raw) in REJECT_TARGETS.items():
        for df, col in ((w[raw], "staged_rows"), (w[table], "loaded_rows")):
            other = "loaded_rows" if col == "staged_rows" else "staged_rows"
            parts.append(df.agg(F.count(F.lit(1)).alias(col))
                         .select(F.lit(target).alias("target"), col, F.lit(0).cast("bigint").alias(other)))
    return _union(parts).groupBy("target").agg(
        F.sum("staged_rows").cast("bigint").alias("staged_rows"),
        F.sum("loaded_rows").cast("bigint").alias("loaded_rows")) \
        .withColumn("dropped_rows", F.col("staged_rows") - F.col("loaded_rows"))


def customer_tokenization_audit(spark: SparkSession, source: str) -> DataFrame:
    """Card tokens per issuing bank, and proof that no card number was stored.

    ``leaked`` counts user rows where any text column of ``core_users`` or of
    the user's ``dim_user`` row equals a card number of the card file.
    """
    w = Warehouse.shared(spark, source)
    users, dim = w["core_users"], w["dim_user"]
    cards = w["cust_credit_cards_raw"].select(F.col("credit_card_number").alias("_v")) \
        .filter(~F.lower(F.trim("_v")).isin("", "nan", "none")).distinct()

    def values(df: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
        return df.select(F.col(id_col).alias("_uid"),
                         F.explode(F.array(*[F.col(c).cast("string") for c in cols])).alias("_v"))

    ucols = [c for c, t in users.dtypes if t == "string"]
    dcols = [c for c, t in dim.dtypes if t == "string"]
    hits = values(users.withColumn("_sid", strip_text("user_id")), "_sid", ucols) \
        .unionByName(values(dim, "user_id", dcols)) \
        .join(cards, "_v", "left_semi").select("_uid").distinct().withColumn("_leak", F.lit(True))
    tagged = users.join(hits, strip_text(users["user_id"]) == hits["_uid"], "left")
    return tagged.groupBy("issuing_bank").agg(
        F.count(F.lit(1)).alias("users"), F.count("credit_card_token").alias("tokenized"),
        F.count_if(F.col("_leak").isNotNull()).alias("leaked"))


def dense_surrogate_keys(spark: SparkSession, source: str) -> DataFrame:
    """Gap-free keys 1..N for the distinct stripped order IDs, in binary order."""
    o = Warehouse.shared(spark, source)["ops_orders_raw"]
    ids = o.filter(~is_blank_or_nan("order_id")).select(strip_text("order_id").alias("order_id")).distinct()
    return assign_surrogate_keys(ids, ["order_id"], "surrogate_key").select("order_id", "surrogate_key")


def product_candidates(raw: DataFrame) -> DataFrame:
    """Every staged product row in the form of the operational table, before any is dropped.

    A price that is no number stays as its text, so that it can be told from a missing one.
    """
    return raw.select(strip_text("product_id").alias("product_id"), strip_text("product_name").alias("product_name"),
                      title_case("product_type").alias("product_type"),
                      F.coalesce(P.parse_money("price").cast("string"), "price").alias("price"), "_row")


def enforce_ods_contracts(spark: SparkSession, source: str) -> DataFrame:
    """Candidate ODS rows checked against their table contracts, with a reason when rejected.

    Staged product rows are checked for a price that is a number, text lengths and a
    unique ID (the first row keeps it); bulk-loader line items for lengths, an ID and
    existing parents (order and product). One row per candidate: table, key, status and reason.
    """
    w = Warehouse.shared(spark, source, profile="batch")
    products = w["core_products"]
    orders = w["core_orders"]
    lines = ods.batch_line_candidates(w["ops_order_item_prices_raw"], w["ops_order_item_products_raw"])
    product_contract = Contract("core_products", types={"price": "decimal(10,2)"},
                                lengths={"product_id": 255, "product_name": 255, "product_type": 100},
                                primary_key=["product_id"], order="_row")
    line_contract = Contract("core_line_items", types={"quantity": "int", "price": "decimal(10,2)"},
                             lengths={"line_item_id": 255}, primary_key=["line_item_id"],
                             foreign_keys={"order_id": (orders, "order_id"),
                                           "product_id": (products, "product_id")})
    out = []
    for name, df, key, contract in (("core_products", product_candidates(w["biz_products_raw"]), "product_id", product_contract),
                                    ("core_line_items", lines, "line_item_id", line_contract)):
        ok, bad = enforce_contract(df, contract)
        out.append(ok.select(F.lit(name).alias("table_name"), F.col(key).alias("key"),
                             F.lit("accepted").alias("status"), F.lit(None).cast("string").alias("reject_reason")))
        out.append(bad.select(F.lit(name).alias("table_name"), F.col(key).alias("key"),
                              F.lit("rejected").alias("status"), "reject_reason"))
    return _union(out)


# --------------------------------------------------------------------------- reference SQL

def _reference_sql():
    from retailstar.functions import duckdb_sql as Q

    def ref(label, table, col, target, key):
        return (f"SELECT '{label}' AS reference, count(*) FILTER (WHERE r.{col} IS NULL) AS null_refs, "
                f"count(*) FILTER (WHERE r.{col} IS NOT NULL AND r.{col} NOT IN "
                f"(SELECT {Q.strip(key)} FROM {target} WHERE {key} IS NOT NULL)) AS orphan_refs FROM {table} r")

    orphans = "\nUNION ALL ".join([
        ref("orders.user_id", "core_orders_chunked", "user_id", "core_users", "user_id"),
        ref("orders.merchant_id", "core_orders_chunked", "merchant_id", "core_merchants", "merchant_id"),
        ref("orders.staff_id", "core_orders_chunked", "staff_id", "core_staff", "staff_id"),
        ref("orders.campaign_id", "core_orders_chunked", "campaign_id", "core_campaigns", "campaign_id"),
        ref("line_items.product_id", "core_line_items_chunked", "product_id", "core_products", "product_id"),
        ref("line_items.order_id", "core_line_items_chunked", "order_id", "core_orders_chunked", "order_id"),
    ])
    lag = f"""
SELECT CAST(year(_ingested_at) AS INTEGER) AS year, CAST(month(_ingested_at) AS INTEGER) AS month, count(*) AS rows,
       count(*) FILTER (WHERE lag > 7) AS late_rows, CAST(max(lag) AS INTEGER) AS max_lag_days,
       CAST(avg(lag) AS DOUBLE) AS avg_lag_days
FROM (SELECT _ingested_at, date_diff('day', {Q.iso_prefix('transaction_date')}, CAST(_ingested_at AS DATE)) AS lag
      FROM ops_orders_raw) WHERE lag IS NOT NULL GROUP BY 1, 2
"""
    keys = f"""
SELECT order_id, row_number() OVER (ORDER BY order_id) AS surrogate_key FROM (
  SELECT DISTINCT {Q.strip('order_id')} AS order_id FROM ops_orders_raw WHERE NOT {Q.blank_or_nan('order_id')})
"""
    rejects = """
SELECT 'core_products' AS target, (SELECT count(*) FROM biz_products_raw) AS staged_rows, (SELECT count(*) FROM core_products) AS loaded_rows
UNION ALL SELECT 'core_campaigns', (SELECT count(*) FROM mkt_campaigns_raw), (SELECT count(*) FROM core_campaigns)
UNION ALL SELECT 'core_users', (SELECT count(*) FROM cust_user_profiles_raw), (SELECT count(*) FROM core_users)
UNION ALL SELECT 'core_orders_chunked', (SELECT count(*) FROM ops_orders_raw), (SELECT count(*) FROM core_orders_chunked)
UNION ALL SELECT 'core_line_items_chunked', (SELECT count(*) FROM ops_order_item_prices_raw), (SELECT count(*) FROM core_line_items_chunked)
"""
    rejects = f"SELECT target, staged_rows, loaded_rows, staged_rows - loaded_rows AS dropped_rows FROM ({rejects})"
    return {"orphan_reference_report": orphans, "late_arrival_lag": lag, "dense_surrogate_keys": keys,
            "reject_summary": rejects}


REFERENCE_SQL = _reference_sql()


def rejected_line_items_batch(spark: SparkSession, source: str) -> DataFrame:
    """Bulk-loader line items rejected because their order is not in the operational store."""
    w = Warehouse.shared(spark, source, profile="batch")
    return ods.rejected_line_items_batch(w["ops_order_item_prices_raw"], w["ops_order_item_products_raw"],
                                         w["core_orders"])


def unpaired_line_rows(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose price rows and product rows do not pair one to one.

    Counted per raw order ID of the orders the weekly loader stages: price
    rows left without a product (their line has no product) and spare product
    rows (dropped). The size of this table bounds the error of pairing rows
    by rank.
    """
    w = Warehouse.shared(spark, source)
    staged = ods.chunked_order_rows(w["ops_orders_raw"]).select("order_id").distinct()
    prices = w["ops_order_item_prices_raw"].join(staged, "order_id", "left_semi") \
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("price_rows"))
    products = w["ops_order_item_products_raw"].join(staged, "order_id", "left_semi") \
        .groupBy("order_id").agg(F.count(F.lit(1)).alias("product_rows"))
    both = prices.join(products, "order_id", "full") \
        .fillna(0, subset=["price_rows", "product_rows"])
    return both.filter(F.col("price_rows") != F.col("product_rows")).select(
        "order_id", "price_rows", "product_rows",
        F.greatest(F.col("price_rows") - F.col("product_rows"), F.lit(0)).alias("prices_without_product"),
        F.greatest(F.col("product_rows") - F.col("price_rows"), F.lit(0)).alias("spare_products"))


JOBS = JOBS + ["rejected_line_items_batch", "unpaired_line_rows"]

REFERENCE_SQL["unpaired_line_rows"] = f"""
WITH q AS (SELECT DISTINCT order_id FROM ops_orders_raw WHERE order_id IS NOT NULL AND order_id <> ''
           AND transaction_date IS NOT NULL AND transaction_date <> ''
           AND CASE WHEN regexp_matches(substr(transaction_date, 1, 10), '^\\d{{4}}-\\d{{2}}-\\d{{2}}$')
                    THEN TRY_CAST(substr(transaction_date, 1, 10) AS DATE) END IS NOT NULL),
p AS (SELECT order_id, count(*) AS n FROM ops_order_item_prices_raw WHERE order_id IN (SELECT order_id FROM q) GROUP BY 1),
r AS (SELECT order_id, count(*) AS n FROM ops_order_item_products_raw WHERE order_id IN (SELECT order_id FROM q) GROUP BY 1)
SELECT coalesce(p.order_id, r.order_id) AS order_id, coalesce(p.n, 0) AS price_rows, coalesce(r.n, 0) AS product_rows,
       greatest(coalesce(p.n, 0) - coalesce(r.n, 0), 0) AS prices_without_product,
       greatest(coalesce(r.n, 0) - coalesce(p.n, 0), 0) AS spare_products
FROM p FULL JOIN r ON r.order_id = p.order_id WHERE coalesce(p.n, 0) <> coalesce(r.n, 0)
"""
