"""Operational store (ODS): typed, deduplicated tables built from staging.

Each builder is a pure function from staging DataFrames to one ODS
DataFrame. "First" always means the smallest staged ``_row``. Step order
follows the load rules: some builders deduplicate *before* validating, so a
key whose first row is invalid is dropped even if a later row is valid.

Orders and line items have two rule sets. ``chunked`` is the weekly loader's
(the default); ``batch`` is the older bulk loader's. Both pair price rows with
product rows heuristically: ``chunked`` ranks each side by its own text, which
can attach a price to the wrong product; ``batch`` pairs by position after
filtering, which shifts when a bad row is dropped from one side only. Both are
kept because both are how the data has been loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailstar.functions import parse as P
from retailstar.functions import text as T
from retailstar.operators.dedupe import dedupe_first, dedupe_latest
from retailstar.operators.numbering import number_within
from retailstar.operators.relational import filter_required

# Reference date for "in the future" checks on users; a parameter, not the clock.
AS_OF = dt.date(2025, 6, 30)
# Earliest birthdate the store accepts.
EARLIEST_BIRTHDATE = dt.date(1900, 1, 1)

# Placeholder texts that stand for a missing value in each context.
CHUNKED_ID_PLACEHOLDERS = ["nan", "none", ""]          # compared in any case
CHUNKED_PRODUCT_PLACEHOLDERS = ["nan", "None", "none", ""]
DESCRIPTION_PLACEHOLDERS = ["nan", "Nan", "NaN"]

ORDER_COLUMNS = ["order_id", "user_id", "merchant_id", "staff_id", "campaign_id",
                 "transaction_date", "estimated_arrival", "actual_arrival",
                 "delay_in_days", "is_delayed", "availed"]
LINE_COLUMNS = ["line_item_id", "order_id", "product_id", "quantity", "price"]


# --------------------------------------------------------------------------- catalogs

def core_products(raw: DataFrame) -> DataFrame:
    """One typed row per product with a positive price.

    First row per raw ID (NULL is one value); require ID and name; parse the
    price and keep it when positive; title-case the type; strip name and ID;
    first row per stripped ID.
    """
    df = dedupe_first(raw.select("product_id", "product_name", "product_type", "price", "_row"),
                      "product_id")
    df = filter_required(df, ["product_id", "product_name"], "strict")
    df = df.withColumn("price", P.parse_money("price")).filter(F.col("price") > 0) \
        .withColumn("price", P.to_money("price"))
    df = df.withColumn("product_type", T.title_case("product_type")) \
        .withColumn("product_name", T.strip_text("product_name")) \
        .withColumn("product_id", T.strip_text("product_id"))
    df = dedupe_first(df, "product_id")
    return df.select("product_id", "product_name", "product_type", "price")


def core_campaigns(raw: DataFrame) -> DataFrame:
    """One row per campaign with a discount percentage clamped to 0..100."""
    df = dedupe_first(raw.select("campaign_id", "campaign_name", "campaign_description",
                                 "discount", "_row"), "campaign_id")
    df = filter_required(df, ["campaign_id", "campaign_name"], "strict")
    df = df.withColumn("discount", P.parse_discount("discount"))
    for c in ("campaign_id", "campaign_name", "campaign_description"):
        df = df.withColumn(c, T.strip_text(c))
    df = df.withColumn("campaign_description",
                       T.null_if_in("campaign_description", DESCRIPTION_PLACEHOLDERS))
    df = dedupe_first(df, "campaign_id")
    return df.select("campaign_id", "campaign_name", "campaign_description", "discount")


def core_merchants(raw: DataFrame) -> DataFrame:
    """First row per raw merchant ID, without NULL IDs; creation date typed, text untouched."""
    df = dedupe_first(raw.select("merchant_id", "name", "street", "city", "state", "country",
                                 "contact_number", "creation_date", "_row"), "merchant_id")
    df = df.filter(F.col("merchant_id").isNotNull()) \
        .withColumn("creation_date", P.parse_timestamp("creation_date"))
    return df.select("merchant_id", "name", "street", "city", "state", "country",
                     "contact_number", "creation_date")


def core_staff(raw: DataFrame) -> DataFrame:
    """First row per raw staff ID, without NULL IDs; creation date typed, job level title-cased."""
    df = dedupe_first(raw.select("staff_id", "name", "job_level", "street", "city", "state",
                                 "country", "contact_number", "creation_date", "_row"), "staff_id")
    df = df.filter(F.col("staff_id").isNotNull()) \
        .withColumn("creation_date", P.parse_timestamp("creation_date")) \
        .withColumn("job_level", T.title_case("job_level"))
    return df.select("staff_id", "name", "job_level", "street", "city", "state", "country",
                     "contact_number", "creation_date")


USER_COLUMNS = ["user_id", "name", "gender", "birthdate", "street", "city", "state", "country",
                "device_address", "creation_date", "user_type", "job_title", "job_level",
                "issuing_bank", "credit_card_token"]


def core_users(profiles: DataFrame, cards: DataFrame, jobs: DataFrame | None = None,
               as_of: dt.date = AS_OF) -> DataFrame:
    """Merge profiles with card (and job) rows into one cleaned row per user.

    Only a SHA-256 token of the card number is kept; the number itself never
    reaches the store. Joins use the untrimmed ``user_id``.
    """
    p = dedupe_first(profiles.select("user_id", "name", "gender", "birthdate", "street", "city",
                                     "state", "country", "device_address", "creation_date",
                                     "user_type", "_row"), "user_id")
    c = dedupe_first(cards.filter(F.col("user_id").isNotNull())
                     .select("user_id", "credit_card_number", "issuing_bank", "_row"), "user_id") \
        .drop("_row")
    df = p.join(c, "user_id", "left")
    if jobs is not None:
        j = dedupe_first(jobs.filter(F.col("user_id").isNotNull())
                         .select("user_id", "job_title", "job_level", "_row"), "user_id").drop("_row")
        df = df.join(j, "user_id", "left") \
            .withColumn("job_level", T.student_job_level("job_title", "job_level"))
    else:
        df = df.withColumn("job_title", F.lit(None).cast("string")) \
            .withColumn("job_level", F.lit(None).cast("string"))
    df = filter_required(df, ["user_id", "name"], "null")
    created = P.parse_timestamp("creation_date")
    df = df.withColumn("credit_card_token", T.tokenize_card("credit_card_number")) \
        .withColumn("gender", T.standardize_gender("gender")) \
        .withColumn("user_type", T.title_case("user_type")) \
        .withColumn("birthdate", P.bound_date(P.parse_date("birthdate"), EARLIEST_BIRTHDATE, as_of)) \
        .withColumn("creation_date", F.when(created.cast("date") <= F.lit(as_of), created))
    return df.select(*USER_COLUMNS)


# --------------------------------------------------------------------------- orders

def qualifies() -> Column:
    """Whether the weekly loader considers an order row: an ID, and a valid ISO date prefix."""
    td = F.col("transaction_date")
    return (F.col("order_id").isNotNull() & (F.col("order_id") != "")
            & td.isNotNull() & (td != "") & P.iso_prefix_date(td).isNotNull())


def chunked_order_rows(orders: DataFrame) -> DataFrame:
    """Order rows the weekly loader considers."""
    return orders.filter(qualifies())


def _first_side(side: DataFrame, cols: list[str], key: str = "order_id") -> DataFrame:
    return dedupe_first(side.filter(F.col(key).isNotNull()).select(key, *cols, "_row"), key) \
        .withColumnRenamed("_row", f"_row_{cols[0]}")


def _null_id(c: str):
    return T.null_if_in(T.strip_text(c), CHUNKED_ID_PLACEHOLDERS, ignore_case=True)


def enrich_orders_chunked(best: DataFrame, delays: DataFrame, merchants: DataFrame,
                          campaigns: DataFrame) -> DataFrame:
    """Typed order rows from one chosen raw row per order (``_sid`` = stripped ID).

    Side rows match the chosen row's raw ``order_id``; each side's first
    matching row (smallest ``_row``) is used.
    """
    d = _first_side(delays, ["delay_in_days"])
    m = _first_side(merchants, ["merchant_id", "staff_id"])
    c = _first_side(campaigns, ["campaign_id", "availed"])
    return typed_orders(best.join(d, "order_id", "left").join(m, "order_id", "left").join(c, "order_id", "left"))


def typed_orders(df: DataFrame, *carried: str) -> DataFrame:
    """Typed orders from rows that hold the chosen text of every order and side column, and ``_sid``."""
    ts = P.parse_timestamp("transaction_date")
    delay = P.parse_delay("delay_in_days")
    df = df.select(
        F.col("_sid").alias("order_id"),
        _null_id("user_id").alias("user_id"),
        _null_id("merchant_id").alias("merchant_id"),
        _null_id("staff_id").alias("staff_id"),
        _null_id("campaign_id").alias("campaign_id"),
        ts.alias("transaction_date"),
        F.col("estimated_arrival").alias("_eta_text"),
        delay.alias("delay_in_days"),
        P.parse_availed_lenient("availed").alias("availed"), *carried)
    df = df.withColumn("estimated_arrival", P.resolve_eta("_eta_text", "transaction_date")) \
        .withColumn("is_delayed", F.col("delay_in_days") > 0) \
        .withColumn("actual_arrival", F.when(F.col("delay_in_days") > 0,
                                             P.add_days("estimated_arrival", "delay_in_days")))
    return df.select(*ORDER_COLUMNS, *carried)


def core_orders_chunked(orders: DataFrame, delays: DataFrame, merchants: DataFrame,
                        campaigns: DataFrame) -> DataFrame:
    """One enriched row per stripped order ID, by the weekly loader's rules.

    Per stripped ID the row with the greatest transaction-date text wins
    (ties by smallest ``_row``); side rows match its raw ID, first row each.
    """
    o = chunked_order_rows(orders).select("order_id", "user_id", "estimated_arrival",
                                          "transaction_date", "_row") \
        .withColumn("_sid", T.strip_text("order_id"))
    best = dedupe_latest(o, "_sid", "transaction_date")
    return enrich_orders_chunked(best, delays, merchants, campaigns)


def core_orders_batch(orders: DataFrame, delays: DataFrame, merchants: DataFrame,
                      campaigns: DataFrame) -> DataFrame:
    """One enriched row per order ID by the bulk loader's rules.

    Require and strip IDs, keep the first row per ID before parsing dates,
    drop rows whose date does not parse; sides match the stripped ID and the
    first row wins (for delays, the first *numeric* one).
    """
    o = filter_required(orders, ["order_id", "user_id"], "strict") \
        .select(T.strip_text("order_id").alias("order_id"), T.strip_text("user_id").alias("user_id"),
                "transaction_date", "estimated_arrival", "_row")
    o = dedupe_first(o, "order_id")
    o = o.withColumn("transaction_date", P.parse_timestamp("transaction_date")) \
        .filter(F.col("transaction_date").isNotNull()) \
        .withColumn("estimated_arrival", P.parse_timestamp("estimated_arrival"))

    def stripped(side, cols):
        return side.withColumn("order_id", T.strip_text("order_id")).select("order_id", *cols, "_row")

    d = _first_side(stripped(delays, ["delay_in_days"]).filter(P.to_decimal("delay_in_days").isNotNull()),
                    ["delay_in_days"])
    m = _first_side(stripped(merchants, ["merchant_id", "staff_id"]), ["merchant_id", "staff_id"])
    c = _first_side(stripped(campaigns, ["campaign_id", "availed"]), ["campaign_id", "availed"])
    df = o.join(d, "order_id", "left").join(m, "order_id", "left").join(c, "order_id", "left")

    def nan_null(col):
        return T.null_if_in(T.strip_text(col), ["nan"], ignore_case=True)

    delay = P.truncate_to_int("delay_in_days")
    df = df.select(
        "order_id", "user_id",
        nan_null("merchant_id").alias("merchant_id"),
        nan_null("staff_id").alias("staff_id"),
        nan_null("campaign_id").alias("campaign_id"),
        "transaction_date", "estimated_arrival",
        delay.alias("delay_in_days"),
        F.when(F.col("_row_campaign_id").isNotNull(), P.parse_availed_strict("availed")).alias("availed"))
    df = df.withColumn("is_delayed", F.coalesce(F.col("delay_in_days") > 0, F.lit(False))) \
        .withColumn("actual_arrival", F.when(F.col("delay_in_days").isNotNull(),
                                             P.add_days("estimated_arrival", "delay_in_days")))
    return df.select(*ORDER_COLUMNS)


# --------------------------------------------------------------------------- line items

def core_line_items_chunked(prices: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Line items by the weekly loader's rules: pair price and product rows by rank.

    Only rows of orders with a qualifying order row take part. Per raw order
    ID each side is ranked by (load time, its own text with NULLs last,
    ``_row``); a price row takes the product row of equal rank, spare product
    rows are dropped. Rows with no positive price are dropped after ranking.
    """
    staged = chunked_order_rows(orders).select("order_id").distinct()
    p = prices.join(staged, "order_id", "left_semi").select("order_id", "price", "quantity",
                                                            "_ingested_at", "_row")
    r = products.join(staged, "order_id", "left_semi").select("order_id", "product_id",
                                                              "_ingested_at", "_row")
    p = number_within(p, "order_id", [F.col("_ingested_at"), F.col("price").asc_nulls_last(),
                                      F.col("_row")], "_n")
    r = number_within(r, "order_id", [F.col("_ingested_at"), F.col("product_id").asc_nulls_last(),
                                      F.col("_row")], "_n")
    lines = typed_lines(p.join(r.select("order_id", "_n", "product_id"), ["order_id", "_n"], "left"))
    return dedupe_first(lines, "line_item_id").select(*LINE_COLUMNS)


def typed_lines(paired: DataFrame) -> DataFrame:
    """Typed lines with a positive price from paired rows; ``_n`` is a row's rank in its raw order ID, ``_row`` stays."""
    sid = T.strip_text("order_id")
    lines = paired.select(
        F.concat(sid, F.lit("_item_"), (F.col("_n") - 1).cast("string")).alias("line_item_id"),
        sid.alias("order_id"),
        T.null_if_in(T.strip_text("product_id"), CHUNKED_PRODUCT_PLACEHOLDERS).alias("product_id"),
        P.parse_quantity_lenient("quantity").alias("quantity"),
        P.parse_money("price").alias("price"),
        "_row")
    return lines.filter(F.col("price").isNotNull() & (F.col("price") > 0)).withColumn("price", P.to_money("price"))


def batch_line_candidates(prices: DataFrame, products: DataFrame) -> DataFrame:
    """Line items by the bulk loader's rules, before the check against orders."""
    p = prices.select(T.strip_text("order_id").alias("order_id"),
                      P.parse_money("price").alias("price"),
                      P.parse_quantity_strict("quantity").alias("quantity"), "_row") \
        .filter((F.col("price") > 0) & (F.col("quantity") > 0)
                & F.col("order_id").isNotNull() & (F.col("order_id") != ""))
    r = products.filter(F.col("order_id").isNotNull() & F.col("product_id").isNotNull()) \
        .select(T.strip_text("order_id").alias("order_id"),
                T.strip_text("product_id").alias("product_id"), "_row") \
        .filter(F.lower("product_id") != "nan")
    p = number_within(p, "order_id", [F.col("_row")], "_n", start=0)
    r = number_within(r, "order_id", [F.col("_row")], "_n", start=0)
    lines = p.join(r.select("order_id", "_n", "product_id"), ["order_id", "_n"], "inner")
    return lines.select(
        F.concat(F.col("order_id"), F.lit("_item_"), F.col("_n").cast("string")).alias("line_item_id"),
        "order_id", "product_id", "quantity", P.to_money("price").alias("price"))


def core_line_items_batch(prices: DataFrame, products: DataFrame, orders_batch: DataFrame) -> DataFrame:
    """Bulk-loader line items whose order exists in the bulk-loader orders.

    Price rows need a positive price and quantity; product rows a product ID
    other than ``nan``. Each side is numbered from 0 in ``_row`` order per
    order and the two are inner-joined on (order, number).
    """
    lines = batch_line_candidates(prices, products)
    return lines.join(orders_batch.select("order_id"), "order_id", "left_semi").select(*LINE_COLUMNS)


def rejected_line_items_batch(prices: DataFrame, products: DataFrame, orders_batch: DataFrame) -> DataFrame:
    """Bulk-loader line items rejected because their order is unknown."""
    lines = batch_line_candidates(prices, products)
    return lines.join(orders_batch.select("order_id"), "order_id", "left_anti") \
        .select(*LINE_COLUMNS, F.lit("missing_parent:order_id").alias("reject_reason"))


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of the same rules over the staging tables, used by the
# tests as an independent check of the builders above.

def _first(table: str, key: str, where: str = "TRUE", order: str = "_row") -> str:
    return (f"(SELECT * EXCLUDE (_rk) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) _rk "
            f"FROM {table} WHERE {where}) WHERE _rk = 1)")


def _reference_sql():
    from retailstar.functions import duckdb_sql as Q

    products = f"""
WITH f AS {_first('biz_products_raw', 'product_id')},
v AS (SELECT * FROM f WHERE NOT {Q.blank_or_nan('product_id')} AND NOT {Q.blank_or_nan('product_name')}),
p AS (SELECT {Q.strip('product_id')} AS product_id, {Q.strip('product_name')} AS product_name,
             {Q.title('product_type')} AS product_type, {Q.money('price')} AS price, _row FROM v),
k AS (SELECT * FROM p WHERE price > 0)
SELECT product_id, product_name, product_type, {Q.to_money('price')} AS price FROM {_first('k', 'product_id')}
"""
    campaigns = f"""
WITH f AS {_first('mkt_campaigns_raw', 'campaign_id')},
v AS (SELECT * FROM f WHERE NOT {Q.blank_or_nan('campaign_id')} AND NOT {Q.blank_or_nan('campaign_name')}),
p AS (SELECT {Q.strip('campaign_id')} AS campaign_id, {Q.strip('campaign_name')} AS campaign_name,
             {Q.null_if(Q.strip('campaign_description'), ['nan', 'Nan', 'NaN'])} AS campaign_description,
             CAST(round(least(greatest(coalesce({Q.num("replace(discount, '%', '')")}, 0), 0), 100), 2) AS DECIMAL(5,2)) AS discount,
             _row FROM v)
SELECT campaign_id, campaign_name, campaign_description, discount FROM {_first('p', 'campaign_id')}
"""
    merchants = f"""
SELECT merchant_id, name, street, city, state, country, contact_number, {Q.ts('creation_date')} AS creation_date
FROM {_first('ent_merchants_raw', 'merchant_id')} WHERE merchant_id IS NOT NULL
"""
    staff = f"""
SELECT staff_id, name, {Q.title('job_level')} AS job_level, street, city, state, country, contact_number,
       {Q.ts('creation_date')} AS creation_date
FROM {_first('ent_staff_raw', 'staff_id')} WHERE staff_id IS NOT NULL
"""
    users = f"""
WITH p AS {_first('cust_user_profiles_raw', 'user_id')},
c AS {_first('cust_credit_cards_raw', 'user_id', 'user_id IS NOT NULL')},
w AS {_first('cust_user_jobs_raw', 'user_id', 'user_id IS NOT NULL')},
j AS (SELECT p.*, c.credit_card_number, c.issuing_bank, w.job_title, w.job_level AS given_level
      FROM p LEFT JOIN c ON c.user_id = p.user_id LEFT JOIN w ON w.user_id = p.user_id
      WHERE p.user_id IS NOT NULL AND p.name IS NOT NULL)
SELECT user_id, name,
       CASE WHEN {Q.title('gender')} IN ('Male', 'Female', 'Other', 'Non-Binary', 'Prefer Not To Say') THEN {Q.title('gender')} END AS gender,
       CASE WHEN CAST({Q.ts('birthdate')} AS DATE) BETWEEN DATE '1900-01-01' AND DATE '2025-06-30' THEN CAST({Q.ts('birthdate')} AS DATE) END AS birthdate,
       street, city, state, country, device_address,
       CASE WHEN CAST({Q.ts('creation_date')} AS DATE) <= DATE '2025-06-30' THEN {Q.ts('creation_date')} END AS creation_date,
       {Q.title('user_type')} AS user_type, job_title,
       CASE WHEN job_title = 'Student' THEN 'N/A' ELSE given_level END AS job_level,
       issuing_bank,
       CASE WHEN credit_card_number IS NULL OR lower(credit_card_number) = 'nan' THEN NULL ELSE sha256(credit_card_number) END AS credit_card_token
FROM j
"""
    chunked_rule = ("order_id IS NOT NULL AND order_id <> '' AND transaction_date IS NOT NULL "
                    f"AND transaction_date <> '' AND {Q.iso_prefix('transaction_date')} IS NOT NULL")
    ids = ['nan', 'none', '']
    orders_chunked = f"""
WITH o AS (SELECT *, {Q.strip('order_id')} AS sid FROM ops_orders_raw WHERE {chunked_rule}),
b AS {_first('o', 'sid', order='transaction_date DESC, _row')},
d AS {_first('ops_order_delays_raw', 'order_id', 'order_id IS NOT NULL')},
m AS {_first('ent_order_merchants_raw', 'order_id', 'order_id IS NOT NULL')},
c AS {_first('mkt_campaign_transactions_raw', 'order_id', 'order_id IS NOT NULL')},
j AS (SELECT b.sid, b.user_id, b.estimated_arrival AS eta, {Q.ts('b.transaction_date')} AS tdt,
             coalesce({Q.trunc_int('d.delay_in_days')}, 0) AS delay, m.merchant_id, m.staff_id,
             c.campaign_id, c.availed
      FROM b LEFT JOIN d ON d.order_id = b.order_id LEFT JOIN m ON m.order_id = b.order_id
      LEFT JOIN c ON c.order_id = b.order_id)
SELECT sid AS order_id, {Q.null_if_any_case(Q.strip('user_id'), ids)} AS user_id,
       {Q.null_if_any_case(Q.strip('merchant_id'), ids)} AS merchant_id,
       {Q.null_if_any_case(Q.strip('staff_id'), ids)} AS staff_id,
       {Q.null_if_any_case(Q.strip('campaign_id'), ids)} AS campaign_id,
       tdt AS transaction_date, {Q.eta_chunked('eta', 'tdt')} AS estimated_arrival,
       CASE WHEN delay > 0 THEN {Q.eta_chunked('eta', 'tdt')} + to_days(delay) END AS actual_arrival,
       delay AS delay_in_days, delay > 0 AS is_delayed,
       coalesce({Q.num('availed')} <> 0, false) AS availed
FROM j
"""
    nan = ['nan']
    orders_batch = f"""
WITH o0 AS (SELECT {Q.strip('order_id')} AS order_id, {Q.strip('user_id')} AS user_id, transaction_date,
                   estimated_arrival, _row FROM ops_orders_raw
            WHERE NOT {Q.blank_or_nan('order_id')} AND NOT {Q.blank_or_nan('user_id')}),
o1 AS {_first('o0', 'order_id')},
o AS (SELECT order_id, user_id, {Q.ts('transaction_date')} AS td, {Q.ts('estimated_arrival')} AS eta FROM o1
      WHERE {Q.ts('transaction_date')} IS NOT NULL),
d0 AS (SELECT {Q.strip('order_id')} AS oid, {Q.trunc_int('delay_in_days')} AS delay, _row FROM ops_order_delays_raw
       WHERE order_id IS NOT NULL AND {Q.num('delay_in_days')} IS NOT NULL),
d AS {_first('d0', 'oid')},
m0 AS (SELECT {Q.strip('order_id')} AS oid, merchant_id, staff_id, _row FROM ent_order_merchants_raw WHERE order_id IS NOT NULL),
m AS {_first('m0', 'oid')},
c0 AS (SELECT {Q.strip('order_id')} AS oid, campaign_id, availed, _row FROM mkt_campaign_transactions_raw WHERE order_id IS NOT NULL),
c AS {_first('c0', 'oid')}
SELECT o.order_id, o.user_id, {Q.null_if_any_case(Q.strip('m.merchant_id'), nan)} AS merchant_id,
       {Q.null_if_any_case(Q.strip('m.staff_id'), nan)} AS staff_id,
       {Q.null_if_any_case(Q.strip('c.campaign_id'), nan)} AS campaign_id,
       o.td AS transaction_date, o.eta AS estimated_arrival,
       CASE WHEN d.delay IS NOT NULL THEN o.eta + to_days(d.delay) END AS actual_arrival,
       d.delay AS delay_in_days, coalesce(d.delay > 0, false) AS is_delayed,
       CASE WHEN c._row IS NOT NULL THEN coalesce({Q.trunc_int('c.availed')} <> 0, false) END AS availed
FROM o LEFT JOIN d ON d.oid = o.order_id LEFT JOIN m ON m.oid = o.order_id LEFT JOIN c ON c.oid = o.order_id
"""
    lines_chunked = f"""
WITH q AS (SELECT DISTINCT order_id FROM ops_orders_raw WHERE {chunked_rule}),
p AS (SELECT order_id, price, quantity, _row,
             row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at, price ASC NULLS LAST, _row) AS n
      FROM ops_order_item_prices_raw WHERE order_id IN (SELECT order_id FROM q)),
r AS (SELECT order_id, product_id,
             row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at, product_id ASC NULLS LAST, _row) AS n
      FROM ops_order_item_products_raw WHERE order_id IN (SELECT order_id FROM q)),
l AS (SELECT {Q.strip('p.order_id')} || '_item_' || CAST(p.n - 1 AS VARCHAR) AS line_item_id,
             {Q.strip('p.order_id')} AS order_id,
             {Q.null_if(Q.strip('r.product_id'), ['nan', 'None', 'none', ''])} AS product_id,
             coalesce(TRY_CAST(nullif(regexp_extract(coalesce(p.quantity, ''), '([0-9]+)', 1), '') AS INTEGER), 1) AS quantity,
             {Q.money('p.price')} AS price, p._row
      FROM p LEFT JOIN r ON r.order_id = p.order_id AND r.n = p.n),
k AS (SELECT * FROM l WHERE price IS NOT NULL AND price > 0)
SELECT line_item_id, order_id, product_id, quantity, {Q.to_money('price')} AS price FROM {_first('k', 'line_item_id')}
"""
    lead = f"regexp_extract({Q.strip('quantity')}, '^([0-9]+)', 1)"
    qstrict = f"coalesce({Q.trunc_int(Q.strip('quantity'))}, CASE WHEN {lead} <> '' THEN TRY_CAST({lead} AS INTEGER) END)"
    lines_batch = f"""
WITH p AS (SELECT {Q.strip('order_id')} AS order_id, {Q.money('price')} AS price, {qstrict} AS quantity, _row
           FROM ops_order_item_prices_raw),
p2 AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _row) - 1 AS n FROM p
       WHERE price > 0 AND quantity > 0 AND order_id IS NOT NULL AND order_id <> ''),
r AS (SELECT {Q.strip('order_id')} AS order_id, {Q.strip('product_id')} AS product_id, _row
      FROM ops_order_item_products_raw WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
r2 AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _row) - 1 AS n FROM r WHERE lower(product_id) <> 'nan')
SELECT p2.order_id || '_item_' || CAST(p2.n AS VARCHAR) AS line_item_id, p2.order_id, r2.product_id, p2.quantity,
       {Q.to_money('p2.price')} AS price
FROM p2 JOIN r2 ON r2.order_id = p2.order_id AND r2.n = p2.n
WHERE p2.order_id IN (SELECT order_id FROM core_orders_batch)
"""
    return {"core_products": products, "core_campaigns": campaigns, "core_merchants": merchants,
            "core_staff": staff, "core_users": users, "core_orders_chunked": orders_chunked,
            "core_orders_batch": orders_batch, "core_line_items_chunked": lines_chunked,
            "core_line_items_batch": lines_batch}


REFERENCE_SQL = _reference_sql()
