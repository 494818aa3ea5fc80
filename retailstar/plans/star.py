"""Star schema: dimensions with dense surrogate keys, a calendar, and three facts.

Dimensions number their rows 1..N in ascending binary order of the business
key; facts number theirs in ascending order of their natural key, so a rerun
gives identical rows. A fact row whose dimension member is missing keeps a
NULL key rather than being dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.functions import parse as P
from retailstar.operators.dedupe import dedupe_first
from retailstar.operators.numbering import assign_surrogate_keys
from retailstar.operators.relational import lookup_surrogate, strip_and_null

# The calendar the warehouse loads: every day of 2019 through 2035.
CALENDAR_START = dt.date(2019, 1, 1)
CALENDAR_END = dt.date(2035, 12, 31)


class EmptyInputError(RuntimeError):
    """Raised when a dimension that must not be empty has no input rows."""


def _dimension(core: DataFrame, key: str, surrogate: str, cols: list[str], text: list[str]) -> DataFrame:
    df = core.select(*cols).withColumn("_raw_key", F.col(key))
    df = strip_and_null(df, text)
    df = df.filter(F.col(key).isNotNull() & (F.col(key) != ""))
    df = dedupe_first(df, key, order="_raw_key").drop("_raw_key")
    return assign_surrogate_keys(df, [key], surrogate)


def dim_user(core_users: DataFrame) -> DataFrame:
    """User dimension; bank, card token, device and creation date stay in the ODS."""
    cols = ["user_id", "name", "gender", "birthdate", "street", "city", "state", "country",
            "user_type", "job_title", "job_level"]
    text = [c for c in cols if c != "birthdate"]
    return _dimension(core_users, "user_id", "user_key", cols, text)


def dim_product(core_products: DataFrame) -> DataFrame:
    """Product dimension, copied from the ODS; empty input is an error."""
    if core_products.isEmpty():
        raise EmptyInputError("core_products is empty; refusing to load an empty product dimension")
    df = core_products.select("product_id", "product_name", "product_type", "price")
    return assign_surrogate_keys(df, ["product_id"], "product_key")


def dim_merchant(core_merchants: DataFrame) -> DataFrame:
    """Merchant dimension: cleaned ID, name, city, state and country with dense keys."""
    cols = ["merchant_id", "name", "city", "state", "country"]
    return _dimension(core_merchants, "merchant_id", "merchant_key", cols, cols)


def dim_staff(core_staff: DataFrame) -> DataFrame:
    """Staff dimension: cleaned ID, name and job level with dense keys."""
    cols = ["staff_id", "name", "job_level"]
    return _dimension(core_staff, "staff_id", "staff_key", cols, cols)


def dim_campaign(core_campaigns: DataFrame) -> DataFrame:
    """Campaign dimension: cleaned ID, name and discount with dense keys."""
    cols = ["campaign_id", "campaign_name", "discount"]
    return _dimension(core_campaigns, "campaign_id", "campaign_key", cols,
                      ["campaign_id", "campaign_name"])


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per calendar day; weekdays run Monday = 1 to Sunday = 7.

    The calendar is bounded by its two dates (6,209 rows for 2019..2035), so
    it is always safe to broadcast.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start), F.lit(end),
                                                      F.expr("INTERVAL 1 DAY"))).alias("date"))
    dow = (F.weekday("date") + 1).cast("int")
    return days.select(
        P.date_key("date").alias("date_key"), "date",
        dow.alias("day_of_week"),
        F.month("date").cast("int").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.quarter("date").cast("int").alias("quarter"),
        F.year("date").cast("int").alias("year"),
        (dow >= 6).alias("is_weekend"))


def calendar_key(c) -> F.Column:
    """``YYYYMMDD`` of a date in the calendar, like a lookup in dim_date; NULL outside it."""
    return P.date_key_in(c, CALENDAR_START, CALENDAR_END)


FACT_ORDER_COLUMNS = ["order_key", "order_id", "order_date_key", "estimated_arrival_date_key",
                      "user_key", "merchant_key", "staff_key", "delay_in_days", "is_delayed"]


def fact_orders(orders: DataFrame, users: DataFrame, merchants: DataFrame, staff: DataFrame,
                start_key: int | F.Column = 1) -> DataFrame:
    """One delivery fact per order: date keys, party keys, delay and late flag."""
    f = orders.select("order_id", "user_id", "merchant_id", "staff_id",
                      calendar_key("transaction_date").alias("order_date_key"),
                      calendar_key("estimated_arrival").alias("estimated_arrival_date_key"),
                      F.coalesce("delay_in_days", F.lit(0)).alias("delay_in_days"),
                      F.coalesce("is_delayed", F.lit(False)).alias("is_delayed"))
    f = lookup_surrogate(f, users, "user_id", "user_key")
    f = lookup_surrogate(f, merchants, "merchant_id", "merchant_key")
    f = lookup_surrogate(f, staff, "staff_id", "staff_key")
    f = assign_surrogate_keys(f, ["order_id"], "order_key", start=start_key)
    return f.select(*FACT_ORDER_COLUMNS)


FACT_SALES_COLUMNS = ["sales_key", "order_id", "line_item_id", "order_date_key", "user_key",
                      "product_key", "merchant_key", "staff_key", "campaign_key", "quantity_sold",
                      "unit_price", "sale_amount"]


def sales_rows(lines: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame,
               merchants: DataFrame, staff: DataFrame, campaigns: DataFrame, keep_lines: bool = False) -> DataFrame:
    """Sales facts without the surrogate ``sales_key``: lines of stored orders only.

    With ``keep_lines`` lines without an order stay too, and amounts get room for any line.

    The user, merchant, staff and campaign keys belong to the order, so they
    are resolved on the orders (fewer rows than lines) before the one join
    with the lines; only the product key is looked up per line.
    """
    o = orders.select("order_id", calendar_key("transaction_date").alias("order_date_key"),
                      "user_id", "merchant_id", "staff_id", "campaign_id")
    o = lookup_surrogate(o, users, "user_id", "user_key")
    o = lookup_surrogate(o, merchants, "merchant_id", "merchant_key")
    o = lookup_surrogate(o, staff, "staff_id", "staff_key")
    o = lookup_surrogate(o, campaigns, "campaign_id", "campaign_key")
    o = o.select("order_id", "order_date_key", "user_key", "merchant_key", "staff_key", "campaign_key")
    amount = F.coalesce("quantity", F.lit(0)) * F.coalesce("price", F.lit(0))
    f = lines.join(o, "order_id", "left" if keep_lines else "inner").select(
        "order_id", "line_item_id", "product_id", "order_date_key", "user_key", "merchant_key", "staff_key",
        "campaign_key",
        F.col("quantity").alias("quantity_sold"),
        F.col("price").alias("unit_price"),
        (amount.cast("decimal(20,2)") if keep_lines else P.to_money(amount)).alias("sale_amount"))
    f = lookup_surrogate(f, products, "product_id", "product_key")
    return f.select(*[c for c in FACT_SALES_COLUMNS if c != "sales_key"])


def fact_sales(lines: DataFrame, orders: DataFrame, users: DataFrame, products: DataFrame,
               merchants: DataFrame, staff: DataFrame, campaigns: DataFrame,
               start_key: int | F.Column = 1, keep_lines: bool = False) -> DataFrame:
    """One sales fact per line of a stored order (with ``keep_lines``, per line), at the line's own price."""
    f = sales_rows(lines, orders, users, products, merchants, staff, campaigns, keep_lines)
    return assign_surrogate_keys(f, ["line_item_id"], "sales_key", start=start_key) \
        .select(*FACT_SALES_COLUMNS)


FACT_RESPONSE_COLUMNS = ["response_key", "order_id", "transaction_date_key", "user_key",
                         "merchant_key", "campaign_key", "order_total_amount",
                         "order_discount_amount", "order_net_amount"]


def order_totals(lines: DataFrame) -> DataFrame:
    """``SUM(quantity * price)`` per order, aggregated before any join."""
    return lines.groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("price")).alias("order_total"))


def response_rows(orders: DataFrame, lines: DataFrame, core_campaigns: DataFrame, users: DataFrame,
                  merchants: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign-response facts without the surrogate ``response_key``."""
    att = orders.filter(F.col("campaign_id").isNotNull()) \
        .select("order_id", "transaction_date", "user_id", "merchant_id", "campaign_id", "availed")
    totals = order_totals(lines.join(att.select("order_id"), "order_id", "left_semi"))
    pct = core_campaigns.select("campaign_id", F.col("discount").alias("_pct"))
    f = att.join(totals, "order_id", "left").join(pct, "campaign_id", "left")
    total = F.coalesce(F.col("order_total"), F.lit(0).cast("decimal(10,2)"))
    gross, discount, net = P.campaign_amounts(total, F.col("_pct"), F.coalesce("availed", F.lit(False)))
    f = f.select("order_id", "user_id", "merchant_id", "campaign_id",
                 calendar_key("transaction_date").alias("transaction_date_key"),
                 gross.alias("order_total_amount"), discount.alias("order_discount_amount"),
                 net.alias("order_net_amount"))
    f = lookup_surrogate(f, users, "user_id", "user_key")
    f = lookup_surrogate(f, merchants, "merchant_id", "merchant_key")
    f = lookup_surrogate(f, campaigns, "campaign_id", "campaign_key")
    return f.select(*[c for c in FACT_RESPONSE_COLUMNS if c != "response_key"])


def fact_campaign_response(orders: DataFrame, lines: DataFrame, core_campaigns: DataFrame,
                           users: DataFrame, merchants: DataFrame, campaigns: DataFrame,
                           start_key: int | F.Column = 1) -> DataFrame:
    """One fact per campaign-attributed order (availed or not): gross, discount, net."""
    f = response_rows(orders, lines, core_campaigns, users, merchants, campaigns)
    return assign_surrogate_keys(f, ["order_id"], "response_key", start=start_key) \
        .select(*FACT_RESPONSE_COLUMNS)


# --------------------------------------------------------------------------- reference SQL
# DuckDB statements of the dimension and fact rules over the ODS tables.

def _reference_sql():
    from retailstar.functions import duckdb_sql as Q

    def nstrip(c):
        return f"{Q.null_if(Q.strip(c), ['nan', 'None'])} AS {c}"

    def dimension(core, key, surrogate, cols, text):
        sel = ", ".join(nstrip(c) if c in text else c for c in cols)
        return f"""
WITH s AS (SELECT {sel}, {key} AS _raw_key FROM {core}),
f AS (SELECT * EXCLUDE (_rk) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY _raw_key) AS _rk
      FROM s WHERE {key} IS NOT NULL AND {key} <> '') WHERE _rk = 1)
SELECT row_number() OVER (ORDER BY {key}) AS {surrogate}, {", ".join(cols)} FROM f
"""
    ucols = ["user_id", "name", "gender", "birthdate", "street", "city", "state", "country",
             "user_type", "job_title", "job_level"]
    out = {
        "dim_user": dimension("core_users", "user_id", "user_key", ucols, [c for c in ucols if c != "birthdate"]),
        "dim_merchant": dimension("core_merchants", "merchant_id", "merchant_key",
                                  ["merchant_id", "name", "city", "state", "country"],
                                  ["merchant_id", "name", "city", "state", "country"]),
        "dim_staff": dimension("core_staff", "staff_id", "staff_key", ["staff_id", "name", "job_level"],
                               ["staff_id", "name", "job_level"]),
        "dim_campaign": dimension("core_campaigns", "campaign_id", "campaign_key",
                                  ["campaign_id", "campaign_name", "discount"], ["campaign_id", "campaign_name"]),
        "dim_product": """
SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id, product_name, product_type, price
FROM core_products
""",
        "dim_date": """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS date,
       CAST(isodow(d) AS INTEGER) AS day_of_week, CAST(month(d) AS INTEGER) AS month,
       strftime(d, '%B') AS month_name, CAST(quarter(d) AS INTEGER) AS quarter,
       CAST(year(d) AS INTEGER) AS year, isodow(d) >= 6 AS is_weekend
FROM (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2035-12-31', INTERVAL 1 DAY)) AS d)
""",
    }
    out["fact_orders"] = f"""
SELECT row_number() OVER (ORDER BY o.order_id) AS order_key, o.order_id,
       {Q.date_key('o.transaction_date')} AS order_date_key,
       {Q.date_key('o.estimated_arrival')} AS estimated_arrival_date_key,
       u.user_key, m.merchant_key, s.staff_key,
       coalesce(o.delay_in_days, 0) AS delay_in_days, coalesce(o.is_delayed, false) AS is_delayed
FROM core_orders_chunked o
LEFT JOIN dim_user u ON u.user_id = o.user_id
LEFT JOIN dim_merchant m ON m.merchant_id = o.merchant_id
LEFT JOIN dim_staff s ON s.staff_id = o.staff_id
"""
    out["fact_sales"] = f"""
SELECT row_number() OVER (ORDER BY l.line_item_id) AS sales_key, l.order_id, l.line_item_id,
       {Q.date_key('o.transaction_date')} AS order_date_key,
       u.user_key, p.product_key, m.merchant_key, s.staff_key, c.campaign_key,
       l.quantity AS quantity_sold, l.price AS unit_price,
       {Q.to_money('coalesce(l.quantity, 0) * coalesce(l.price, 0)')} AS sale_amount
FROM core_line_items_chunked l JOIN core_orders_chunked o ON o.order_id = l.order_id
LEFT JOIN dim_user u ON u.user_id = o.user_id
LEFT JOIN dim_product p ON p.product_id = l.product_id
LEFT JOIN dim_merchant m ON m.merchant_id = o.merchant_id
LEFT JOIN dim_staff s ON s.staff_id = o.staff_id
LEFT JOIN dim_campaign c ON c.campaign_id = o.campaign_id
"""
    out["fact_sales_batch"] = out["fact_sales"].replace("_chunked l JOIN core_orders_chunked", "_batch l LEFT JOIN core_orders_batch") \
        .replace(Q.to_money('coalesce(l.quantity, 0) * coalesce(l.price, 0)'), "CAST(l.quantity * l.price AS DECIMAL(20,2))")
    out["fact_campaign_response"] = f"""
WITH a AS (SELECT * FROM core_orders_chunked WHERE campaign_id IS NOT NULL),
t AS (SELECT order_id, sum(quantity * price) AS total FROM core_line_items_chunked GROUP BY order_id),
x AS (SELECT a.*, coalesce(t.total, 0) AS total, cc.discount AS pct FROM a LEFT JOIN t ON t.order_id = a.order_id
      LEFT JOIN core_campaigns cc ON cc.campaign_id = a.campaign_id),
y AS (SELECT *, CASE WHEN coalesce(availed, false) AND pct IS NOT NULL THEN total * pct * 0.01 ELSE 0 END AS disc FROM x)
SELECT row_number() OVER (ORDER BY y.order_id) AS response_key, y.order_id,
       {Q.date_key('y.transaction_date')} AS transaction_date_key,
       u.user_key, m.merchant_key, c.campaign_key,
       {Q.to_money('y.total')} AS order_total_amount, {Q.to_money('y.disc')} AS order_discount_amount,
       {Q.to_money('y.total - y.disc')} AS order_net_amount
FROM y LEFT JOIN dim_user u ON u.user_id = y.user_id
LEFT JOIN dim_merchant m ON m.merchant_id = y.merchant_id
LEFT JOIN dim_campaign c ON c.campaign_id = y.campaign_id
"""
    return out


REFERENCE_SQL = _reference_sql()
