"""Business analytics over the star schema.

Facts are aggregated on their keys before they meet a dimension, so a hot
product, user or merchant is collapsed by the map-side partial aggregate and
the join only sees one row per key. Money sums are exact decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions.text import strip_text
from retailstar.plans.warehouse import Warehouse

SUM20 = "decimal(20,2)"

# Jobs of this module that take (spark, staging folder).
JOBS = ['monthly_sales_by_product_type', 'delivery_delay_by_merchant', 'monthly_on_time_rate', 'customer_lifetime_value', 'cohort_retention', 'basket_size_distribution', 'weekend_sales_split', 'staff_order_handling', 'campaign_availed_uplift', 'top_products_per_month', 'revenue_by_country', 'line_price_deviation', 'approx_monthly_buyers', 'approx_order_value_quantiles', 'heavy_hitter_products']


def _year(key):
    return (F.col(key) / 10000).cast("int")


def _month(key):
    return ((F.col(key) / 100).cast("int") % 100).cast("int")


def _pct(part, whole):
    return F.when(whole > 0, F.lit(100.0) * part / whole)


def monthly_sales_by_product_type(spark: SparkSession, source: str) -> DataFrame:
    """Monthly lines, quantity and sales per product type (NULL type for unknown products)."""
    w = Warehouse.shared(spark, source)
    per_product = w["fact_sales"].filter(F.col("order_date_key").isNotNull()) \
        .groupBy(_year("order_date_key").alias("year"), _month("order_date_key").alias("month"),
                 "product_key") \
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity_sold").alias("quantity"),
             F.sum("sale_amount").alias("sales"))
    types = w["dim_product"].select("product_key", "product_type")
    return per_product.join(types, "product_key", "left") \
        .groupBy("year", "month", "product_type") \
        .agg(F.sum("lines").cast("bigint").alias("lines"),
             F.sum("quantity").cast("bigint").alias("quantity"),
             F.sum("sales").cast(SUM20).alias("sales"))


def delivery_delay_by_merchant(spark: SparkSession, source: str) -> DataFrame:
    """Per merchant: orders, delayed orders, delayed share and average delay."""
    w = Warehouse.shared(spark, source)
    n = F.count(F.lit(1))
    delayed = F.count_if(F.col("is_delayed"))
    per = w["fact_orders"].groupBy("merchant_key").agg(
        n.alias("orders"), delayed.alias("delayed"), _pct(delayed, n).alias("delayed_pct"),
        F.avg("delay_in_days").cast("double").alias("avg_delay"))
    ids = w["dim_merchant"].select("merchant_key", "merchant_id")
    return per.join(ids, "merchant_key", "left").select(
        "merchant_key", "merchant_id", "orders", "delayed", "delayed_pct", "avg_delay")


def monthly_on_time_rate(spark: SparkSession, source: str) -> DataFrame:
    """Share of orders delivered without delay, per order month."""
    fo = Warehouse.shared(spark, source)["fact_orders"].filter(F.col("order_date_key").isNotNull())
    n = F.count(F.lit(1))
    on_time = F.count_if(~F.col("is_delayed"))
    return fo.groupBy(_year("order_date_key").alias("year"), _month("order_date_key").alias("month")) \
        .agg(n.alias("orders"), on_time.alias("on_time"), _pct(on_time, n).alias("on_time_pct"))


def customer_lifetime_value(spark: SparkSession, source: str) -> DataFrame:
    """Per user: orders, first and last order date, total and average order value."""
    w = Warehouse.shared(spark, source)
    orders = w["fact_orders"].filter(F.col("user_key").isNotNull()).groupBy("user_key").agg(
        F.countDistinct("order_id").alias("orders"),
        F.min("order_date_key").alias("first_order_date_key"),
        F.max("order_date_key").alias("last_order_date_key"))
    sales = w["fact_sales"].filter(F.col("user_key").isNotNull()).groupBy("user_key") \
        .agg(F.sum("sale_amount").alias("_sales"))
    total = F.coalesce(F.col("_sales"), F.lit(0)).cast(SUM20)
    ids = w["dim_user"].select("user_key", "user_id")
    return orders.join(sales, "user_key", "left").join(ids, "user_key", "left").select(
        "user_key", "user_id", "orders", "first_order_date_key", "last_order_date_key",
        total.alias("total_sales"), (total.cast("double") / F.col("orders")).alias("avg_order_value"))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Users by month of first order, and how many are active in each later month."""
    fo = Warehouse.shared(spark, source)["fact_orders"] \
        .filter(F.col("user_key").isNotNull() & F.col("order_date_key").isNotNull())
    active = fo.select("user_key", (F.col("order_date_key") / 100).cast("int").alias("ym")).distinct()
    cohorts = active.groupBy("user_key").agg(F.min("ym").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_users"))

    def months(ym):
        return (ym / 100).cast("int") * 12 + ym % 100

    return active.join(cohorts, "user_key") \
        .withColumn("months_since", (months(F.col("ym")) - months(F.col("cohort"))).cast("int")) \
        .groupBy("cohort", "months_since").agg(F.countDistinct("user_key").alias("users")) \
        .join(sizes, "cohort").select("cohort", "months_since", "users", "cohort_users")


def _order_values(orders: DataFrame, lines: DataFrame) -> DataFrame:
    totals = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("n_lines"),
                                           F.sum(F.col("quantity") * F.col("price")).alias("value"))
    return orders.join(totals, "order_id", "left") \
        .withColumn("n_lines", F.coalesce("n_lines", F.lit(0)).cast("int")) \
        .withColumn("value", F.coalesce("value", F.lit(0)))


def basket_size_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Number of orders per count of line items in the order."""
    w = Warehouse.shared(spark, source)
    per = _order_values(w["core_orders"].select("order_id"), w["core_line_items"]) \
        .groupBy("n_lines").agg(F.count(F.lit(1)).alias("orders"))
    # One row per distinct basket size: small, so the global window is cheap.
    return per.select("n_lines", "orders",
                      (F.col("orders") / F.sum("orders").over(Window.partitionBy())).alias("share"))


def weekend_sales_split(spark: SparkSession, source: str) -> DataFrame:
    """Sales on weekend days against weekdays, per year."""
    w = Warehouse.shared(spark, source)
    per_day = w["fact_sales"].filter(F.col("order_date_key").isNotNull()).groupBy("order_date_key") \
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("sale_amount").alias("sales"))
    cal = F.broadcast(w["dim_date"].select(F.col("date_key").alias("order_date_key"), "year", "is_weekend"))
    out = per_day.join(cal, "order_date_key").groupBy("year", "is_weekend") \
        .agg(F.sum("lines").cast("bigint").alias("lines"), F.sum("sales").cast(SUM20).alias("sales"))
    return out.withColumn("avg_line", F.col("sales").cast("double") / F.col("lines"))


def staff_order_handling(spark: SparkSession, source: str) -> DataFrame:
    """Orders and sales handled per staff member (NULL staff as one row)."""
    w = Warehouse.shared(spark, source)
    delayed = F.count_if(F.col("is_delayed"))
    n = F.count(F.lit(1))
    orders = w["fact_orders"].groupBy("staff_key").agg(n.alias("orders"),
                                                       _pct(delayed, n).alias("delayed_pct"))
    sales = w["fact_sales"].groupBy(F.col("staff_key").alias("_sk")).agg(F.sum("sale_amount").alias("_sales"))
    staff = w["dim_staff"].select(F.col("staff_key").alias("_dk"), "staff_id", "job_level")
    out = orders.join(sales, orders["staff_key"].eqNullSafe(sales["_sk"]), "left") \
        .join(staff, F.col("staff_key") == F.col("_dk"), "left")
    return out.select("staff_key", "staff_id", "job_level", "orders",
                      F.coalesce("_sales", F.lit(0)).cast(SUM20).alias("sales"), "delayed_pct")


def campaign_availed_uplift(spark: SparkSession, source: str) -> DataFrame:
    """Average order value of campaign orders that availed the offer against those that did not."""
    w = Warehouse.shared(spark, source)
    att = w["core_orders"].filter(F.col("campaign_id").isNotNull()).select("order_id", "campaign_id", "availed")
    lines = w["core_line_items"].join(att.select("order_id"), "order_id", "left_semi")
    vals = _order_values(att, lines)
    return vals.groupBy("campaign_id", "availed").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col("value").cast("double")).alias("avg_value"))


def top_products_per_month(spark: SparkSession, source: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by sales amount in each month."""
    w = Warehouse.shared(spark, source)
    per = w["fact_sales"].filter(F.col("order_date_key").isNotNull() & F.col("product_key").isNotNull()) \
        .groupBy(_year("order_date_key").alias("year"), _month("order_date_key").alias("month"),
                 "product_key").agg(F.sum("sale_amount").cast(SUM20).alias("sales"))
    # Spark turns "row_number() <= k" into a per-partition top-k before the shuffle.
    rank = F.row_number().over(Window.partitionBy("year", "month")
                               .orderBy(F.col("sales").desc(), F.col("product_key").asc()))
    top = per.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
    ids = w["dim_product"].select("product_key", "product_id")
    return top.join(ids, "product_key", "left").select("year", "month", "rank", "product_key",
                                                        "product_id", "sales")


def revenue_by_country(spark: SparkSession, source: str) -> DataFrame:
    """Sales per customer country; case and padding of the country do not matter."""
    w = Warehouse.shared(spark, source)
    per_user = w["fact_sales"].groupBy("user_key").agg(F.count(F.lit(1)).alias("lines"),
                                                       F.sum("sale_amount").alias("sales"))
    country = w["dim_user"].select("user_key", F.upper(strip_text("country")).alias("country"))
    return per_user.join(country, "user_key", "left").groupBy("country").agg(
        F.countDistinct("user_key").alias("users"), F.sum("lines").cast("bigint").alias("lines"),
        F.sum("sales").cast(SUM20).alias("sales"))


def line_price_deviation(spark: SparkSession, source: str) -> DataFrame:
    """Lines sold at a price other than the catalog price, per product."""
    w = Warehouse.shared(spark, source)
    catalog = w["core_products"].select("product_id", F.col("price").alias("catalog_price"))
    lines = w["core_line_items"].select("product_id", "price").join(catalog, "product_id")
    ratio = F.col("price").cast("double") / F.col("catalog_price").cast("double")
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("price") != F.col("catalog_price")).alias("off_price_lines"),
        F.min(ratio).alias("min_ratio"), F.max(ratio).alias("max_ratio"))


def approx_monthly_buyers(spark: SparkSession, source: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per month and product type (HyperLogLog++)."""
    w = Warehouse.shared(spark, source)
    types = w["dim_product"].select("product_key", "product_type")
    facts = w["fact_sales"].select("order_date_key", "user_key", "product_key") \
        .join(types, "product_key", "left")
    return facts.groupBy(_year("order_date_key").alias("year"), _month("order_date_key").alias("month"),
                         "product_type") \
        .agg(F.approx_count_distinct("user_key", rsd=rsd).cast("bigint").alias("buyers"))


def approx_order_value_quantiles(spark: SparkSession, source: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month."""
    w = Warehouse.shared(spark, source)
    per_order = w["fact_sales"].groupBy("order_id").agg(
        F.first("order_date_key", ignorenulls=True).alias("order_date_key"),
        F.sum("sale_amount").cast("double").alias("value"))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy)
    out = per_order.groupBy(_year("order_date_key").alias("year"), _month("order_date_key").alias("month")) \
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return out.select("year", "month", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def heavy_hitter_products(spark: SparkSession, source: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all sales lines.

    One pass over the facts with a map-side combined count per product; the
    per-product counts (bounded by the catalog) give both the total and the
    threshold, so the counts reported are exact.
    """
    facts = Warehouse.shared(spark, source)["fact_sales"]
    counts = facts.groupBy("product_key").agg(F.count(F.lit(1)).alias("lines"))
    total = F.sum("lines").over(Window.partitionBy())
    return counts.withColumn("_n", total) \
        .filter(F.col("product_key").isNotNull() & (F.col("lines") >= F.lit(share) * F.col("_n"))) \
        .select("product_key", "lines")


# --------------------------------------------------------------------------- reference SQL

_YM = "CAST(order_date_key // 10000 AS INTEGER) AS year, CAST(order_date_key // 100 % 100 AS INTEGER) AS month"

REFERENCE_SQL = {
    "monthly_sales_by_product_type": f"""
SELECT {_YM}, p.product_type, count(*) AS lines, CAST(sum(quantity_sold) AS BIGINT) AS quantity,
       CAST(sum(sale_amount) AS DECIMAL(20,2)) AS sales
FROM fact_sales f LEFT JOIN dim_product p ON p.product_key = f.product_key
WHERE order_date_key IS NOT NULL GROUP BY ALL
""",
    "delivery_delay_by_merchant": """
SELECT f.merchant_key, m.merchant_id, count(*) AS orders, count(*) FILTER (WHERE is_delayed) AS delayed,
       100.0 * count(*) FILTER (WHERE is_delayed) / count(*) AS delayed_pct, CAST(avg(delay_in_days) AS DOUBLE) AS avg_delay
FROM fact_orders f LEFT JOIN dim_merchant m ON m.merchant_key = f.merchant_key GROUP BY f.merchant_key, m.merchant_id
""",
    "monthly_on_time_rate": f"""
SELECT {_YM}, count(*) AS orders, count(*) FILTER (WHERE NOT is_delayed) AS on_time,
       100.0 * count(*) FILTER (WHERE NOT is_delayed) / count(*) AS on_time_pct
FROM fact_orders WHERE order_date_key IS NOT NULL GROUP BY ALL
""",
    "customer_lifetime_value": """
WITH o AS (SELECT user_key, count(DISTINCT order_id) AS orders, min(order_date_key) AS first_order_date_key,
                  max(order_date_key) AS last_order_date_key FROM fact_orders WHERE user_key IS NOT NULL GROUP BY user_key),
s AS (SELECT user_key, sum(sale_amount) AS sales FROM fact_sales WHERE user_key IS NOT NULL GROUP BY user_key)
SELECT o.user_key, u.user_id, o.orders, o.first_order_date_key, o.last_order_date_key,
       CAST(coalesce(s.sales, 0) AS DECIMAL(20,2)) AS total_sales,
       CAST(coalesce(s.sales, 0) AS DOUBLE) / o.orders AS avg_order_value
FROM o LEFT JOIN s ON s.user_key = o.user_key LEFT JOIN dim_user u ON u.user_key = o.user_key
""",
    "cohort_retention": """
WITH a AS (SELECT DISTINCT user_key, order_date_key // 100 AS ym FROM fact_orders
           WHERE user_key IS NOT NULL AND order_date_key IS NOT NULL),
c AS (SELECT user_key, min(ym) AS cohort FROM a GROUP BY user_key),
z AS (SELECT cohort, count(*) AS cohort_users FROM c GROUP BY cohort)
SELECT CAST(c.cohort AS INTEGER) AS cohort,
       CAST((a.ym // 100) * 12 + a.ym % 100 - ((c.cohort // 100) * 12 + c.cohort % 100) AS INTEGER) AS months_since,
       count(DISTINCT a.user_key) AS users, any_value(z.cohort_users) AS cohort_users
FROM a JOIN c USING (user_key) JOIN z USING (cohort) GROUP BY 1, 2
""",
    "basket_size_distribution": """
WITH n AS (SELECT o.order_id, CAST(count(l.line_item_id) AS INTEGER) AS n_lines FROM core_orders_chunked o
           LEFT JOIN core_line_items_chunked l ON l.order_id = o.order_id GROUP BY o.order_id)
SELECT n_lines, count(*) AS orders, count(*) / sum(count(*)) OVER () AS share FROM n GROUP BY n_lines
""",
    "weekend_sales_split": """
SELECT d.year, d.is_weekend, count(*) AS lines, CAST(sum(sale_amount) AS DECIMAL(20,2)) AS sales,
       CAST(sum(sale_amount) AS DOUBLE) / count(*) AS avg_line
FROM fact_sales f JOIN dim_date d ON d.date_key = f.order_date_key GROUP BY d.year, d.is_weekend
""",
    "staff_order_handling": """
WITH o AS (SELECT staff_key, count(*) AS orders, 100.0 * count(*) FILTER (WHERE is_delayed) / count(*) AS delayed_pct
           FROM fact_orders GROUP BY staff_key),
s AS (SELECT staff_key, sum(sale_amount) AS sales FROM fact_sales GROUP BY staff_key)
SELECT o.staff_key, d.staff_id, d.job_level, o.orders, CAST(coalesce(s.sales, 0) AS DECIMAL(20,2)) AS sales, o.delayed_pct
FROM o LEFT JOIN s ON s.staff_key IS NOT DISTINCT FROM o.staff_key LEFT JOIN dim_staff d ON d.staff_key = o.staff_key
""",
    "campaign_availed_uplift": """
WITH t AS (SELECT order_id, sum(quantity * price) AS v FROM core_line_items_chunked GROUP BY order_id)
SELECT o.campaign_id, o.availed, count(*) AS orders, avg(CAST(coalesce(t.v, 0) AS DOUBLE)) AS avg_value
FROM core_orders_chunked o LEFT JOIN t ON t.order_id = o.order_id WHERE o.campaign_id IS NOT NULL
GROUP BY o.campaign_id, o.availed
""",
    "top_products_per_month": f"""
WITH s AS (SELECT {_YM}, product_key, CAST(sum(sale_amount) AS DECIMAL(20,2)) AS sales FROM fact_sales
           WHERE order_date_key IS NOT NULL AND product_key IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY sales DESC, product_key) AS INTEGER) AS rank FROM s)
SELECT r.year, r.month, r.rank, r.product_key, p.product_id, r.sales FROM r
LEFT JOIN dim_product p ON p.product_key = r.product_key WHERE rank <= 5
""",
    "revenue_by_country": """
SELECT upper(regexp_replace(u.country, '^\\s+|\\s+$', '', 'g')) AS country, count(DISTINCT f.user_key) AS users,
       count(*) AS lines, CAST(sum(f.sale_amount) AS DECIMAL(20,2)) AS sales
FROM fact_sales f LEFT JOIN dim_user u ON u.user_key = f.user_key GROUP BY 1
""",
    "line_price_deviation": """
SELECT l.product_id, count(*) AS lines, count(*) FILTER (WHERE l.price <> p.price) AS off_price_lines,
       min(CAST(l.price AS DOUBLE) / CAST(p.price AS DOUBLE)) AS min_ratio,
       max(CAST(l.price AS DOUBLE) / CAST(p.price AS DOUBLE)) AS max_ratio
FROM core_line_items_chunked l JOIN core_products p ON p.product_id = l.product_id GROUP BY l.product_id
""",
    "heavy_hitter_products": """
SELECT product_key, lines FROM (SELECT product_key, count(*) AS lines, sum(count(*)) OVER () AS n
                                FROM fact_sales GROUP BY product_key)
WHERE product_key IS NOT NULL AND lines >= 0.01 * n
""",
}
