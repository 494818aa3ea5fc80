"""Post-load reports: table profiles, samples, row counts and the flagship summary.

Every job takes ``(spark, staging_folder)`` and returns a DataFrame; the
profile builders also take the table itself, so they can profile a table
that was loaded elsewhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions import parse as P
from retailstar.plans.warehouse import DIMENSIONS, FACTS, STAGING_TABLES, Warehouse, build_warehouse
from retailstar.session import scratch_path

SUM20 = "decimal(20,2)"

# Jobs of this module that take (spark, staging folder).
JOBS = ['campaign_revenue_summary', 'order_date_extent', 'profile_core_products', 'profile_core_campaigns', 'profile_core_orders', 'profile_core_line_items', 'profile_dim_user', 'profile_dim_product', 'profile_dim_merchant', 'profile_dim_staff', 'profile_dim_campaign', 'profile_fact_orders', 'profile_fact_sales', 'profile_fact_campaign_response', 'top_product_types', 'sample_dimension_rows', 'table_row_counts', 'layer_counts', 'build_warehouse_report']


def _pct(part, whole):
    return F.when(whole > 0, F.lit(100.0) * part / whole)


# --------------------------------------------------------------------------- profiles

def profile_core_products_of(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("products"),
                  F.countDistinct("product_type").alias("product_types"),
                  F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                  F.avg("price").cast("double").alias("avg_price"))


def profile_core_campaigns_of(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("campaigns"),
                  F.min("discount").alias("min_discount"), F.max("discount").alias("max_discount"),
                  F.avg("discount").cast("double").alias("avg_discount"))


def profile_core_orders_of(df: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    delayed = F.count_if(F.col("is_delayed"))
    return df.agg(n.alias("orders"), F.countDistinct("user_id").alias("users"),
                  F.min("transaction_date").alias("first_order"),
                  F.max("transaction_date").alias("last_order"),
                  delayed.alias("delayed_orders"),
                  _pct(delayed, n).alias("delayed_pct"),
                  F.avg("delay_in_days").cast("double").alias("avg_delay"))


def profile_core_line_items_of(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("line_items"),
                  F.sum("quantity").cast("bigint").alias("total_quantity"),
                  F.avg("price").cast("double").alias("avg_price"),
                  F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def _key_range(key):
    return [F.min(key).alias("min_key"), F.max(key).alias("max_key")]


def profile_dim_user_of(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("users"), F.countDistinct("city").alias("cities"),
                  *_key_range("user_key"))


def profile_dim_product_of(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("products"),
                  F.countDistinct("product_type").alias("product_types"),
                  F.avg("price").cast("double").alias("avg_price"),
                  F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                  *_key_range("product_key"))


def profile_dim_merchant_of(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("merchants"), F.countDistinct("country").alias("countries"),
                  *_key_range("merchant_key"))


def profile_dim_staff_of(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("staff"), F.countDistinct("job_level").alias("job_levels"),
                  *_key_range("staff_key"))


def profile_dim_campaign_of(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("campaigns"),
                  F.avg("discount").cast("double").alias("avg_discount"), *_key_range("campaign_key"))


def profile_fact_orders_of(df: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    delayed = F.count_if(F.col("is_delayed"))
    return df.agg(n.alias("orders"), delayed.alias("delayed"), _pct(delayed, n).alias("delayed_pct"),
                  F.avg("delay_in_days").cast("double").alias("avg_delay"),
                  F.max("delay_in_days").cast("int").alias("max_delay"))


def profile_fact_sales_of(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"),
                  F.sum("quantity_sold").cast("bigint").alias("total_quantity"),
                  F.sum("sale_amount").cast(SUM20).alias("total_sales"),
                  F.avg("unit_price").cast("double").alias("avg_unit_price"))


def profile_fact_campaign_response_of(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("responses"),
                  F.countDistinct("campaign_key").alias("campaigns"),
                  F.sum("order_total_amount").cast(SUM20).alias("gross"),
                  F.sum("order_discount_amount").cast(SUM20).alias("discount"),
                  F.sum("order_net_amount").cast(SUM20).alias("net"))


def profile_core_products(spark: SparkSession, source: str) -> DataFrame:
    """Count, distinct types and price range of the cleaned products."""
    return profile_core_products_of(Warehouse.shared(spark, source)["core_products"])


def profile_core_campaigns(spark: SparkSession, source: str) -> DataFrame:
    """Count and discount range of the cleaned campaigns."""
    return profile_core_campaigns_of(Warehouse.shared(spark, source)["core_campaigns"])


def profile_core_orders(spark: SparkSession, source: str) -> DataFrame:
    """Orders, buyers, date span, delayed share and average delay of the operational orders."""
    return profile_core_orders_of(Warehouse.shared(spark, source)["core_orders"])


def profile_core_line_items(spark: SparkSession, source: str) -> DataFrame:
    """Line count, total quantity and price range of the operational line items."""
    return profile_core_line_items_of(Warehouse.shared(spark, source)["core_line_items"])


def profile_dim_user(spark: SparkSession, source: str) -> DataFrame:
    """Row count, distinct cities and key range of the user dimension."""
    return profile_dim_user_of(Warehouse.shared(spark, source)["dim_user"])


def profile_dim_product(spark: SparkSession, source: str) -> DataFrame:
    """Row count, distinct types, price range and key range of the product dimension."""
    return profile_dim_product_of(Warehouse.shared(spark, source)["dim_product"])


def profile_dim_merchant(spark: SparkSession, source: str) -> DataFrame:
    """Row count, distinct countries and key range of the merchant dimension."""
    return profile_dim_merchant_of(Warehouse.shared(spark, source)["dim_merchant"])


def profile_dim_staff(spark: SparkSession, source: str) -> DataFrame:
    """Row count, distinct job levels and key range of the staff dimension."""
    return profile_dim_staff_of(Warehouse.shared(spark, source)["dim_staff"])


def profile_dim_campaign(spark: SparkSession, source: str) -> DataFrame:
    """Row count, average discount and key range of the campaign dimension."""
    return profile_dim_campaign_of(Warehouse.shared(spark, source)["dim_campaign"])


def profile_fact_orders(spark: SparkSession, source: str) -> DataFrame:
    """Count, delayed count and share, average and maximum delay of the order facts."""
    return profile_fact_orders_of(Warehouse.shared(spark, source)["fact_orders"])


def profile_fact_sales(spark: SparkSession, source: str) -> DataFrame:
    """Count, distinct orders, quantity, sales and average unit price of the sales facts."""
    return profile_fact_sales_of(Warehouse.shared(spark, source)["fact_sales"])


def profile_fact_campaign_response(spark: SparkSession, source: str) -> DataFrame:
    """Count, distinct campaigns and gross, discount and net totals of the campaign facts."""
    return profile_fact_campaign_response_of(Warehouse.shared(spark, source)["fact_campaign_response"])

# --------------------------------------------------------------------------- samples and counts

def top_product_types_of(dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product types with most products; ties by type, NULL last."""
    counts = dim_product.groupBy("product_type").agg(F.count(F.lit(1)).alias("products"))
    order = [F.col("products").desc(), F.col("product_type").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    # At most k rows remain, so a window without partitioning is cheap here.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "product_type", "products")


def top_product_types(spark: SparkSession, source: str) -> DataFrame:
    """Ten most common product types of the product dimension."""
    return top_product_types_of(Warehouse.shared(spark, source)["dim_product"])


def sample_by_key(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (a top-k, not a full sort)."""
    return df.orderBy(key).limit(n)


def sample_dimension_rows(spark: SparkSession, source: str, n: int = 10) -> DataFrame:
    """The first ``n`` product-dimension rows by surrogate key, for inspection."""
    return sample_by_key(Warehouse.shared(spark, source)["dim_product"], "product_key", n)


def row_counts(tables: dict[str, DataFrame], layer_of) -> DataFrame:
    """One row per table: its layer, name and row count (one job for all)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(layer_of(name)).alias("layer"), F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _layer(name: str) -> str:
    if name in STAGING_TABLES:
        return "staging"
    if name.startswith("core_"):
        return "ods"
    return "warehouse"


def table_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Row count of every staging, operational and warehouse table after a full load."""
    w = Warehouse.shared(spark, source)
    names = [*STAGING_TABLES, "core_products", "core_users", "core_merchants", "core_staff",
             "core_campaigns", "core_orders", "core_line_items", *DIMENSIONS, *FACTS]
    return row_counts({n: w[n] for n in names}, _layer)


def layer_counts(spark: SparkSession, source: str) -> DataFrame:
    """Staged orders, operational orders and sales facts side by side."""
    w = Warehouse.shared(spark, source)
    parts = {"staging_orders": w["ops_orders_raw"], "ods_orders": w["core_orders"],
             "sales_facts": w["fact_sales"]}
    out = None
    for label, df in parts.items():
        p = df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(label).alias("label"), "count")
        out = p if out is None else out.unionByName(p)
    return out


def order_date_extent(spark: SparkSession, source: str) -> DataFrame:
    """Earliest and latest valid order date, and how many order rows have one."""
    orders = Warehouse.shared(spark, source)["ops_orders_raw"]
    d = P.iso_prefix_date("transaction_date")
    return orders.select(d.alias("d")).agg(F.min("d").alias("min_date"), F.max("d").alias("max_date"),
                                           F.count("d").alias("valid_rows"))


# --------------------------------------------------------------------------- flagship

def campaign_revenue_summary_of(facts: DataFrame, dim_campaign: DataFrame) -> DataFrame:
    """Gross, discount and net per campaign key; unknown campaigns share one NULL row."""
    totals = facts.groupBy("campaign_key").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total_amount").cast(SUM20).alias("gross_amount"),
        F.sum("order_discount_amount").cast(SUM20).alias("discount_amount"),
        F.sum("order_net_amount").cast(SUM20).alias("net_amount"))
    names = dim_campaign.select("campaign_key", "campaign_id", "campaign_name")
    return totals.join(names, "campaign_key", "left").select(
        "campaign_key", "campaign_id", "campaign_name", "orders", "gross_amount",
        "discount_amount", "net_amount")


def campaign_revenue_summary(spark: SparkSession, source: str) -> DataFrame:
    """What are gross sales, discounts and net revenue per campaign?"""
    w = Warehouse.shared(spark, source)
    return campaign_revenue_summary_of(w["fact_campaign_response"], w["dim_campaign"])


def load_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table of a finished load: its layer, name and size."""
    return row_counts(tables, _layer)


def build_warehouse_report(spark: SparkSession, source: str) -> DataFrame:
    """Run the load from staging tables in one call; one row per table built, with its size and location."""
    out = scratch_path(spark, "warehouse-build")
    return load_report(build_warehouse(spark, source, out)).withColumn(
        "location", F.when(F.col("layer") != "staging", F.concat(F.lit(f"{out}/"), F.col("table_name"))))


# --------------------------------------------------------------------------- reference SQL

def _pct_sql(part: str, whole: str) -> str:
    return f"CASE WHEN {whole} > 0 THEN 100.0 * {part} / {whole} END"


REFERENCE_SQL = {
    "campaign_revenue_summary": """
SELECT f.campaign_key, d.campaign_id, d.campaign_name, count(*) AS orders,
       CAST(sum(f.order_total_amount) AS DECIMAL(20,2)) AS gross_amount,
       CAST(sum(f.order_discount_amount) AS DECIMAL(20,2)) AS discount_amount,
       CAST(sum(f.order_net_amount) AS DECIMAL(20,2)) AS net_amount
FROM fact_campaign_response f LEFT JOIN dim_campaign d ON d.campaign_key = f.campaign_key
GROUP BY f.campaign_key, d.campaign_id, d.campaign_name
""",
    "profile_core_products": """
SELECT count(*) AS products, count(DISTINCT product_type) AS product_types, min(price) AS min_price,
       max(price) AS max_price, CAST(avg(price) AS DOUBLE) AS avg_price FROM core_products
""",
    "profile_core_campaigns": """
SELECT count(*) AS campaigns, min(discount) AS min_discount, max(discount) AS max_discount,
       CAST(avg(discount) AS DOUBLE) AS avg_discount FROM core_campaigns
""",
    "profile_core_orders": f"""
SELECT count(*) AS orders, count(DISTINCT user_id) AS users, min(transaction_date) AS first_order,
       max(transaction_date) AS last_order, count(*) FILTER (WHERE is_delayed) AS delayed_orders,
       {_pct_sql('count(*) FILTER (WHERE is_delayed)', 'count(*)')} AS delayed_pct,
       CAST(avg(delay_in_days) AS DOUBLE) AS avg_delay FROM core_orders_chunked
""",
    "profile_core_line_items": """
SELECT count(*) AS line_items, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(avg(price) AS DOUBLE) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM core_line_items_chunked
""",
    "profile_dim_user": "SELECT count(*) AS users, count(DISTINCT city) AS cities, min(user_key) AS min_key, max(user_key) AS max_key FROM dim_user",
    "profile_dim_product": """
SELECT count(*) AS products, count(DISTINCT product_type) AS product_types, CAST(avg(price) AS DOUBLE) AS avg_price,
       min(price) AS min_price, max(price) AS max_price, min(product_key) AS min_key, max(product_key) AS max_key
FROM dim_product
""",
    "profile_dim_merchant": "SELECT count(*) AS merchants, count(DISTINCT country) AS countries, min(merchant_key) AS min_key, max(merchant_key) AS max_key FROM dim_merchant",
    "profile_dim_staff": "SELECT count(*) AS staff, count(DISTINCT job_level) AS job_levels, min(staff_key) AS min_key, max(staff_key) AS max_key FROM dim_staff",
    "profile_dim_campaign": "SELECT count(*) AS campaigns, CAST(avg(discount) AS DOUBLE) AS avg_discount, min(campaign_key) AS min_key, max(campaign_key) AS max_key FROM dim_campaign",
    "profile_fact_orders": f"""
SELECT count(*) AS orders, count(*) FILTER (WHERE is_delayed) AS delayed,
       {_pct_sql('count(*) FILTER (WHERE is_delayed)', 'count(*)')} AS delayed_pct,
       CAST(avg(delay_in_days) AS DOUBLE) AS avg_delay, CAST(max(delay_in_days) AS INTEGER) AS max_delay
FROM fact_orders
""",
    "profile_fact_sales": """
SELECT count(*) AS lines, count(DISTINCT order_id) AS orders, CAST(sum(quantity_sold) AS BIGINT) AS total_quantity,
       CAST(sum(sale_amount) AS DECIMAL(20,2)) AS total_sales, CAST(avg(unit_price) AS DOUBLE) AS avg_unit_price
FROM fact_sales
""",
    "profile_fact_campaign_response": """
SELECT count(*) AS responses, count(DISTINCT campaign_key) AS campaigns,
       CAST(sum(order_total_amount) AS DECIMAL(20,2)) AS gross, CAST(sum(order_discount_amount) AS DECIMAL(20,2)) AS discount,
       CAST(sum(order_net_amount) AS DECIMAL(20,2)) AS net FROM fact_campaign_response
""",
    "top_product_types": """
SELECT CAST(row_number() OVER (ORDER BY products DESC, product_type ASC NULLS LAST) AS INTEGER) AS rank, product_type, products
FROM (SELECT product_type, count(*) AS products FROM dim_product GROUP BY product_type)
ORDER BY products DESC, product_type ASC NULLS LAST LIMIT 10
""",
    "sample_dimension_rows": "SELECT * FROM dim_product ORDER BY product_key LIMIT 10",
    "layer_counts": """
SELECT 'staging_orders' AS label, count(*) AS count FROM ops_orders_raw
UNION ALL SELECT 'ods_orders', count(*) FROM core_orders_chunked
UNION ALL SELECT 'sales_facts', count(*) FROM fact_sales
""",
    "order_date_extent": """
SELECT min(d) AS min_date, max(d) AS max_date, count(d) AS valid_rows FROM (
  SELECT CASE WHEN regexp_matches(substr(transaction_date, 1, 10), '^\\d{4}-\\d{2}-\\d{2}$')
              THEN TRY_CAST(substr(transaction_date, 1, 10) AS DATE) END AS d FROM ops_orders_raw)
""",
}
