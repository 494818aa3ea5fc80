"""The staging layer: thirteen all-text tables, one per kind of department file.

Each staging row also carries ``_ingested_at`` (load time of its file),
``_source_file`` (base name of its file) and ``_row`` (a unique, never-null
source position: file after file, row after row). ``_row`` is what "first"
means everywhere in the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Business columns of each staging table, in their declared order.
STAGING_COLUMNS: dict[str, list[str]] = {
    "biz_products_raw": ["raw_index", "product_id", "product_name", "product_type", "price"],
    "cust_user_profiles_raw": ["user_id", "name", "gender", "birthdate", "street", "city", "state",
                               "country", "device_address", "creation_date", "user_type"],
    "cust_user_jobs_raw": ["raw_index", "user_id", "name", "job_title", "job_level"],
    "cust_credit_cards_raw": ["user_id", "name", "credit_card_number", "issuing_bank"],
    "ent_merchants_raw": ["raw_index", "merchant_id", "creation_date", "name", "street", "state",
                          "city", "country", "contact_number"],
    "ent_order_merchants_raw": ["raw_index", "order_id", "merchant_id", "staff_id"],
    "ent_staff_raw": ["raw_index", "staff_id", "name", "job_level", "street", "state", "city",
                      "country", "contact_number", "creation_date"],
    "mkt_campaigns_raw": ["raw_index", "campaign_id", "campaign_name", "campaign_description",
                          "discount"],
    "mkt_campaign_transactions_raw": ["raw_index", "transaction_date", "campaign_id", "order_id",
                                      "estimated_arrival", "availed"],
    "ops_order_item_prices_raw": ["raw_index", "order_id", "price", "quantity"],
    "ops_order_item_products_raw": ["raw_index", "order_id", "product_name", "product_id"],
    "ops_orders_raw": ["raw_index", "order_id", "user_id", "estimated_arrival", "transaction_date"],
    "ops_order_delays_raw": ["raw_index", "order_id", "delay_in_days"],
}

# Feeds that a load may lack.
OPTIONAL_TABLES = {"cust_user_jobs_raw"}

LINEAGE_COLUMNS = ["_ingested_at", "_source_file", "_row"]

# Staging tables that a department's files feed.
DEPARTMENT_TABLES: dict[str, list[str]] = {
    "business": ["biz_products_raw"],
    "customer": ["cust_user_profiles_raw", "cust_user_jobs_raw", "cust_credit_cards_raw"],
    "enterprise": ["ent_merchants_raw", "ent_staff_raw", "ent_order_merchants_raw"],
    "marketing": ["mkt_campaigns_raw", "mkt_campaign_transactions_raw"],
    "operations": ["ops_orders_raw", "ops_order_delays_raw", "ops_order_item_prices_raw",
                   "ops_order_item_products_raw"],
}


def staging_schema(table: str) -> T.StructType:
    """Declared schema of a staging table, lineage columns included."""
    fields = [T.StructField(c, T.StringType(), True) for c in STAGING_COLUMNS[table]]
    fields += [T.StructField("_ingested_at", T.TimestampNTZType(), True),
               T.StructField("_source_file", T.StringType(), True),
               T.StructField("_row", T.LongType(), True)]
    return T.StructType(fields)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Project onto the declared staging columns; absent columns become NULL text."""
    present = set(df.columns)
    cols = []
    for f in staging_schema(table).fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def empty_staging(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], staging_schema(table))


def read_staging(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one staging table, stored as ``<folder>/<table>`` or ``<folder>/<table>.parquet``.

    The job file is optional: without it the table is empty. Any other missing
    table raises an error.
    """
    from retailstar.sources.store import path_exists
    for path in (f"{folder.rstrip('/')}/{table}.parquet", f"{folder.rstrip('/')}/{table}"):
        if path_exists(spark, path):
            return conform(spark.read.parquet(path), table)
    if table in OPTIONAL_TABLES:
        return empty_staging(spark, table)
    raise FileNotFoundError(f"no staging table {table} in {folder}")
