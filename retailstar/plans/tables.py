"""One job per warehouse table: ``(spark, staging_folder) -> DataFrame``.

Each returns the table as built (and written) by the session's shared
:class:`~retailstar.plans.warehouse.Warehouse` for that folder; order and
line-item tables come in both rule sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailstar.plans.warehouse import Warehouse


def core_products(spark: SparkSession, source: str) -> DataFrame:
    """One typed row per product with a positive price."""
    return Warehouse.shared(spark, source).table("core_products")


def core_users(spark: SparkSession, source: str) -> DataFrame:
    """Merge profiles with card (and job) rows into one cleaned row per user."""
    return Warehouse.shared(spark, source).table("core_users")


def core_merchants(spark: SparkSession, source: str) -> DataFrame:
    """First row per raw merchant ID, without NULL IDs; creation date typed, text untouched."""
    return Warehouse.shared(spark, source).table("core_merchants")


def core_staff(spark: SparkSession, source: str) -> DataFrame:
    """First row per raw staff ID, without NULL IDs; creation date typed, job level title-cased."""
    return Warehouse.shared(spark, source).table("core_staff")


def core_campaigns(spark: SparkSession, source: str) -> DataFrame:
    """One row per campaign with a discount percentage clamped to 0..100."""
    return Warehouse.shared(spark, source).table("core_campaigns")


def core_orders_chunked(spark: SparkSession, source: str) -> DataFrame:
    """One enriched row per stripped order ID, by the weekly loader's rules."""
    return Warehouse.shared(spark, source).table("core_orders")


def core_orders_batch(spark: SparkSession, source: str) -> DataFrame:
    """One enriched row per order ID by the bulk loader's rules."""
    return Warehouse.shared(spark, source, profile="batch").table("core_orders")


def core_line_items_chunked(spark: SparkSession, source: str) -> DataFrame:
    """Line items by the weekly loader's rules: pair price and product rows by rank."""
    return Warehouse.shared(spark, source).table("core_line_items")


def core_line_items_batch(spark: SparkSession, source: str) -> DataFrame:
    """Bulk-loader line items whose order exists in the bulk-loader orders."""
    return Warehouse.shared(spark, source, profile="batch").table("core_line_items")


def dim_user(spark: SparkSession, source: str) -> DataFrame:
    """User dimension; bank, card token, device and creation date stay in the ODS."""
    return Warehouse.shared(spark, source).table("dim_user")


def dim_product(spark: SparkSession, source: str) -> DataFrame:
    """Product dimension, copied from the ODS; empty input is an error."""
    return Warehouse.shared(spark, source).table("dim_product")


def dim_merchant(spark: SparkSession, source: str) -> DataFrame:
    """Merchant dimension: cleaned ID, name, city, state and country with dense keys."""
    return Warehouse.shared(spark, source).table("dim_merchant")


def dim_staff(spark: SparkSession, source: str) -> DataFrame:
    """Staff dimension: cleaned ID, name and job level with dense keys."""
    return Warehouse.shared(spark, source).table("dim_staff")


def dim_campaign(spark: SparkSession, source: str) -> DataFrame:
    """Campaign dimension: cleaned ID, name and discount with dense keys."""
    return Warehouse.shared(spark, source).table("dim_campaign")


def dim_date(spark: SparkSession, source: str) -> DataFrame:
    """One row per calendar day; weekdays run Monday = 1 to Sunday = 7."""
    return Warehouse.shared(spark, source).table("dim_date")


def fact_orders(spark: SparkSession, source: str) -> DataFrame:
    """One delivery fact per order: date keys, party keys, delay and late flag."""
    return Warehouse.shared(spark, source).table("fact_orders")


def fact_sales(spark: SparkSession, source: str) -> DataFrame:
    """One sales fact per line of a stored order, at the line's own price."""
    return Warehouse.shared(spark, source).table("fact_sales")


def fact_sales_batch(spark: SparkSession, source: str) -> DataFrame:
    """One sales fact per bulk-loader line, written with the order facts by the bulk loader's rules."""
    w = Warehouse.shared(spark, source, profile="batch")
    w.table("fact_orders")
    return w.table("fact_sales")


def fact_campaign_response(spark: SparkSession, source: str) -> DataFrame:
    """One fact per campaign-attributed order (availed or not): gross, discount, net."""
    return Warehouse.shared(spark, source).table("fact_campaign_response")


# Jobs of this module that take (spark, staging folder).
JOBS = ['core_products', 'core_users', 'core_merchants', 'core_staff', 'core_campaigns', 'core_orders_chunked', 'core_orders_batch', 'core_line_items_chunked', 'core_line_items_batch', 'dim_user', 'dim_product', 'dim_merchant', 'dim_staff', 'dim_campaign', 'dim_date', 'fact_orders', 'fact_sales', 'fact_sales_batch', 'fact_campaign_response']
