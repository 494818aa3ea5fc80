"""What held when: profile versions, terms at the time of an order, and orders under way per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions import parse as P
from retailstar.functions import text as T
from retailstar.functions import duckdb_sql as Q
from retailstar.operators.asof import join_as_of, versions
from retailstar.operators.relational import filter_required, strip_and_null
from retailstar.plans import star
from retailstar.plans.warehouse import Warehouse

PROFILE = ["name", "street", "city", "state", "country", "user_type"]

# Jobs of this module that take (spark, staging folder).
JOBS = ["user_profile_history", "sales_at_order_time", "orders_in_transit_by_day"]


def profile_versions(profiles: DataFrame) -> DataFrame:
    """Every version of a user's cleaned profile, with the period in which it was valid."""
    df = profiles.select("user_id", *PROFILE, "_ingested_at", "_row").withColumn("user_type", T.title_case("user_type"))
    df = strip_and_null(df, ["user_id", *PROFILE]).where("user_id <> ''")
    return versions(df, "user_id", tracked=PROFILE)


def price_versions(products: DataFrame) -> DataFrame:
    """Every catalog price of a product, by the cleaning rules of the product table."""
    df = filter_required(products, ["product_id", "product_name"], "strict").where(P.parse_money("price") > 0)
    return versions(df.select(T.strip_text("product_id").alias("product_id"), P.to_money(P.parse_money("price")).alias("list_price"),
                              "_ingested_at", "_row"), "product_id")


def discount_versions(campaigns: DataFrame) -> DataFrame:
    """Every discount of a campaign, by the cleaning rules of the campaign table."""
    df = filter_required(campaigns, ["campaign_id", "campaign_name"], "strict")
    return versions(df.select(T.strip_text("campaign_id").alias("campaign_id"), P.parse_discount("discount").alias("discount"),
                              "_ingested_at", "_row"), "campaign_id")


def user_profile_history(spark: SparkSession, source: str) -> DataFrame:
    """Every version of each user's profile, with the period in which it was valid."""
    return profile_versions(Warehouse.shared(spark, source).staging("cust_user_profiles_raw"))


def sales_at_order_time(spark: SparkSession, source: str) -> DataFrame:
    """Per sales line, the customer profile, catalog price and campaign discount that held when the order was placed."""
    w = Warehouse.shared(spark, source)
    orders = w["core_orders"].select("order_id", "transaction_date", "user_id", "campaign_id")
    profiles = profile_versions(w.staging("cust_user_profiles_raw")).withColumn("user_version", F.col("version"))
    orders = join_as_of(orders, profiles, "user_id", "transaction_date", ["user_version", "country", "user_type"])
    orders = join_as_of(orders, discount_versions(w.staging("mkt_campaigns_raw")), "campaign_id", "transaction_date", ["discount"])
    lines = w["core_line_items"].select("line_item_id", "order_id", "product_id").join(orders, "order_id")
    lines = join_as_of(lines, price_versions(w.staging("biz_products_raw")), "product_id", "transaction_date", ["list_price"])
    return lines.select("line_item_id", "order_id", "user_version", "country", "user_type", "list_price", "discount")


def orders_in_transit_by_day(spark: SparkSession, source: str) -> DataFrame:
    """Per calendar day: orders placed, orders under way and those overdue.

    An order adds one where it sets out and takes one off where it arrives. These changes are summed per
    day and then added up along the calendar, so no order is repeated for each of its days.
    """
    w = Warehouse.shared(spark, source)
    due, start = F.to_date("estimated_arrival"), F.to_date("transaction_date")
    dates = w["core_orders"].select(start.alias("start"), due.alias("due"), F.coalesce(F.to_date("actual_arrival"), due).alias("end"))
    first, last = F.lit(star.CALENDAR_START), F.lit(star.CALENDAR_END)

    def change(day: str, placed: int, in_transit: int, overdue: int):
        return F.struct(F.greatest(F.col(day), first).alias("date"), *[
            F.lit(n).alias(name) for n, name in ((placed, "placed"), (in_transit, "in_transit"), (overdue, "overdue"))])

    under_way, late = F.col("due").isNotNull() & (F.col("end") > F.col("start")), F.col("overdue_from") < F.col("end")
    changes = dates.withColumn("overdue_from", F.greatest("start", "due")).select(F.explode(F.array_compact(F.array(
        F.when(F.col("start") >= first, change("start", 1, 0, 0)),
        F.when(under_way, change("start", 0, 1, 0)), F.when(under_way, change("end", 0, -1, 0)),
        F.when(under_way & late, change("overdue_from", 0, 0, 1)), F.when(under_way & late, change("end", 0, 0, -1))))).alias("c")) \
        .select("c.*").where(F.col("date") <= last)
    daily = changes.groupBy("date").agg(*[F.sum(c).alias(c) for c in ("placed", "in_transit", "overdue")])
    so_far = Window.orderBy("date_key").rowsBetween(Window.unboundedPreceding, 0)  # one row per calendar day
    return w["dim_date"].select("date_key", "date").join(daily, "date", "left").select(
        "date_key", F.coalesce("placed", F.lit(0)).cast("bigint").alias("placed"),
        *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in ("in_transit", "overdue")])


# --------------------------------------------------------------------------- reference SQL

def _clean(c: str) -> str:
    return Q.null_if(Q.strip(c), ["nan", "None"])


def _at(states: str, key: str, value: str) -> str:
    """The value of the last state loaded at or before ``o.transaction_date``, else of the first one."""
    return f"""coalesce(
        (SELECT arg_max(s.{value}, (s._ingested_at, s._row)) FROM {states} s WHERE s.{key} AND s._ingested_at <= o.transaction_date),
        (SELECT arg_min(s.{value}, (s._ingested_at, -s._row)) FROM {states} s WHERE s.{key}))"""


REFERENCE_SQL = {
    "user_profile_history": f"""
WITH c AS (SELECT {_clean('user_id')} AS user_id, {", ".join(f"{_clean(c)} AS {c}" for c in PROFILE[:-1])},
                  {_clean(Q.title('user_type'))} AS user_type, _ingested_at, _row FROM cust_user_profiles_raw),
k AS (SELECT * FROM c WHERE user_id <> '' QUALIFY row_number() OVER (PARTITION BY user_id, _ingested_at ORDER BY _row DESC) = 1),
b AS (SELECT *, lag(({", ".join(PROFILE)})) OVER (PARTITION BY user_id ORDER BY _ingested_at) AS before,
             row_number() OVER (PARTITION BY user_id ORDER BY _ingested_at) AS n FROM k),
v AS (SELECT * FROM b WHERE n = 1 OR before IS DISTINCT FROM ({", ".join(PROFILE)}))
SELECT user_id, row_number() OVER w AS version, {", ".join(PROFILE)}, _ingested_at AS valid_from, lead(_ingested_at) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY user_id ORDER BY _ingested_at)
""",
    "sales_at_order_time": f"""
WITH p AS (SELECT {Q.strip('product_id')} AS product_id, {Q.to_money(Q.money('price'))} AS price, _ingested_at, _row FROM biz_products_raw
           WHERE NOT {Q.blank_or_nan('product_id')} AND NOT {Q.blank_or_nan('product_name')} AND {Q.money('price')} > 0),
c AS (SELECT {Q.strip('campaign_id')} AS campaign_id, _ingested_at, _row,
             CAST(round(least(greatest(coalesce({Q.num("replace(discount, '%', '')")}, 0), 0), 100), 2) AS DECIMAL(5,2)) AS discount
      FROM mkt_campaigns_raw WHERE NOT {Q.blank_or_nan('campaign_id')} AND NOT {Q.blank_or_nan('campaign_name')}),
o AS (SELECT order_id, user_id, campaign_id, transaction_date FROM core_orders_chunked)
SELECT l.line_item_id, l.order_id, CAST(u.version AS INTEGER) AS user_version, u.country, u.user_type,
       {_at('p', 'product_id = l.product_id', 'price')} AS list_price,
       {_at('c', 'campaign_id = o.campaign_id', 'discount')} AS discount
FROM core_line_items_chunked l JOIN o ON o.order_id = l.order_id
LEFT JOIN user_profile_history u ON u.user_id = o.user_id
 AND (u.version = 1 OR u.valid_from <= o.transaction_date) AND (u.valid_to IS NULL OR o.transaction_date < u.valid_to)
""",
    "orders_in_transit_by_day": """
WITH o AS (SELECT CAST(transaction_date AS DATE) AS s, CAST(estimated_arrival AS DATE) AS due,
                  CAST(coalesce(actual_arrival, estimated_arrival) AS DATE) AS e FROM core_orders_chunked)
SELECT date_key, (SELECT count(*) FROM o WHERE s = d.date) AS placed,
       (SELECT count(*) FROM o WHERE s <= d.date AND d.date < e) AS in_transit,
       (SELECT count(*) FROM o WHERE s <= d.date AND d.date < e AND due <= d.date) AS overdue
FROM dim_date d
""",
}
