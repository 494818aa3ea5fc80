"""Weekly load ranges of the order backlog.

Ranges are 7-day windows counted back from the latest valid order date, so
the newest range always ends on that date and the oldest is clipped to the
earliest date. A plain ``window("7 days")`` is aligned to the epoch instead,
which is why the bucket is computed from the distance to the latest date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailstar.functions import parse as P
from retailstar.plans.warehouse import Warehouse

CHUNK_DAYS = 7

# Jobs of this module that take (spark, staging folder).
JOBS = ['weekly_chunks', 'validate_chunks', 'chunk_status_summary']


def order_dates(orders: DataFrame) -> DataFrame:
    """Calendar date of every order row with a valid ISO date prefix (repeats kept)."""
    return orders.select(P.iso_prefix_date("transaction_date").alias("d")).filter(F.col("d").isNotNull())


def date_extent(dates: DataFrame) -> tuple:
    """(min, max) of the dates: a single-row aggregate brought to the driver."""
    row = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    return row["lo"], row["hi"]


def weekly_chunks_of(orders: DataFrame) -> DataFrame:
    """Non-empty 7-day ranges, newest first, with their order-row counts."""
    spark = orders.sparkSession
    dates = order_dates(orders)
    lo, hi = date_extent(dates)
    if hi is None:
        return spark.createDataFrame([(1, None, None, 0)],
                                     "chunk_id int, date_range_start date, date_range_end date, order_count bigint")
    k = F.floor(F.datediff(F.lit(hi), F.col("d")) / CHUNK_DAYS).cast("int")
    counts = dates.groupBy(k.alias("k")).agg(F.count(F.lit(1)).alias("order_count"))
    end = F.date_sub(F.lit(hi), F.col("k") * CHUNK_DAYS)
    start = F.greatest(F.date_sub(end, CHUNK_DAYS - 1), F.lit(lo))
    # One row per non-empty week: a small table, so the global numbering is cheap.
    return counts.select(F.row_number().over(Window.orderBy("k")).cast("int").alias("chunk_id"),
                         start.alias("date_range_start"), end.alias("date_range_end"),
                         F.col("order_count").cast("bigint").alias("order_count"))


def weekly_chunks(spark: SparkSession, source: str) -> DataFrame:
    """Staged orders split into 7-day load ranges counted back from the latest date."""
    return weekly_chunks_of(Warehouse.shared(spark, source)["ops_orders_raw"])


def validate_chunks_of(orders: DataFrame, chunks: DataFrame) -> DataFrame:
    """Recount each range from the staged rows; mark it ready or skipped.

    A dated row belongs to the range whose week bucket (days back from the
    latest range end, divided by 7) it falls in, so the recount is an
    equi-join on that bucket.
    """
    dates = order_dates(orders)
    hi = chunks.agg(F.max("date_range_end")).first()[0]
    if hi is None:
        return chunks.select("chunk_id", F.lit(0).cast("bigint").alias("staged_count"),
                             F.lit("skipped").alias("status"))

    def bucket(c):
        return F.floor(F.datediff(F.lit(hi), c) / CHUNK_DAYS).cast("int")

    counts = dates.groupBy(bucket(F.col("d")).alias("k")).agg(F.count(F.lit(1)).alias("staged_count"))
    ranges = chunks.select("chunk_id", bucket(F.col("date_range_end")).alias("k"))
    out = ranges.join(counts, "k", "left") \
        .select("chunk_id", F.coalesce("staged_count", F.lit(0)).cast("bigint").alias("staged_count"))
    return out.withColumn("status", F.when(F.col("staged_count") > 0, "staging_complete").otherwise("skipped"))


def validate_chunks(spark: SparkSession, source: str) -> DataFrame:
    """Per load range: staged order rows and whether the range is ready or skipped."""
    orders = Warehouse.shared(spark, source)["ops_orders_raw"]
    return validate_chunks_of(orders, weekly_chunks_of(orders))


def chunk_status_summary_of(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("status").agg(F.count(F.lit(1)).alias("chunks"),
                                        F.sum("order_count").cast("bigint").alias("orders"))


def chunk_status_summary(spark: SparkSession, source: str) -> DataFrame:
    """Ranges and orders per status after a complete load of every range."""
    chunks = weekly_chunks(spark, source)
    status = F.when(F.col("order_count") > 0, "complete").otherwise("skipped")
    return chunk_status_summary_of(chunks.withColumn("status", status))


# --------------------------------------------------------------------------- reference SQL

_DATES = """(SELECT CASE WHEN regexp_matches(substr(transaction_date, 1, 10), '^\\d{4}-\\d{2}-\\d{2}$')
                  THEN TRY_CAST(substr(transaction_date, 1, 10) AS DATE) END AS d FROM ops_orders_raw)"""

REFERENCE_SQL = {
    "weekly_chunks": f"""
WITH d AS (SELECT d FROM {_DATES} WHERE d IS NOT NULL),
e AS (SELECT min(d) AS lo, max(d) AS hi FROM d),
k AS (SELECT CAST(floor(date_diff('day', d.d, e.hi) / 7) AS INTEGER) AS k, count(*) AS n FROM d, e GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY k) AS INTEGER) AS chunk_id,
       CAST(greatest(e.hi - (k * 7 + 6), e.lo) AS DATE) AS date_range_start, CAST(e.hi - k * 7 AS DATE) AS date_range_end,
       n AS order_count FROM k, e
UNION ALL SELECT 1, NULL, NULL, 0 WHERE NOT EXISTS (SELECT 1 FROM d)
""",
}
REFERENCE_SQL["validate_chunks"] = f"""
WITH c AS ({REFERENCE_SQL['weekly_chunks']}),
d AS (SELECT d FROM {_DATES} WHERE d IS NOT NULL)
SELECT c.chunk_id, (SELECT count(*) FROM d WHERE d.d BETWEEN c.date_range_start AND c.date_range_end) AS staged_count,
       CASE WHEN (SELECT count(*) FROM d WHERE d.d BETWEEN c.date_range_start AND c.date_range_end) > 0
            THEN 'staging_complete' ELSE 'skipped' END AS status FROM c
"""
REFERENCE_SQL["chunk_status_summary"] = f"""
SELECT CASE WHEN order_count > 0 THEN 'complete' ELSE 'skipped' END AS status, count(*) AS chunks,
       CAST(sum(order_count) AS BIGINT) AS orders FROM ({REFERENCE_SQL['weekly_chunks']}) GROUP BY 1
"""
