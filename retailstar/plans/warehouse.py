"""Wiring: every warehouse table built lazily from a folder of staging tables.

:class:`Warehouse` knows how each table derives from the others and builds
each one at most once per instance. :func:`build_warehouse` runs the load from
staging tables and writes every layer with :class:`retailstar.sources.store.TableStore`;
:func:`load_department_files` starts from the departments' files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailstar.plans import ods, star
from retailstar.session import apply_defaults, scratch_path
from retailstar.sources.raw import DEPARTMENT_TABLES, STAGING_COLUMNS, empty_staging, read_staging
from retailstar.sources.staging import stage_department
from retailstar.sources.store import TableStore, list_status

STAGING_TABLES = [t for t in STAGING_COLUMNS if t != "cust_user_jobs_raw"]
ODS_TABLES = ["core_products", "core_users", "core_merchants", "core_staff", "core_campaigns",
              "core_orders", "core_line_items"]
DIMENSIONS = ["dim_user", "dim_product", "dim_merchant", "dim_staff", "dim_campaign", "dim_date"]
FACTS = ["fact_orders", "fact_sales", "fact_campaign_response"]
PROFILES = ("chunked", "batch")

# Dimensions that keep their stored rows when a reload finds no input rows
# (the product dimension instead refuses to load an empty catalog).
KEEP_WHEN_EMPTY = {"dim_user", "dim_merchant", "dim_staff", "dim_campaign"}

_SHARED: dict[tuple, "Warehouse"] = {}


class Warehouse:
    """Lazily built warehouse over one staging folder.

    ``profile`` selects the order and line-item rules (``chunked``, the
    weekly loader's and the default, or ``batch``). ``staging`` may map table
    names to DataFrames, to build from data that is not in the folder.
    """

    def __init__(self, spark: SparkSession, source: str | None = None, profile: str = "chunked",
                 as_of: dt.date = ods.AS_OF, staging: dict[str, DataFrame] | None = None,
                 store: TableStore | None = None):
        if profile not in PROFILES:
            raise ValueError(f"profile must be one of {PROFILES}")
        self.spark = spark
        self.source = source
        self.profile = profile
        self.as_of = as_of
        self._staging = dict(staging or {})
        self._tables: dict[str, DataFrame] = {}
        apply_defaults(spark)
        self.store = store or TableStore(spark, scratch_path(spark, f"warehouse-{profile}"))

    @classmethod
    def shared(cls, spark: SparkSession, source: str, profile: str = "chunked") -> "Warehouse":
        """The session's warehouse for ``source``, reused while the folder is unchanged.

        Tables already built and written by an earlier job of the same session
        are read back instead of rebuilt; any change to the folder's entries
        (name, time or size) starts a new warehouse.
        """
        key = (spark.sparkContext.applicationId, source, profile, tuple(list_status(spark, source)))
        wh = _SHARED.get(key)
        if wh is None:
            wh = _SHARED[key] = cls(spark, source, profile=profile)
        return wh

    # ------------------------------------------------------------------ access

    def staging(self, name: str) -> DataFrame:
        if name not in self._staging:
            if self.source is None:
                raise KeyError(f"no staging table {name!r} given and no source folder")
            self._staging[name] = read_staging(self.spark, self.source, name)
        return self._staging[name]

    def table(self, name: str) -> DataFrame:
        if name in STAGING_COLUMNS:
            return self.staging(name)
        if name not in self._tables:
            builder = _BUILDERS.get(name)
            if builder is None:
                raise KeyError(f"unknown table {name!r}")
            df = builder(self)
            # Written once and read back: downstream tables start from storage,
            # not from a recomputation of this table's lineage.
            self._tables[name] = self.store.refresh(df, name, keep_if_empty=name in KEEP_WHEN_EMPTY)
        return self._tables[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    def has_jobs(self) -> bool:
        return not self.staging("cust_user_jobs_raw").isEmpty()

    def all_tables(self) -> dict[str, DataFrame]:
        return {n: self.table(n) for n in [*STAGING_TABLES, *ODS_TABLES, *DIMENSIONS, *FACTS]}


def _s(w: Warehouse, name: str) -> DataFrame:
    return w.staging(name)


def _core_orders(w: Warehouse) -> DataFrame:
    args = (_s(w, "ops_orders_raw"), _s(w, "ops_order_delays_raw"),
            _s(w, "ent_order_merchants_raw"), _s(w, "mkt_campaign_transactions_raw"))
    if w.profile == "batch":
        return ods.core_orders_batch(*args)
    return ods.core_orders_chunked(*args)


def _core_line_items(w: Warehouse) -> DataFrame:
    prices, products = _s(w, "ops_order_item_prices_raw"), _s(w, "ops_order_item_products_raw")
    if w.profile == "batch":
        return ods.core_line_items_batch(prices, products, w["core_orders"])
    return ods.core_line_items_chunked(prices, products, _s(w, "ops_orders_raw"))


_BUILDERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "core_products": lambda w: ods.core_products(_s(w, "biz_products_raw")),
    "core_campaigns": lambda w: ods.core_campaigns(_s(w, "mkt_campaigns_raw")),
    "core_merchants": lambda w: ods.core_merchants(_s(w, "ent_merchants_raw")),
    "core_staff": lambda w: ods.core_staff(_s(w, "ent_staff_raw")),
    "core_users": lambda w: ods.core_users(_s(w, "cust_user_profiles_raw"), _s(w, "cust_credit_cards_raw"),
                                           _s(w, "cust_user_jobs_raw") if w.has_jobs() else None,
                                           as_of=w.as_of),
    "core_orders": _core_orders,
    "core_line_items": _core_line_items,
    "dim_user": lambda w: star.dim_user(w["core_users"]),
    "dim_product": lambda w: star.dim_product(w["core_products"]),
    "dim_merchant": lambda w: star.dim_merchant(w["core_merchants"]),
    "dim_staff": lambda w: star.dim_staff(w["core_staff"]),
    "dim_campaign": lambda w: star.dim_campaign(w["core_campaigns"]),
    "dim_date": lambda w: star.dim_date(w.spark),
    "fact_orders": lambda w: star.fact_orders(w["core_orders"], w["dim_user"], w["dim_merchant"],
                                              w["dim_staff"]),
    "fact_sales": lambda w: star.fact_sales(w["core_line_items"], w["core_orders"], w["dim_user"],
                                            w["dim_product"], w["dim_merchant"], w["dim_staff"],
                                            w["dim_campaign"], keep_lines=w.profile == "batch"),
    "fact_campaign_response": lambda w: star.fact_campaign_response(
        w["core_orders"], w["core_line_items"], w["core_campaigns"], w["dim_user"],
        w["dim_merchant"], w["dim_campaign"]),
}


def build_warehouse(spark: SparkSession, source: str, out_dir: str | None = None,
                    profile: str = "chunked") -> dict[str, DataFrame]:
    """Run the whole load, staging tables to star schema, and return every table.

    Each ODS, dimension and fact table is written once under ``out_dir``
    (a fresh folder under the checkpoint folder when not given), in
    dependency order, and returned as read back from storage.
    """
    store = TableStore(spark, out_dir) if out_dir else None
    wh = Warehouse(spark, source, profile=profile, store=store)
    return wh.all_tables()


def load_department_files(spark: SparkSession, folders: Mapping[str, str], run_ts: dt.datetime, out_dir: str | None = None,
                          profile: str = "chunked", trust_pickle: bool = False) -> tuple[dict[str, DataFrame], DataFrame]:
    """The whole load in one call: department files to staging, operational tables, dimensions and facts.

    ``folders`` names the folder of each department (see ``DEPARTMENT_TABLES``); the
    tables of a department that is left out are empty. Returns every table, read back
    from ``out_dir`` (a fresh folder under the checkpoint folder when not given),
    and the load summary with one row per file and its ``department``. A file that
    cannot be read is reported there and does not stop the load; an empty product
    catalog does.
    """
    unknown = set(folders) - set(DEPARTMENT_TABLES)
    if unknown:
        raise ValueError(f"unknown departments {sorted(unknown)}")
    out_dir = out_dir or scratch_path(spark, "warehouse-load")
    staging = {name: empty_staging(spark, name) for name in STAGING_COLUMNS}
    summary = spark.createDataFrame([], "department string, file_name string, staging_table string, rows_loaded bigint, status string")
    for department, folder in folders.items():
        store = TableStore(spark, f"{out_dir}/staging/{department}")
        result = stage_department(spark, folder, department, run_ts, store=store, trust_pickle=trust_pickle)
        staging |= result.tables
        summary = summary.unionByName(result.summary.withColumn("department", F.lit(department)))
    warehouse = Warehouse(spark, profile=profile, staging=staging, store=TableStore(spark, f"{out_dir}/warehouse"))
    return warehouse.all_tables(), summary
