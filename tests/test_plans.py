"""Plan checks: builders stay on the JVM, never form all pairs, and prune their scans."""

from __future__ import annotations

import contextlib
import io

import pytest

from retailstar.plans import analytics, ods, reports, star
from retailstar.plans.warehouse import Warehouse

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def wh(spark, small):
    return Warehouse(spark, small)


def builders(wh):
    s = wh.staging
    return {
        "core_products": ods.core_products(s("biz_products_raw")),
        "core_orders_chunked": ods.core_orders_chunked(s("ops_orders_raw"), s("ops_order_delays_raw"),
                                                       s("ent_order_merchants_raw"),
                                                       s("mkt_campaign_transactions_raw")),
        "core_orders_batch": ods.core_orders_batch(s("ops_orders_raw"), s("ops_order_delays_raw"),
                                                   s("ent_order_merchants_raw"), s("mkt_campaign_transactions_raw")),
        "core_users": ods.core_users(s("cust_user_profiles_raw"), s("cust_credit_cards_raw")),
        "sales_rows": star.sales_rows(wh["core_line_items"], wh["core_orders"], wh["dim_user"], wh["dim_product"],
                                      wh["dim_merchant"], wh["dim_staff"], wh["dim_campaign"]),
        "response_rows": star.response_rows(wh["core_orders"], wh["core_line_items"], wh["core_campaigns"],
                                            wh["dim_user"], wh["dim_merchant"], wh["dim_campaign"]),
        "campaign_revenue_summary": reports.campaign_revenue_summary_of(wh["fact_campaign_response"],
                                                                        wh["dim_campaign"]),
    }


def test_builders_have_no_python_or_pairs(wh):
    for name, df in builders(wh).items():
        text = plan_text(df)
        for word in FORBIDDEN:
            assert word not in text, f"{name} plan contains {word}"


def test_analytics_have_no_python_or_pairs(spark, small):
    for job in (analytics.monthly_sales_by_product_type, analytics.customer_lifetime_value,
                analytics.cohort_retention, analytics.top_products_per_month, analytics.revenue_by_country):
        text = plan_text(job(spark, small))
        for word in FORBIDDEN:
            assert word not in text, f"{job.__name__} plan contains {word}"


def test_scan_reads_only_needed_columns(wh):
    text = plan_text(reports.profile_core_products_of(wh["core_products"]))
    assert "ReadSchema: struct<product_type:string,price:decimal(10,2)>" in text


def test_dedupe_is_an_aggregation_not_a_window(wh):
    text = plan_text(ods.core_products(wh.staging("biz_products_raw")))
    assert "Window" not in text and ("HashAggregate" in text or "SortAggregate" in text)
