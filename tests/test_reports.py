import pytest
from pyspark.sql import functions as F

from starforge.plans import report_jobs as J
from tests.oracle import assert_matches

CASES = [
    (J.fact_order_details_append, J.FACT_ORDER_DETAILS_APPEND_SQL),
    (J.order_sales_by_category_month, J.ORDER_SALES_BY_CATEGORY_MONTH_SQL),
    (J.shipper_delivery_performance, J.SHIPPER_DELIVERY_PERFORMANCE_SQL),
    (J.employee_sales_by_region, J.EMPLOYEE_SALES_BY_REGION_SQL),
    (J.customer_order_summary, J.CUSTOMER_ORDER_SUMMARY_SQL),
    (J.order_load_reconciliation, J.ORDER_LOAD_RECONCILIATION_SQL),
    (J.orders_point_in_time_customer, J.ORDERS_POINT_IN_TIME_CUSTOMER_SQL),
    (J.quarantine_replay, J.QUARANTINE_REPLAY_SQL),
    (J.order_quarantine_summary, J.ORDER_QUARANTINE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf001, con001, job, sql):
    assert_matches(job(spark, sf001), con001, sql, digits=6)


@pytest.mark.parametrize("job,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_report_on_odd_rows(spark, odd, con_odd, job, sql):
    assert_matches(job(spark, odd), con_odd, sql, digits=6)


def test_reconciliation_law(spark, sf001):
    rec = J.order_load_reconciliation(spark, sf001)
    assert rec.where("loaded + quarantined <> staged").count() == 0


def test_management_chain(spark):
    from starforge.operators.hierarchy import flatten_hierarchy
    from starforge.session import Workspace

    ws = Workspace(spark, label="t_chain")
    # made up for the test: 1 <- 2 <- 3, a cycle 4 -> 5 -> 6 -> 4, and a self-manager 7
    emp = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, 5), (5, 6), (6, 4), (7, 7)],
                                "employee_id long, reports_to long")
    got = sorted(tuple(r) for r in flatten_hierarchy(emp, "employee_id", "reports_to", ws.save).collect())
    assert got == [(2, 1, 1), (3, 1, 2), (3, 2, 1), (4, 5, 1), (4, 6, 2), (5, 4, 2), (5, 6, 1), (6, 4, 1),
                   (6, 5, 2)]


def test_management_chain_depths_have_no_gaps(spark, sf001):
    chain = J.employee_management_chain(spark, sf001)
    per = chain.groupBy("employee_id").agg(F.max("depth").alias("m"), F.count(F.lit(1)).alias("n"))
    assert per.where("m <> n").count() == 0
