import pytest

from starforge.plans import retail_jobs as J
from tests.oracle import assert_matches

CASES = [
    (J.retail_dim_district, J.RETAIL_DIM_DISTRICT_SQL),
    (J.retail_dim_item, J.RETAIL_DIM_ITEM_SQL),
    (J.retail_dim_store, J.RETAIL_DIM_STORE_SQL),
    (J.retail_dim_time, J.RETAIL_DIM_TIME_SQL),
    (J.retail_fact_sales, J.RETAIL_FACT_SALES_SQL),
    (J.sales_by_store, J.SALES_BY_STORE_SQL),
    (J.sales_by_item, J.SALES_BY_ITEM_SQL),
    (J.sales_by_period, J.SALES_BY_PERIOD_SQL),
    (J.sales_by_district, J.SALES_BY_DISTRICT_SQL),
    (J.sales_cube, J.SALES_CUBE_SQL),
    (J.sales_store_fiscal_yoy, J.SALES_STORE_FISCAL_YOY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_retail_matches_sql(spark, sf001, con001, job, sql):
    assert_matches(job(spark, sf001), con001, sql, digits=4)


@pytest.mark.parametrize("job,sql", CASES[4:], ids=[c[0].__name__ for c in CASES[4:]])
def test_retail_on_odd_rows(spark, odd, con_odd, job, sql):
    assert_matches(job(spark, odd), con_odd, sql, digits=4)


def test_cube_totals_agree(spark, sf001):
    cube = J.sales_cube(spark, sf001)
    totals = cube.groupBy("scenario_id", "grouping_id").sum("sum_regular_sale").collect()
    by_scenario = {}
    for r in totals:
        by_scenario.setdefault(r.scenario_id, []).append(r[2])
    for values in by_scenario.values():
        assert len(values) == 8 and max(values) - min(values) < 1e-6 * max(1.0, abs(max(values)))
