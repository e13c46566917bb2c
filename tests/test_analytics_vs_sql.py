"""Analytics reports agree with their equivalent SQL, on clean and on odd rows."""

import os

import pytest

from larder.plans import analytics as a
from tests.compare import assert_same_rows

CASES = [
    (a.courier_rating_distribution, a.COURIER_RATING_DISTRIBUTION_SQL),
    (a.courier_monthly_ranking, a.COURIER_MONTHLY_RANKING_SQL),
    (a.courier_delivery_times, a.COURIER_DELIVERY_TIMES_SQL),
    (a.cross_month_deliveries, a.CROSS_MONTH_DELIVERIES_SQL),
    (a.delivery_sum_mismatch, a.DELIVERY_SUM_MISMATCH_SQL),
    (a.hourly_order_profile, a.HOURLY_ORDER_PROFILE_SQL),
    (a.restaurant_repeat_customers, a.RESTAURANT_REPEAT_CUSTOMERS_SQL),
    (a.order_status_timeline, a.ORDER_STATUS_TIMELINE_SQL),
    (a.restaurant_monthly_status_mix, a.RESTAURANT_MONTHLY_STATUS_MIX_SQL),
    (a.user_order_summary, a.USER_ORDER_SUMMARY_SQL),
    (a.user_cohort_retention, a.USER_COHORT_RETENTION_SQL),
    (a.top_products_by_restaurant_month, a.TOP_PRODUCTS_BY_RESTAURANT_MONTH_SQL),
    (a.menu_price_changes, a.MENU_PRICE_CHANGES_SQL),
    (a.order_price_vs_menu, a.ORDER_PRICE_VS_MENU_SQL),
    (a.order_restaurant_as_of, a.ORDER_RESTAURANT_AS_OF_SQL),
    (a.restaurant_menu_as_of, a.RESTAURANT_MENU_AS_OF_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, scale):
    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same_rows(job(spark, base), base, sql)
