import pytest

from ledgerline.operators import analytics as A
from tests.helpers import assert_same, duck

CASES = [
    (A.monthly_trend_job, A.MONTHLY_TREND_SQL),
    (A.best_worst_month_job, A.BEST_WORST_MONTH_SQL),
    (A.payment_share_job, A.PAYMENT_SHARE_SQL),
    (A.top_sellers_job, A.TOP_SELLERS_SQL),
    (A.top_seller_concentration_job, A.TOP_SELLER_CONCENTRATION_SQL),
    (A.category_revenue_job, A.CATEGORY_REVENUE_SQL),
    (A.reviews_by_category_job, A.REVIEWS_BY_CATEGORY_SQL),
    (A.delivery_latency_job, A.DELIVERY_LATENCY_SQL),
    (A.delivery_by_state_job, A.DELIVERY_BY_STATE_SQL),
    (A.late_vs_ontime_reviews_job, A.LATE_VS_ONTIME_REVIEWS_SQL),
    (A.delivery_band_reviews_job, A.DELIVERY_BAND_REVIEWS_SQL),
    (A.late_rate_by_state_job, A.LATE_RATE_BY_STATE_SQL),
    (A.conversion_rate_job, A.CONVERSION_RATE_SQL),
    (A.channel_performance_job, A.CHANNEL_PERFORMANCE_SQL),
    (A.bounce_rate_job, A.BOUNCE_RATE_SQL),
    (A.new_vs_returning_job, A.NEW_VS_RETURNING_SQL),
    (A.order_cohorts_job, A.ORDER_COHORTS_SQL),
    (A.net_revenue_job, A.NET_REVENUE_SQL),
    (A.pageview_funnel_job, A.PAGEVIEW_FUNNEL_SQL),
    (A.seller_monthly_revenue_job, A.SELLER_MONTHLY_REVENUE_SQL),
    (A.repeat_purchase_rate_job, A.REPEAT_PURCHASE_RATE_SQL),
    (A.refund_rate_by_category_job, A.REFUND_RATE_BY_CATEGORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_same(job(spark, base), duck(sql, base))
