"""Every batch job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from shopflow.plans import ads, order_reports, orders, sessions, shoppers, skew, ticks, visits, words

CASES = {
    "scaled_evens": (ticks.scaled_evens, ticks.SCALED_EVENS_SQL),
    "tick_error_totals": (ticks.tick_error_totals, ticks.TICK_ERROR_TOTALS_SQL),
    "preview_ticks": (ticks.preview_ticks, ticks.PREVIEW_TICKS_SQL),
    "word_frequencies": (words.word_frequencies, words.WORD_FREQUENCIES_SQL),
    "top_earners": (shoppers.top_earners, shoppers.TOP_EARNERS_SQL),
    "top_earners_with_ties": (shoppers.top_earners_with_ties, shoppers.TOP_EARNERS_WITH_TIES_SQL),
    "masked_shopper_names": (shoppers.masked_shopper_names, shoppers.MASKED_SHOPPER_NAMES_SQL),
    "flatten_session_actions": (sessions.flatten_session_actions, sessions.FLATTEN_SESSION_ACTIONS_SQL),
    "session_action_counts": (sessions.session_action_counts, sessions.SESSION_ACTION_COUNTS_SQL),
    "skewed_lookup": (skew.skewed_lookup, skew.SKEWED_LOOKUP_SQL),
    "skewed_key_totals": (skew.skewed_key_totals, skew.SKEWED_KEY_TOTALS_SQL),
    "decode_order_payloads": (orders.decode_order_payloads, orders.DECODED_ORDERS_SQL),
    "batch_city_revenue": (orders.batch_city_revenue, orders.BATCH_CITY_REVENUE_SQL),
    "late_order_records": (orders.late_order_records, orders.LATE_ORDER_RECORDS_SQL),
    "order_feed_validation": (orders.order_feed_validation, orders.ORDER_FEED_VALIDATION_SQL),
    "vip_revenue_per_minute": (orders.vip_revenue_per_minute, orders.VIP_REVENUE_PER_MINUTE_SQL),
    "decode_ad_events": (ads.decode_ad_events, ads.DECODED_AD_EVENTS_SQL),
    "ad_click_through": (ads.ad_click_through, ads.AD_CLICK_THROUGH_SQL),
    "ad_format_performance": (ads.ad_format_performance, ads.AD_FORMAT_PERFORMANCE_SQL),
    "session_funnel": (sessions.session_funnel, sessions.SESSION_FUNNEL_SQL),
    "order_ledger": (orders.order_ledger, orders.ORDER_LEDGER_SQL),
    "user_visits": (visits.user_visits, visits.USER_VISITS_SQL),
    "account_usage": (sessions.account_usage, sessions.ACCOUNT_USAGE_SQL),
    "tier_order_share": (order_reports.tier_order_share, order_reports.TIER_ORDER_SHARE_SQL),
    "order_value_cube": (order_reports.order_value_cube, order_reports.ORDER_VALUE_CUBE_SQL),
    "order_cohorts": (order_reports.order_cohorts, order_reports.ORDER_COHORTS_SQL),
    "city_revenue_trend": (order_reports.city_revenue_trend, order_reports.CITY_REVENUE_TREND_SQL),
    "shopper_profiles": (order_reports.shopper_profiles, order_reports.SHOPPER_PROFILES_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, sf_dir, duck, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf_dir), duck, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql_on_odd_rows(spark, odd_dir, odd_duck, name):
    """The same on the copy of the tables with extra NULLs, repeats and repeated keys."""
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), odd_duck, sql)


def test_word_frequencies_order(spark, sf_dir, duck):
    assert_same_rows(words.word_frequencies(spark, sf_dir), duck, words.WORD_FREQUENCIES_SQL,
                     ordered=True)


def test_preview_order(spark, sf_dir, duck):
    assert_same_rows(ticks.preview_ticks(spark, sf_dir), duck, ticks.PREVIEW_TICKS_SQL, ordered=True)
