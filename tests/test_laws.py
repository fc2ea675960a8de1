"""Relations that must hold between jobs' results on the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.plans import ads, orders, shoppers, skew


def test_late_records_are_at_least_the_delay_behind(spark, sf_dir):
    late = orders.late_order_records(spark, sf_dir)
    assert late.count() > 0
    too_close = late.where(F.col("event_time") > F.col("max_seen_time") - F.expr("INTERVAL 5 MINUTES"))
    assert too_close.count() == 0


def test_tier_order_counts_add_up_to_kept_orders(spark, sf_dir):
    per_tier = orders.vip_revenue_per_minute(spark, sf_dir)
    kept = orders.decode_order_payloads(spark, sf_dir).where(
        (F.col("type") == "order") & F.col("event_time").isNotNull())
    assert per_tier.agg(F.sum("order_count")).first()[0] == kept.count()


def test_every_top_earner_is_among_the_ranked_ties(spark, sf_dir):
    top = shoppers.top_earners(spark, sf_dir).select("city", "name", "salary")
    ties = shoppers.top_earners_with_ties(spark, sf_dir).select("city", "name", "salary")
    assert top.join(ties, [top.city.eqNullSafe(ties.city), top.name.eqNullSafe(ties.name),
                           top.salary.eqNullSafe(ties.salary)], "left_anti").count() == 0


def test_attributed_clicks_never_exceed_clicks(spark, sf_dir):
    through = ads.ad_click_through(spark, sf_dir)
    assert through.where(F.col("attributed_clicks") > F.col("clicks")).count() == 0
    assert through.agg(F.sum("attributed_clicks")).first()[0] > 0


def test_key_totals_add_up_to_the_lookup(spark, sf_dir):
    totals = skew.skewed_key_totals(spark, sf_dir)
    joined = skew.skewed_lookup(spark, sf_dir)
    assert totals.agg(F.sum("row_count")).first()[0] == joined.count()


def test_revenue_totals_add_up_to_all_timed_amounts(spark, sf_dir):
    revenue = orders.batch_city_revenue(spark, sf_dir)
    decoded = orders.decode_order_payloads(spark, sf_dir).where(F.col("event_time").isNotNull())
    total = revenue.agg(F.sum(F.col("total_gmv").cast("decimal(30,8)"))).first()[0]
    want = decoded.agg(F.sum(F.col("amount").cast("decimal(30,8)"))).first()[0]
    assert abs(float(total) - float(want)) < 1e-6
