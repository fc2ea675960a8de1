"""Operators against brute-force versions, and the plans they produce."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from shopflow.operators.joins import STRATEGIES, lookup_join
from shopflow.operators.ordering import max_before
from shopflow.operators.ranking import top_k_per_group
from shopflow.plans.ads import click_through
from shopflow.plans.skew import key_totals, read_facts, read_labels
from shopflow.session import scoped_conf
from shopflow.sources.tables import spread

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=UTC)
T0_US = int(T0.timestamp()) * 1_000_000


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_max_before_matches_brute_force(spark):
    rng = random.Random(5)
    # Times cluster on a few hot instants and spread over seconds and hours (made-up data).
    rows = []
    for i in range(3000):
        if i % 3 == 0:
            t = T0 + dt.timedelta(seconds=rng.choice([0, 1, 3600]))
        else:
            t = T0 + dt.timedelta(microseconds=rng.randrange(3 * 3600 * 1_000_000))
        v = None if i % 17 == 0 else T0 + dt.timedelta(seconds=rng.randrange(20000))
        rows.append((t, v))
    df = spark.createDataFrame(rows, "t timestamp, v timestamp")
    result = max_before(df, "t", "v").select(F.unix_micros("t").alias("t"),
                                             F.unix_micros("max_before").alias("m"))
    got = {r.t: r.m for r in result.collect()}

    def micros(x):
        return None if x is None else round((x - T0).total_seconds() * 1_000_000) + T0_US

    pairs = [(micros(t), micros(v)) for t, v in rows]
    times = sorted({t for t, _ in pairs})
    assert set(got) == set(times)
    for t in times:
        earlier = [v for s, v in pairs if s < t and v is not None]
        assert got[t] == (max(earlier) if earlier else None), t


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_lookup_strategies_give_same_rows(spark, odd_dir, strategy):
    facts, labels = read_facts(spark, odd_dir), read_labels(spark, odd_dir)
    base = facts.join(labels, "key")
    got = lookup_join(facts, labels, ["key"], "inner", strategy)
    assert got.count() == base.count()
    assert got.exceptAll(base.select(*got.columns)).count() == 0


def test_lookup_plans(spark, sf_dir):
    facts, labels = read_facts(spark, sf_dir), read_labels(spark, sf_dir)
    assert "BroadcastHashJoin" in plan_text(lookup_join(facts, labels, ["key"], strategy="broadcast"))
    assert "SortMergeJoin" in plan_text(lookup_join(facts, labels, ["key"], strategy="merge"))
    over_budget = lookup_join(facts, labels, ["key"], strategy="broadcast", max_broadcast_bytes=10)
    assert "BroadcastHashJoin" not in plan_text(over_budget)


def test_bucketed_lookup_is_not_shuffled(spark, sf_dir):
    facts, labels = read_facts(spark, sf_dir), read_labels(spark, sf_dir)
    no_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    with scoped_conf(spark, no_broadcast):
        joined = lookup_join(facts, labels, ["key"], strategy="bucketed")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "Bucketed: true" in plan
        assert plan.count("Exchange hashpartitioning") == 1
        assert joined.count() == facts.join(labels, "key").count()


def test_left_lookup_keeps_unmatched(spark, odd_dir):
    facts, labels = read_facts(spark, odd_dir), read_labels(spark, odd_dir)
    for strategy in STRATEGIES:
        assert lookup_join(facts, labels, ["key"], "left", strategy).count() == facts.count()


def test_key_totals_preaggregates_before_join(spark, odd_dir):
    facts, labels = read_facts(spark, odd_dir), read_labels(spark, odd_dir)
    got = key_totals(facts, labels)
    want = facts.join(labels, "key").groupBy("key", "label").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("value").alias("value_sum"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_top_k_uses_group_limit(spark, sf_dir):
    shoppers = spark.read.parquet(f"{sf_dir}/shoppers.parquet")
    ranked = top_k_per_group(shoppers, ["city"], [F.col("salary").desc_nulls_last(), F.col("shopper_id")], 2)
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    assert ranked.groupBy("city").count().where("count > 2").count() == 0


def _events(spark, views, clicks):
    v = spark.createDataFrame(views, "ad_id string, event_time timestamp")
    c = spark.createDataFrame(clicks, "ad_id string, event_time timestamp")
    return v, c


def test_click_through_boundaries(spark):
    def at(h, m, s):
        return dt.datetime(2026, 3, 2, h, m, s, tzinfo=UTC)

    views = [("a", at(10, 0, 0)), ("a", at(10, 0, 30)), ("b", at(10, 0, 0)), ("b", None)]
    clicks = [("a", at(9, 59, 59)), ("a", at(10, 0, 0)), ("a", at(10, 1, 0)), ("a", at(10, 1, 1)),
              ("z", at(10, 0, 0)), ("a", None)]
    got = {r.ad_id: (r.views, r.clicks, r.attributed_clicks)
           for r in click_through(*_events(spark, views, clicks)).collect()}
    assert got == {"a": (2, 5, 3), "b": (2, 0, 0), "z": (0, 1, 0)}


def test_click_through_matches_brute_force(spark):
    rng = random.Random(11)
    ads = ["hot", "warm", "cold", "x"]
    views, clicks = [], []
    for _ in range(600):
        views.append((rng.choice(ads), T0 + dt.timedelta(seconds=rng.randrange(900))))
    for _ in range(300):
        clicks.append((rng.choice(ads), T0 + dt.timedelta(seconds=rng.randrange(900))))
    got = {r.ad_id: r.attributed_clicks for r in click_through(*_events(spark, views, clicks)).collect()}
    for ad in ads:
        vs = [t for a, t in views if a == ad]
        want = sum(1 for a, c in clicks if a == ad
                   and any(v <= c <= v + dt.timedelta(minutes=1) for v in vs))
        assert got.get(ad, 0) == want


def test_sort_merge_lookup_splits_the_dominant_key(spark, sf_dir):
    """With skew thresholds scaled down to the test data, adaptive execution splits the
    partition of the dominant key, and the rows stay the same. Splitting works on map
    outputs, so the one-file test table is first spread over several tasks, as a table
    stored in many files already is."""
    facts, labels = spread(read_facts(spark, sf_dir), 4), read_labels(spark, sf_dir)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with scoped_conf(spark, settings):
        joined = lookup_join(facts, labels, ["key"], strategy="merge")
        rows = len(joined.collect())
        final_plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin(skew=true)" in final_plan
    assert rows == facts.join(labels, "key").count()


def test_salted_lookup_is_a_shuffled_join_on_the_salt(spark):
    from shopflow.operators.joins import lookup_join
    facts, labels = spark.range(10).withColumnRenamed("id", "key"), spark.range(3).withColumnRenamed("id", "key")
    joined = lookup_join(facts, labels, ["key"], strategy="salted", salt_buckets=4)
    assert "SortMergeJoin" in joined._jdf.queryExecution().toString() and joined.count() == 3
