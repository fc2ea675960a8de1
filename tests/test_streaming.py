"""Streaming jobs: late data, interval bounds, restarts, idempotent delivery, metrics."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F
from shopflow.plans import ticks as tick_jobs
from shopflow.plans import words as word_jobs
from shopflow.plans.ads import decode_clicks, decode_views
from shopflow.session import fresh_dir
from shopflow.sources.records import AD_CLICK_TOPIC, AD_VIEW_TOPIC, KAFKA_RECORD_SCHEMA, read_archived_topic
from shopflow.streaming import ads as ad_streams
from shopflow.streaming import ticks as tick_streams
from shopflow.streaming import words as word_streams
from shopflow.streaming.metrics import RunningTotals

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 0, 0, tzinfo=UTC)


def feed(spark, batches, topic="order_events"):
    """Kafka-shaped records; batch b arrives b hours after the first (made up for the test)."""
    rows, offset = [], 0
    for b, payloads in enumerate(batches):
        for i, payload in enumerate(payloads):
            broker = T0 + dt.timedelta(hours=b, seconds=i)
            rows.append((None, json.dumps(payload).encode(), topic, 0, offset, broker, 0))
            offset += 1
    return spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA)


def order(t, amount, city="c1"):
    return {"order_id": f"o-{t}-{amount}", "city": city, "amount": amount, "timestamp": f"2026-03-02 {t}"}


def rows_of(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def attribution_pairs(views: DataFrame, clicks: DataFrame, within_minutes: int = 1) -> DataFrame:
    """Every view/click pair of the same ad with view_time <= click_time <= view_time +
    ``within_minutes`` (batch form of the streaming interval join)."""
    v = views.where(F.col("ad_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "ad_id", F.col("event_time").alias("view_time"))
    c = clicks.where(F.col("ad_id").isNotNull() & F.col("event_time").isNotNull()).select(
        F.col("ad_id").alias("click_ad_id"), F.col("event_time").alias("click_time"))
    condition = ((F.col("ad_id") == F.col("click_ad_id"))
                 & (F.col("click_time") >= F.col("view_time"))
                 & (F.col("click_time") <= F.col("view_time") + F.expr(f"INTERVAL {int(within_minutes)} MINUTES")))
    return v.join(c, condition, "inner").select("ad_id", "view_time", "click_time")


def hourly_cuts(slices):
    """Slice ends that put each batch of ``feed`` in a slice of its own."""
    return [int((T0 + dt.timedelta(hours=b, minutes=30)).timestamp() * 1e6) for b in range(slices - 1)]


LATE_SCENARIO = [
    [order("10:00:10", 10), order("10:00:50", 5)],
    [order("10:10:30", 1)],
    [order("10:00:20", 100)],
    [order("10:00:30", 1000), order("10:05:10", 7), order("10:10:40", 2)],
]


def minute(h, m):
    return dt.datetime(2026, 3, 2, h, m)


def test_attribution_stream_is_sub_multiset_of_pairs(spark, small_dir):
    streamed = ad_streams.stream_ad_attribution(spark, small_dir, slices=3)
    views = decode_views(read_archived_topic(spark, small_dir, AD_VIEW_TOPIC))
    clicks = decode_clicks(read_archived_topic(spark, small_dir, AD_CLICK_TOPIC))
    pairs = attribution_pairs(views, clicks)
    assert streamed.exceptAll(pairs).count() == 0


def test_attribution_in_one_batch_gives_every_pair_once(spark, odd_dir):
    """With one micro-batch nothing is late, so the salted join must return the full
    pair set exactly, repeated records forming separate pairs."""
    streamed = ad_streams.stream_ad_attribution(spark, odd_dir, slices=1, salt_buckets=3)
    # Every ad of the small table draws a hundredth of the views or more, so pairs are salted.
    assert ad_streams.frequent_ads(read_archived_topic(spark, odd_dir, AD_VIEW_TOPIC))
    views = decode_views(read_archived_topic(spark, odd_dir, AD_VIEW_TOPIC))
    clicks = decode_clicks(read_archived_topic(spark, odd_dir, AD_CLICK_TOPIC))
    pairs = attribution_pairs(views, clicks)
    assert streamed.count() == pairs.count() > 0
    assert streamed.exceptAll(pairs).count() == 0 and pairs.exceptAll(streamed).count() == 0


@pytest.mark.parametrize("within", ["1 minute", "90 seconds", "0 seconds"])
def test_views_only_meet_clicks_of_about_the_same_time(spark, within):
    """The join finds every pair, but its keys keep events of other times apart."""
    def events(kind, seconds):
        return [[{"type": kind, "ad_id": "a", "timestamp": str(dt.datetime(2026, 3, 2, 10) + dt.timedelta(seconds=s))}
                 for s in seconds]]

    views = feed(spark, events("ad_view", range(0, 3600, 20)), AD_VIEW_TOPIC)
    clicks = feed(spark, events("ad_click", range(0, 3600, 30)), AD_CLICK_TOPIC)
    joined = ad_streams.join_clicks(views, clicks, within=within)
    length = {"1 minute": 60, "90 seconds": 90, "0 seconds": 0}[within]
    assert joined.count() == sum(0 <= c - v <= length for v in range(0, 3600, 20) for c in range(0, 3600, 30))
    keys = re.search(r"Join \[([^]]*)\]", joined._jdf.queryExecution().executedPlan().toString()).group(1)
    assert "view_span" in keys
    # The ad has all views, but never a tenth of them in one span.
    assert ad_streams.frequent_ads(views, 0.1) == ["a"]
    assert ad_streams.frequent_ads(views, 0.1, within) == []


def test_stream_word_counts_equal_batch(spark, odd_dir):
    streamed = word_streams.stream_word_frequencies(spark, odd_dir, slices=6)
    batch = word_jobs.word_frequencies(spark, odd_dir)
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_monitor_totals_and_pass_through(spark, small_dir):
    totals = RunningTotals(tick_streams.METRICS_NAME)
    out = tick_streams.stream_error_monitor(spark, small_dir, slices=3, totals=totals)
    ticks = tick_jobs.read_ticks(spark, small_dir)
    want = tick_jobs.tick_error_totals(spark, small_dir).first()
    assert totals.totals() == {"total": want.total, "error": want.error}
    assert out.count() == ticks.count()
    assert out.where(F.col("processed_val") != F.col("value").cast("string")).count() == 0
    # The newest batch reported twice (as after a failure) counts once.
    newest = max(totals.per_batch)
    totals.record(newest, totals.per_batch[newest])
    assert totals.totals()["total"] == want.total


def test_monitor_totals_survive_a_restart(spark, small_dir):
    """A second run on the same checkpoint and output, in a fresh totals object (as in a
    new process), continues the totals instead of starting from zero."""
    output, checkpoint = fresh_dir(spark, "t-mon"), fresh_dir(spark, "t-mon-ck")
    first = RunningTotals(tick_streams.METRICS_NAME)
    tick_streams.stream_error_monitor(spark, live=True, rows_per_batch=5, output=output,
                                      checkpoint=checkpoint, totals=first,
                                      trigger_interval="1 second", timeout_seconds=4)
    second = RunningTotals(tick_streams.METRICS_NAME)
    out = tick_streams.stream_error_monitor(spark, live=True, rows_per_batch=5, output=output,
                                            checkpoint=checkpoint, totals=second,
                                            trigger_interval="1 second", timeout_seconds=4)
    rows = out.count()
    assert second.totals()["total"] == rows > first.totals()["total"] > 0
    assert sorted(r.value for r in out.collect()) == list(range(rows))


def test_running_totals_fold_old_batches_and_ignore_repeats():
    totals = RunningTotals("m")
    for batch_id in range(10):
        totals.record(batch_id, {"total": 2, "error": 1})
    totals.record(9, {"total": 2, "error": 1})      # the newest batch, run again
    totals.record(3, {"total": 2, "error": 1})      # long folded; ignored
    assert totals.totals() == {"total": 20, "error": 10}
    assert len(totals.per_batch) <= RunningTotals.KEEP_BATCHES


def test_live_monitor_totals_match_its_output(spark):
    totals = RunningTotals(tick_streams.METRICS_NAME)
    out = tick_streams.stream_error_monitor(spark, live=True, rows_per_batch=9, totals=totals,
                                            trigger_interval="1 second", timeout_seconds=6)
    rows = out.count()
    errors = out.where(F.pmod("value", F.lit(3)) == 0).count()
    assert rows > 0 and totals.totals() == {"total": rows, "error": errors}


def test_live_word_counts_from_a_text_folder(spark, tmp_path):
    # Lines made up for the test, including empty and space-edged lines.
    lines = ["red fish", "blue  fish ", "", "Red fish,", "\tred"]
    (tmp_path / "a.txt").write_text("\n".join(lines[:3]) + "\n", encoding="utf-8")
    (tmp_path / "b.txt").write_text("\n".join(lines[3:]) + "\n", encoding="utf-8")
    counts = word_streams.stream_word_frequencies(spark, lines_dir=str(tmp_path),
                                                  trigger_interval="1 second", timeout_seconds=10,
                                                  max_files_per_trigger=1)
    want = {}
    for line in lines:
        for word in line.split(" "):
            want[word] = want.get(word, 0) + 1
    assert {r.word: r["count"] for r in counts.collect()} == want


def test_unclicked_views_match_an_anti_join(spark, small_dir):
    """In one slice nothing is late, so every view that the watermark has passed is listed."""
    found = ad_streams.stream_unclicked_views(spark, small_dir, slices=1)
    views = decode_views(read_archived_topic(spark, small_dir, AD_VIEW_TOPIC)).where("ad_id IS NOT NULL AND event_time IS NOT NULL")
    clicks = decode_clicks(read_archived_topic(spark, small_dir, AD_CLICK_TOPIC))
    c = clicks.select(F.col("ad_id").alias("c_ad"), F.col("event_time").alias("c_time"))
    answered = (F.col("ad_id") == F.col("c_ad")) & F.col("c_time").between(
        F.col("event_time"), F.col("event_time") + F.expr("INTERVAL 1 MINUTE"))
    passed = min(views.agg(F.max("event_time")).first()[0], clicks.agg(F.max("event_time")).first()[0]) - dt.timedelta(minutes=2)
    expected = {(row.partition, row.offset): row.event_time for row in views.join(c, answered, "left_anti").collect()}
    rows = found.collect()
    places = {(row.partition, row.offset) for row in rows}
    assert len(places) == len(rows)
    assert {place for place, time in expected.items() if time < passed} <= places <= set(expected)
