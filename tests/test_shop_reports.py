"""Reports over ads, sessions and orders on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
import random

from shopflow.plans import ads, orders, sessions
from shopflow.session import fresh_dir
from shopflow.sources.records import KAFKA_RECORD_SCHEMA
from shopflow.sources.tables import BROWSE_SESSIONS_SCHEMA, SESSION_STARTS_SCHEMA

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 23, 58, tzinfo=UTC)
AD_EVENTS = "partition int, offset long, broker_time timestamp, ad_id string, ad_type string, event_time timestamp"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def test_clicks_are_credited_to_the_last_view_only(spark):
    """Made-up views and clicks in four minutes around midnight, with many ties."""
    draw = random.Random(2)
    views = [(draw.randrange(3), i, at(draw.randrange(5)), draw.choice(["a", "b", None]),
              draw.choice(["video", "native", None]), at(20 * draw.randrange(12))) for i in range(80)]
    clicks = [(0, i, at(0), draw.choice(["a", "b", None]), None, draw.choice([None, at(10 * draw.randrange(30))]))
              for i in range(60)]
    expected = {}
    for _, _, _, ad_id, ad_type, time in views:
        if ad_id:
            expected.setdefault((time.date(), ad_type), [0, 0])[0] += 1
    for *_, ad_id, _, time in clicks:
        seen = [(v[5], v[2], v[0], v[1], v[4]) for v in views
                if ad_id and time and v[3] == ad_id and v[5] <= time <= v[5] + dt.timedelta(minutes=1)]
        if seen:
            last = max(seen, key=lambda v: v[:4])
            expected[last[0].date(), last[4]][1] += 1
    tables = [spark.createDataFrame(rows, AD_EVENTS) for rows in (views, clicks)]
    found = ads.format_performance(*tables).collect()
    assert {(row.day, row.ad_type): [row.views, row.clicks] for row in found} == expected
    assert all(row.click_rate == row.clicks / row.views for row in found)
    through = ads.click_through(*(table.where("event_time IS NOT NULL") for table in tables)).collect()
    assert sum(row.clicks for row in found) == sum(row.attributed_clicks for row in through)


def test_funnel_steps_must_come_in_order(spark):
    def session(name, types):
        return ("u", name, None if types is None else [("10:00", t) for t in types])

    view, cart, buy = sessions.FUNNEL_STEPS
    rows = [session("s1", [view, "search", cart, view, buy]), session("s2", [cart, view, buy, cart]),
            session("s3", [buy, cart]), session("s4", None), session("s5", []), session("s6", ["View", None, cart]),
            session("s7", [view, cart, buy])]
    starts = [(f"s{i}", at(0)) for i in range(1, 6)] + [("s6", None), ("s9", at(0))]
    days = sessions.session_days(spark.createDataFrame(rows + rows[:2], BROWSE_SESSIONS_SCHEMA),
                                 spark.createDataFrame(starts, SESSION_STARTS_SCHEMA))
    monday = T0.date()
    assert {row.session_id: (row.reached, row.day) for row in days.collect()} == {
        "s1": (3, monday), "s2": (2, monday), "s3": (0, monday), "s4": (0, monday), "s5": (0, monday),
        "s6": (0, None), "s7": (3, None)}


def test_every_record_is_in_the_ledger_or_the_quarantine(spark):
    order = {"type": "order", "order_id": "o1", "amount": 5.0, "timestamp": "2026-03-02 10:00:00"}
    values = [json.dumps(v) for v in (
        order, {**order, "note": "sent again"}, {**order, "city": None}, {**order, "city": "Ulm"}, {**order, "amount": "5"},
        {**order, "timestamp": "03/02/2026 10:00"}, {**order, "order_id": None})] + ["", "{", None]
    rows = [(None, None if v is None else v.encode(), "order_events", 0, i, at(-i), 0) for i, v in enumerate(values)]
    quarantine = fresh_dir(spark, "t-quarantine")
    for _ in range(2):  # a second run replaces the tables of the first
        ledger = orders.write_ledger(spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA),
                                     fresh_dir(spark, "t-ledger"), quarantine).collect()
        assert {row.city: (row.copies, row.first_seen) for row in ledger} == {
            None: (3, at(-2).replace(tzinfo=None)), "Ulm": (1, at(-3).replace(tzinfo=None))}
        rejected = spark.read.parquet(quarantine).collect()
        assert {row.offset: row.value for row in rejected} == {i: rows[i][1] for i in range(4, len(rows))}
