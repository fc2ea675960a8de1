"""Visits, active users and shared accounts against brute force on made-up events."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shopflow.plans import sessions, visits
from shopflow.sources.tables import BROWSE_SESSIONS_SCHEMA, SESSION_STARTS_SCHEMA
from shopflow.streaming.visits import stream_user_visits

T0 = dt.datetime(2026, 3, 2)
EVENTS = "ts timestamp_ntz, user_id long, value double"


def test_a_visit_lasts_until_more_than_the_gap_passes(spark):
    hour = dt.timedelta(hours=1)
    times = [T0, T0 + 8 * hour, T0 + 16 * hour, T0 + 24 * hour + dt.timedelta(microseconds=1), None]
    rows = [(t, user, value) for t in times for user, value in ((1, 0.1), (2, None), (None, 5.0))]
    found = visits.visits(spark.createDataFrame(rows, EVENTS)).collect()
    assert {(r.user_id, r.visit_start, r.visit_end, r.event_count, r.total_value) for r in found} == {
        (1, times[0], times[2], 3, 0.3), (1, times[3], times[3], 1, 0.1),
        (2, times[0], times[2], 3, None), (2, times[3], times[3], 1, None)}


def test_streamed_visits_are_those_of_the_batch_that_have_ended(spark, odd_dir):
    batch = visits.user_visits(spark, odd_dir).collect()
    streamed = stream_user_visits(spark, odd_dir, slices=5).collect()
    latest = max(row.visit_end for row in batch)
    ended = {tuple(row) for row in batch if row.visit_end < latest - dt.timedelta(hours=9, minutes=1)}
    assert ended <= {tuple(row) for row in streamed} <= {tuple(row) for row in batch}
    assert len(streamed) == len({tuple(row) for row in streamed})


def test_any_days_are_answered_from_the_stored_summaries(spark):
    """The error is 5 % of the users and 3 % of the ranks at most."""
    draw = random.Random(5)
    rows = [(T0 + dt.timedelta(days=draw.choice([0, 1, 2, 5, 20]), seconds=draw.randrange(86_400)),
             draw.choice([None, draw.randrange(3000)]), draw.choice([None, draw.lognormvariate(2, 1)])) for _ in range(20_000)]
    summaries = visits.daily_summaries(spark.createDataFrame([*rows, (None, 1, 1.0)], EVENTS)).persist()

    def check(found, kept):
        users = len({user for _, user, _ in kept if user is not None})
        assert found.event_count == len(kept)
        assert abs(found.active_users - users) <= max(2, 0.05 * users)
        values = [value for *_, value in kept if value is not None]
        for share, value in ((0.5, found.median_value), (0.95, found.p95_value)):
            assert sum(v < value for v in values) <= (share + 0.03) * len(values)
            assert sum(v <= value for v in values) >= (share - 0.03) * len(values)

    for row in visits.trailing_activity(summaries, days=4).collect():
        check(row, [r for r in rows if dt.timedelta(0) <= row.day - r[0].date() < dt.timedelta(days=4)])
    check(visits.merged_activity(summaries.where(F.col("day") > T0)).first(), [r for r in rows if r[0].date() > T0.date()])
    summaries.unpersist()


def test_days_without_values_or_users(spark):
    found = visits.trailing_activity(visits.daily_summaries(spark.createDataFrame([(T0, None, None)], EVENTS))).collect()
    assert [tuple(row) for row in found] == [(T0.date(), 1, 0, None, None)]


def minutes_open(start, times):
    """The first minute and the last one of a session, both counted from T0."""
    begin = end = int((start - T0).total_seconds() // 60)
    for time in times or []:
        if time in ("10:61", "7:00", "", None):
            continue
        wanted = int(time[:2]) * 60 + int(time[3:])
        while end % 1440 != wanted:
            end += 1
    return begin, end


@pytest.mark.parametrize("days", [1, 3])
def test_shared_accounts_match_a_count_of_all_pairs(spark, days):
    draw = random.Random(days)
    rows, starts = [], []
    for i in range(120):
        times = [draw.choice([f"{draw.randrange(24):02}:{draw.randrange(60):02}", "10:61", "7:00", "", None])
                 for _ in range(draw.randrange(4))]
        rows.append((draw.choice(["a", "b", "c"]), f"s{i}", draw.choice([None, [(t, "view") for t in times]])))
        starts.append((f"s{i}", draw.choice([None, T0 + dt.timedelta(seconds=draw.randrange(days * 86_400))])))
    spans = {}
    for (user, _, actions), (_, start) in zip(rows, starts, strict=True):
        if start:
            spans.setdefault(user, []).append(minutes_open(start, actions and [time for time, _ in actions]))
    expected = {}
    for user, own in spans.items():
        use = [m for begin, end in own for m in range(begin, end + 1)]
        pairs = sum(a[0] <= b[1] and b[0] <= a[1] for i, a in enumerate(own) for b in own[:i])
        expected[user] = (len(own), len(set(use)), pairs, max(map(use.count, set(use))))
    found = sessions.overlapping_use(spark.createDataFrame(rows + rows[:9], BROWSE_SESSIONS_SCHEMA),
                                     spark.createDataFrame(starts, SESSION_STARTS_SCHEMA)).collect()
    assert {row.user_id: tuple(row)[1:] for row in found} == expected
