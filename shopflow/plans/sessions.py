"""Batch jobs over nested browse sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators.nested import action_type_counts, flatten_actions, steps_reached
from shopflow.operators.windows import utc_day
from shopflow.sources.tables import BROWSE_SESSIONS_SCHEMA, SESSION_STARTS_SCHEMA, read_table

FUNNEL_STEPS = ("view", "add_to_cart", "buy")

FLATTEN_SESSION_ACTIONS_SQL = """
SELECT user_id, session_id, a.time AS action_time, a.type AS action_type
FROM (SELECT user_id, session_id, unnest(actions) AS a FROM browse_sessions)
"""

SESSION_ACTION_COUNTS_SQL = """
SELECT a.type AS action_type, count(*) AS count
FROM (SELECT unnest(actions) AS a FROM browse_sessions) GROUP BY a.type
"""

# The first place of each step after the one before it, per session and then per day.
SESSION_FUNNEL_SQL = """
WITH actions AS (SELECT session_id, unnest(actions).type AS type, generate_subscripts(actions, 1) AS i
                 FROM (SELECT DISTINCT session_id, actions FROM browse_sessions)),
viewed AS (SELECT session_id, min(i) AS i FROM actions WHERE type = 'view' GROUP BY session_id),
carted AS (SELECT a.session_id, min(a.i) AS i FROM actions a JOIN viewed v ON a.session_id = v.session_id AND a.i > v.i
           WHERE a.type = 'add_to_cart' GROUP BY a.session_id),
bought AS (SELECT DISTINCT a.session_id FROM actions a JOIN carted c ON a.session_id = c.session_id AND a.i > c.i
           WHERE a.type = 'buy')
SELECT CAST(timezone('UTC', t.started_at) AS DATE) AS day, count(*) AS sessions, count(v.session_id) AS viewed,
       count(c.session_id) AS carted, count(b.session_id) AS bought
FROM (SELECT DISTINCT session_id FROM browse_sessions) s LEFT JOIN session_starts t USING (session_id)
LEFT JOIN viewed v USING (session_id) LEFT JOIN carted c USING (session_id) LEFT JOIN bought b USING (session_id)
GROUP BY 1
"""

# Every minute in which a session is open, for all pairs and totals of a user.
ACCOUNT_USAGE_SQL = """
WITH RECURSIVE s AS (SELECT b.user_id, b.session_id, date_trunc('minute', timezone('UTC', t.started_at)) AS begins,
              list_transform(list_filter(coalesce([a.time FOR a IN b.actions], []),
                lambda x: regexp_full_match(coalesce(x, ''), '([01][0-9]|2[0-3]):[0-5][0-9]')),
                lambda x: CAST(x[1:2] AS INTEGER) * 60 + CAST(x[4:5] AS INTEGER)) AS times
       FROM (SELECT DISTINCT user_id, session_id, actions FROM browse_sessions) b
       JOIN session_starts t USING (session_id) WHERE t.started_at IS NOT NULL),
walk AS (SELECT user_id, session_id, begins, begins AS ends, times FROM s
         UNION ALL
         SELECT user_id, session_id, begins, ends + to_minutes(
                  (times[1] - (hour(ends) * 60 + minute(ends)) + 1440) % 1440), times[2:] FROM walk WHERE len(times) > 0),
spans AS (SELECT user_id, session_id, begins, ends FROM walk WHERE len(times) = 0),
minutes AS (SELECT user_id, unnest(generate_series(begins, ends, INTERVAL 1 MINUTE)) AS m FROM spans),
busy AS (SELECT user_id, m, count(*) AS open FROM minutes GROUP BY user_id, m),
pairs AS (SELECT a.user_id, count(*) AS n FROM spans a JOIN spans b
          ON a.user_id = b.user_id AND a.session_id < b.session_id AND a.begins <= b.ends AND b.begins <= a.ends GROUP BY a.user_id)
SELECT user_id, (SELECT count(*) FROM spans WHERE spans.user_id = busy.user_id) AS sessions, count(*) AS open_minutes,
       coalesce((SELECT n FROM pairs WHERE pairs.user_id = busy.user_id), 0) AS "overlaps", max(open) AS most_open
FROM busy GROUP BY user_id
"""

DAY_MINUTES = 1440


def read_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "browse_sessions", BROWSE_SESSIONS_SCHEMA)


def flatten_session_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per action of every session (user_id, session_id, action_time, action_type)."""
    return flatten_actions(read_sessions(spark, base_dir))


def session_action_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actions per action type over all sessions."""
    return action_type_counts(read_sessions(spark, base_dir))


def session_days(sessions: DataFrame, starts: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """One row per session_id: how many ``steps`` it takes in their order, and its UTC day,
    NULL where ``starts`` doesn't date it. Repeated rows of a session count once."""
    reached = sessions.select("session_id", steps_reached(F.col("actions.type"), steps).alias("reached"))
    # Copies are merged after the fold, so the shuffle carries one number instead of the actions.
    return (reached.groupBy("session_id").agg(F.max("reached").alias("reached"))
            .join(starts.select("session_id", utc_day(F.col("started_at")).alias("day")), "session_id", "left"))


def session_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, how many browse sessions view a product, then put one in the cart, then buy."""
    days = session_days(read_sessions(spark, base_dir), read_table(spark, base_dir, "session_starts", SESSION_STARTS_SCHEMA))

    def at_least(step: int) -> Column:
        return F.count_if(F.col("reached") >= step)

    return days.groupBy("day").agg(F.count(F.lit(1)).alias("sessions"), at_least(1).alias("viewed"),
                                   at_least(2).alias("carted"), at_least(3).alias("bought"))


def open_minutes(times: Column, start: Column) -> Column:
    """How many minutes after ``start`` (a minute of the day) the last of ``times`` comes.

    ``times`` are times of day as ``HH:mm``, each the next such time at or after the one
    before it. NULL and other texts are skipped.
    """
    def later(state: Column, time: Column) -> Column:
        minute = time.substr(1, 2).cast("int") * 60 + time.substr(4, 2).cast("int")
        passed = F.pmod(minute - state["at"], F.lit(DAY_MINUTES))
        return F.struct(minute.alias("at"), (state["passed"] + passed).alias("passed"))

    known = F.filter(F.coalesce(times, F.array().cast("array<string>")), lambda t: t.rlike(r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"))
    return F.aggregate(known, F.struct(start.cast("int").alias("at"), F.lit(0).alias("passed")), later)["passed"]


def overlapping_use(sessions: DataFrame, starts: DataFrame) -> DataFrame:
    """Per user: ``sessions``, the ``open_minutes`` with any of them, the pairs that share a
    minute (``overlaps``) and the most open at once (``most_open``).

    Nothing is compared in pairs. Sessions are cut at midnight, so every user and day can be
    walked minute by minute: a session overlaps with those still open when it begins, and
    with those that begin in the same minute. A group has a row per minute of a day at most.
    """
    minute = F.floor(F.unix_seconds("started_at") / 60)
    spans = (sessions.select("user_id", "session_id", F.col("actions.time").alias("times"))
             .join(starts.where("started_at IS NOT NULL"), "session_id").withColumn("begin", minute)
             .select("user_id", "session_id", "begin",
                     (F.col("begin") + open_minutes(F.col("times"), F.pmod("begin", F.lit(DAY_MINUTES)))).alias("end"))
             .groupBy("user_id", "session_id").agg(F.min("begin").alias("begin"), F.min("end").alias("end")))
    day = F.floor(F.col("begin") / DAY_MINUTES), F.floor(F.col("end") / DAY_MINUTES)
    midnight = F.col("day") * DAY_MINUTES
    cut = (spans.withColumn("day", F.explode(F.sequence(*day)))
           .withColumn("begins", F.when(F.col("begin") >= midnight, 1).otherwise(0))
           .withColumn("from", F.greatest("begin", midnight))
           .withColumn("until", F.least("end", midnight + DAY_MINUTES - 1) + 1))
    zero = F.lit(0).alias("begins")
    changes = (cut.select("user_id", "day", F.inline(F.array(
        F.struct(F.col("from").alias("minute"), F.lit(1).alias("opened"), F.lit(0).alias("closed"), "begins"),
        F.struct(F.col("until").alias("minute"), F.lit(0).alias("opened"), F.lit(1).alias("closed"), zero))))
        .groupBy("user_id", "day", "minute").agg(*(F.sum(c).alias(c) for c in ("opened", "closed", "begins"))))
    order = Window.partitionBy("user_id", "day").orderBy("minute")
    walked = (changes.withColumn("open", F.sum(F.col("opened") - F.col("closed")).over(order))
              .withColumn("next", F.lead("minute").over(order)))
    before = F.col("open") - F.col("begins")
    return walked.groupBy("user_id").agg(
        F.sum("begins").alias("sessions"),
        F.sum(F.when(F.col("open") > 0, F.col("next") - F.col("minute")).otherwise(0)).alias("open_minutes"),
        F.sum(F.col("begins") * before + F.expr("begins * (begins - 1) div 2")).alias("overlaps"),
        F.max("open").alias("most_open"))


def account_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, time spent browsing and how far sessions overlap, which tells accounts that
    several people share."""
    return overlapping_use(read_sessions(spark, base_dir), read_table(spark, base_dir, "session_starts", SESSION_STARTS_SCHEMA))
