"""Plan shapes: no Python in batch jobs, pruned scans, one JSON parse per record."""

from __future__ import annotations

import inspect

import pytest

from shopflow import launcher
from shopflow.plans import orders, sessions

# Batch jobs that take only (spark, base_dir) with defaults.
BATCH_JOBS = sorted(
    name for name, job in launcher.JOBS.items()
    if job.__module__.startswith("shopflow.plans")
    and list(inspect.signature(job).parameters)[:2] == ["spark", "base_dir"]
    and name not in ("city_stats_etl",))


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_evaluation(spark, small_dir, name):
    plan = executed(launcher.JOBS[name](spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_decode_reads_only_needed_columns(spark, small_dir):
    revenue = orders.batch_city_revenue(spark, small_dir)
    assert "ReadSchema: struct<value:binary>" in formatted(revenue)


def test_action_counts_read_one_nested_field(spark, small_dir):
    counts = sessions.session_action_counts(spark, small_dir)
    assert "ReadSchema: struct<actions:array<struct<type:string>>>" in formatted(counts)


def test_payload_parsed_once_under_window_filters(spark, small_dir):
    for df in (orders.batch_city_revenue(spark, small_dir),
               orders.vip_revenue_per_minute(spark, small_dir)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(") == 1
        assert "jsonObjectKeys" not in plan


def test_spread_only_reshuffles_coarse_inputs(spark):
    from shopflow.sources.tables import spread
    cores = spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, 1, cores * 2)
    assert spread(wide) is wide
    narrow = spark.range(0, 1000, 1, 1)
    spread_out = spread(narrow)
    assert spread_out.rdd.getNumPartitions() == cores
    assert spread_out.count() == 1000
