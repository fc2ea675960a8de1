"""Start any job by name: ``python -m shopflow --job NAME [--base-dir DIR] [--param k=v ...]``.

Parameters default to each job's own defaults; ``--param`` overrides them one by one,
with values parsed as Python literals when possible (``k=3``, ``tiers=('VIP',)``) and kept
as text otherwise. Batch jobs print a preview of their result; streaming jobs run until
stopped when given a live source (``bootstrap_servers``, ``lines_dir`` or ``live=True``),
or replay the archived tables under ``--base-dir`` and stop.
"""

from __future__ import annotations

import argparse
import ast
import inspect
import logging
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans import ads, order_reports, orders, sessions, shoppers, skew, ticks, visits, words
from shopflow.session import build_session
from shopflow.streaming import ads as ad_streams
from shopflow.streaming import orders as order_streams
from shopflow.streaming import ticks as tick_streams
from shopflow.streaming import visits as visit_streams
from shopflow.streaming import words as word_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    # batch
    "scaled_evens": ticks.scaled_evens,
    "tick_error_totals": ticks.tick_error_totals,
    "preview_ticks": ticks.preview_ticks,
    "bucket_counts": ticks.bucket_counts,
    "word_frequencies": words.word_frequencies,
    "adults_per_city": shoppers.adults_per_city,
    "city_stats_etl": shoppers.city_stats_etl,
    "load_shoppers_csv": shoppers.load_shoppers_csv,
    "top_earners": shoppers.top_earners,
    "top_earners_with_ties": shoppers.top_earners_with_ties,
    "masked_shopper_names": shoppers.masked_shopper_names,
    "flatten_session_actions": sessions.flatten_session_actions,
    "session_action_counts": sessions.session_action_counts,
    "skewed_lookup": skew.skewed_lookup,
    "skewed_key_totals": skew.skewed_key_totals,
    "skewed_lookup_sort_merge": skew.skewed_lookup_sort_merge,
    "skewed_lookup_salted": skew.skewed_lookup_salted,
    "decode_order_payloads": orders.decode_order_payloads,
    "batch_city_revenue": orders.batch_city_revenue,
    "late_order_records": orders.late_order_records,
    "publish_order_events": orders.publish_order_events,
    "order_feed_validation": orders.order_feed_validation,
    "vip_revenue_per_minute": orders.vip_revenue_per_minute,
    "decode_ad_events": ads.decode_ad_events,
    "ad_click_through": ads.ad_click_through,
    "ad_format_performance": ads.ad_format_performance,
    "session_funnel": sessions.session_funnel,
    "account_usage": sessions.account_usage,
    "order_ledger": orders.order_ledger,
    "tier_order_share": order_reports.tier_order_share,
    "order_value_cube": order_reports.order_value_cube,
    "order_cohorts": order_reports.order_cohorts,
    "city_revenue_trend": order_reports.city_revenue_trend,
    "shopper_profiles": order_reports.shopper_profiles,
    "user_visits": visits.user_visits,
    "weekly_active_users": visits.weekly_active_users,
    # streaming
    "stream_word_frequencies": word_streams.stream_word_frequencies,
    "stream_city_revenue": order_streams.stream_city_revenue,
    "stream_city_revenue_complete": order_streams.stream_city_revenue_complete,
    "stream_city_revenue_append": order_streams.stream_city_revenue_append,
    "stream_vip_orders": order_streams.stream_vip_orders,
    "enrich_orders_with_tiers": order_streams.enrich_orders_with_tiers,
    "archive_order_events": order_streams.archive_order_events,
    "stream_ad_attribution": ad_streams.stream_ad_attribution,
    "stream_order_dedup": order_streams.stream_order_dedup,
    "stream_late_orders": order_streams.stream_late_orders,
    "stream_unclicked_views": ad_streams.stream_unclicked_views,
    "stream_user_visits": visit_streams.stream_user_visits,
    "stream_error_monitor": tick_streams.stream_error_monitor,
    "stream_batch_delivery": tick_streams.stream_batch_delivery,
    "ticks_to_jdbc_table": tick_streams.ticks_to_jdbc_table,
}


def parse_value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        key, sep, value = pair.partition("=")
        if not sep:
            raise SystemExit(f"--param expects key=value, got {pair!r}")
        params[key.strip().replace("-", "_")] = parse_value(value)
    return params


def run_job(spark: SparkSession, name: str, base_dir: str | None = None, **params) -> DataFrame:
    """Run job ``name`` with its defaults, overridden by ``params``."""
    if name not in JOBS:
        raise SystemExit(f"unknown job {name!r}; known jobs: {', '.join(sorted(JOBS))}")
    job = JOBS[name]
    accepted = inspect.signature(job).parameters
    unknown = set(params) - set(accepted)
    if unknown:
        raise SystemExit(f"job {name!r} has no parameter(s) {sorted(unknown)}")
    if "base_dir" in accepted and base_dir is not None:
        params["base_dir"] = base_dir
    missing = [p.name for p in list(accepted.values())[1:]
               if p.default is inspect.Parameter.empty and p.name not in params]
    if missing:
        raise SystemExit(f"job {name!r} needs --param {'=... --param '.join(missing)}=...")
    return job(spark, **params)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopflow", description="Run a shopflow job by name.")
    parser.add_argument("--job", help="job name")
    parser.add_argument("--list", action="store_true", help="list the jobs and their parameters")
    parser.add_argument("--base-dir", help="folder holding the input tables")
    parser.add_argument("--param", action="append", default=[], help="key=value override")
    parser.add_argument("--show", type=int, default=20, help="rows of the result to print")
    parser.add_argument("--master", help="Spark master when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, job in sorted(JOBS.items()):
            params = list(inspect.signature(job).parameters.values())[1:]
            print(name, " ".join(str(p) for p in params))
        return 0
    logging.basicConfig(level=logging.WARNING, format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("shopflow").setLevel(logging.INFO)
    spark = build_session(f"shopflow-{args.job}", args.master)
    result = run_job(spark, args.job, args.base_dir, **parse_params(args.param))
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
