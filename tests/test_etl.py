"""CSV exports, the Parquet ETL jobs and the launcher."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from compare import assert_same_rows
from shopflow import launcher
from shopflow.plans import shoppers
from shopflow.session import fresh_dir
from shopflow.sinks.files import replace_table
from shopflow.sources.csv import write_csv
from shopflow.sources.tables import SHOPPERS_SCHEMA, read_table


def export(spark, base_dir):
    path = fresh_dir(spark, "t-export")
    write_csv(read_table(spark, base_dir, "shoppers").select("shopper_id", "name", "age", "city", "salary"), path)
    return path


def test_csv_round_trip(spark, odd_dir, odd_duck):
    path = export(spark, odd_dir)
    assert_same_rows(shoppers.load_shoppers_csv(spark, path), odd_duck, shoppers.SHOPPERS_FROM_CSV_SQL)


def test_adults_per_city_new_run_replaces_output(spark, odd_dir, odd_duck):
    path = export(spark, odd_dir)
    output = fresh_dir(spark, "t-adults")
    shoppers.adults_per_city(spark, path, output, older_than=60)
    again = shoppers.adults_per_city(spark, path, output)
    assert_same_rows(again, odd_duck, shoppers.ADULTS_PER_CITY_SQL)
    assert_same_rows(spark.read.parquet(output), odd_duck, shoppers.ADULTS_PER_CITY_SQL)


def test_replaced_tables_are_set_aside_and_may_be_read_for_the_new_one(spark, tmp_path):
    output = str(tmp_path / "table")
    replace_table(spark.range(3), output)
    replace_table(spark.read.parquet(output).selectExpr("id + 10 AS id"), output)
    assert sorted(row.id for row in spark.read.parquet(output).collect()) == [10, 11, 12]
    earlier = [path for path in tmp_path.iterdir() if "-replaced-" in path.name]
    assert len(earlier) == 1
    assert sorted(row.id for row in spark.read.parquet(str(earlier[0])).collect()) == [0, 1, 2]


def test_folders_with_other_contents_are_left_alone(spark, tmp_path):
    output = tmp_path / "table"
    replace_table(spark.range(3), str(output))
    (output / "notes.txt").write_text("kept")
    with pytest.raises(FileExistsError, match="notes"):
        replace_table(spark.range(1), str(output))
    assert (output / "notes.txt").read_text() == "kept"
    assert [path.name for path in tmp_path.iterdir()] == ["table"]


def test_ranking_and_masking_from_the_export(spark, odd_dir):
    """The same jobs read from the CSV export agree with the table, where the export
    turns empty names into NULL (which masks to the same text)."""
    from pyspark.sql import functions as F
    path = export(spark, odd_dir)
    from_csv = shoppers.top_earners(spark, export_path=path)
    from_table = shoppers.top_earners(spark, odd_dir).withColumn(
        "name", F.when(F.col("name") != "", F.col("name")))
    assert from_csv.exceptAll(from_table).count() == 0 and from_table.exceptAll(from_csv).count() == 0
    masked_csv = shoppers.masked_shopper_names(spark, export_path=path)
    masked_table = shoppers.masked_shopper_names(spark, odd_dir)
    assert masked_csv.exceptAll(masked_table).count() == 0


def test_missing_export_fails_loudly(spark):
    with pytest.raises(AnalysisException):
        shoppers.adults_per_city(spark, fresh_dir(spark, "t-missing"))


def test_city_stats(spark, sf_dir):
    stats = shoppers.city_stats_etl(spark, sf_dir)
    raw = read_table(spark, sf_dir, "shoppers")
    assert stats.count() == raw.select("city").distinct().count()
    assert stats.agg({"shoppers": "sum"}).first()[0] == raw.count()


def test_launcher_runs_jobs_with_defaults_and_overrides(spark, small_dir):
    assert launcher.run_job(spark, "top_earners", small_dir, k=1).where("rank > 1").count() == 0
    assert launcher.parse_params(["k=3", "tiers=('VIP',)", "name=abc"]) == {
        "k": 3, "tiers": ("VIP",), "name": "abc"}
    with pytest.raises(SystemExit):
        launcher.run_job(spark, "no_such_job", small_dir)
    with pytest.raises(SystemExit):
        launcher.run_job(spark, "top_earners", small_dir, no_such_param=1)
    with pytest.raises(SystemExit, match="export_path"):
        launcher.run_job(spark, "adults_per_city")


def test_city_codes_stay_text(spark):
    path = fresh_dir(spark, "t-codes")
    write_csv(spark.createDataFrame([(1, "a", 30, "007", 50.0)], SHOPPERS_SCHEMA), path)
    assert [tuple(r) for r in shoppers.adults_per_city(spark, path).collect()] == [("007", 1)]
