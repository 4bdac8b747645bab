"""Failed loads, response rows without history, and results under other session time zones."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from tillpoint import runs
from tillpoint.functions.timeparse import parse_shop_time
from tillpoint.sources.tables import new_table_path, overwrite_table, read_table, remove_superseded


def _ids(df):
    return sorted(r[0] for r in df.collect())


def test_a_failed_load_keeps_the_table(spark):
    path = new_table_path(spark, "kept")
    overwrite_table(spark.range(5), path, "kept_rows")
    broken = spark.range(3).withColumn("id", F.when(F.col("id") == 2, F.raise_error(F.lit("bad date")).cast("long"))
                                       .otherwise(F.col("id")))
    with pytest.raises(Exception, match="bad date"):
        overwrite_table(broken, path, "kept_rows")
    assert _ids(read_table(spark, path)) == _ids(spark.newSession().table("kept_rows")) == list(range(5))
    assert overwrite_table(spark.range(7), path, "kept_rows") == 2
    assert _ids(read_table(spark, path)) == _ids(spark.newSession().table("kept_rows")) == list(range(7))
    assert _ids(read_table(spark, path, 1)) == list(range(5))


@pytest.mark.parametrize("stopped_before", ["createDataFrame", "table"])
def test_a_load_stopped_in_any_phase_is_not_seen(spark, monkeypatch, stopped_before):
    """Stop after the rows are written but not logged, and after the log line but before the name moves."""
    path = new_table_path(spark, "stopped")
    overwrite_table(spark.range(5), path, "stopped_rows")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    rows = spark.range(9)
    with monkeypatch.context() as broken:
        broken.setattr(type(spark), stopped_before, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            overwrite_table(rows, path, "stopped_rows")
    assert _ids(read_table(spark, path)) == list(range(5 if stopped_before == "createDataFrame" else 9))
    assert _ids(spark.newSession().table("stopped_rows")) == list(range(5))
    overwrite_table(spark.range(3), path, "stopped_rows")
    assert _ids(read_table(spark, path)) == _ids(spark.newSession().table("stopped_rows")) == [0, 1, 2]


def test_shuffle_files_go_with_the_write_that_made_them(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def large_files():
        files = disk.getAllFiles().mkString("\n").split("\n")
        return {f for f in files if f.endswith(".data") and os.path.exists(f) and os.path.getsize(f) > 20_000}

    before = large_files()
    overwrite_table(spark.range(500_000).repartition(3, "id"), new_table_path(spark, "shuffled"))
    until = time.monotonic() + 10
    while large_files() - before and time.monotonic() < until:  # files are removed in the background
        time.sleep(0.1)
    assert large_files() <= before


def test_superseded_files_are_removed(spark):
    path = new_table_path(spark, "removed")
    for n in (4, 5, 6):
        overwrite_table(spark.range(n), path)
    assert remove_superseded(spark, path) == []
    assert _ids(read_table(spark, path)) == list(range(6))
    assert spark.read.option("recursiveFileLookup", True).parquet(f"{path}/version-*").count() == 6


def test_second_sixty_is_unreadable(spark):
    rows = spark.createDataFrame([("2023-01-02 10:00:60",), ("2023-01-02 10:00:59",)], "t string")
    assert [r[0] is None for r in rows.select(parse_shop_time("t")).collect()] == [True, False]


def test_every_target_of_the_last_campaign_is_scored(spark, sf01):
    targets = spark.read.parquet(f"{sf01}/campaign_responses.parquet").filter("campaign_id = 6")
    assert sorted(r[0] for r in runs.campaign_response_model(spark, sf01).select("response_id").collect()) == \
        sorted(r[0] for r in targets.select("response_id").collect())


def test_rfm_does_not_depend_on_the_session_time_zone(spark, sf001):
    zone, found = spark.conf.get("spark.sql.session.timeZone"), []
    try:
        for other in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", other)
            found.append(sorted(map(tuple, runs.rfm_scores(spark, sf001).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1] == found[2]


def test_every_product_sold_gets_a_forecast(spark, sf001):
    sold = runs.clean_transactions(spark, sf001).filter("invoicedate is not null and stockcode is not null")
    assert runs.product_demand_forecast(spark, sf001).select("stockcode").distinct().count() == \
        sold.select("stockcode").distinct().count()
