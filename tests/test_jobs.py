"""Loading jobs, sinks and checks that raise."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from parcelwise import schemas
from parcelwise.operators import cleaning
from parcelwise.plans import entrypoints as q
from parcelwise.plans import tables
from parcelwise.sources import inventory


def test_reload_is_idempotent(spark, small_dir):
    a = q.load_permits(spark, small_dir).count()
    b = q.load_permits(spark, small_dir).count()
    assert a == b == tables.permit_records(spark, small_dir).count()
    ids = q.load_permits(spark, small_dir).agg(F.min("permit_id"), F.max("permit_id"), F.countDistinct("permit_id")).first()
    assert tuple(ids) == (1, a, a)


def test_ids_do_not_depend_on_split_size(spark, small_dir):
    before = {r[0]: r[1] for r in tables.permits(spark, small_dir).select("permit_id", "raw_address").collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        after = {r[0]: r[1] for r in tables.permits(spark, small_dir).select("permit_id", "raw_address").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert before == after


def test_profiles_reject_names_equal_after_normalizing(spark):
    # Made-up profile rows for the test.
    raw = spark.createDataFrame([("Oak Ridge", 1), (" OAK RIDGE\t", 2)], "neighbourhood string, population long")
    raw = raw.select("neighbourhood", "population", *[F.lit(None).cast("double").alias(c) for c in
                     ("median_income", "unemployment_rate", "percent_immigrant", "percent_seniors")],
                     F.lit(None).cast("string").alias("last_updated"))
    with pytest.raises(ValueError):
        cleaning.require_unique(cleaning.clean_profiles(raw), "neighborhood", "profiles")


def test_inventory_raises_without_records(spark):
    empty = spark.createDataFrame([], schemas.RAW_PERMITS)
    with pytest.raises(FileNotFoundError):
        inventory.raw_file_inventory(empty)
    with pytest.raises(FileNotFoundError):
        inventory.raw_file_preview(empty)


def test_preview_shows_rows_of_one_file(spark, small_dir):
    rows = q.raw_file_preview(spark, small_dir).collect()
    first = tables.permit_records(spark, small_dir).agg(F.min("source_file")).first()[0]
    assert 0 < len(rows) <= 5 and {r["source_file"] for r in rows} == {first}
    with pytest.raises(FileNotFoundError):
        inventory.raw_file_preview(tables.permit_records(spark, small_dir), "no_such_file.csv")


def test_parse_failures_report_each_failed_field(spark):
    # Made-up raw permit rows with unparseable fields.
    rows = [("p1", "TBD", "2021", "13", "$", "t1", "f"), ("p1", "TBD", "2021", "13", "$", "t1", "f"),
            ("p2", "2021-01-02", "2021.0", "1", "100", "t2", "f"), ("p3", "  ", None, "x", "N/A", "t3", "f")]
    df = spark.createDataFrame(rows, "permit_number string, permit_date string, year string, month_number string, "
                                     "construction_value string, received_at string, source_file string")
    df = df.withColumn("received_at", F.to_timestamp_ntz(F.lit("2021-01-01 00:00:00")))
    from parcelwise.operators.quality import permit_parse_failures
    got = sorted((r["permit_number"], r["field"]) for r in permit_parse_failures(df).collect())
    assert got == [("p1", "construction_value")] * 2 + [("p1", "month_number")] * 2 + [("p1", "permit_date")] * 2 + [
        ("p3", "construction_value"), ("p3", "month_number")]
