"""Streams and the incremental refresh survive stops and restarts without loss or double counting."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from helpers import rows_of, same_value
from parcelwise.plans import tables
from parcelwise.operators.marts import neighbourhood_monthly, permits_monthly, properties_by_neighbourhood
from parcelwise.operators.cleaning import clean_permit_columns
from parcelwise.plans import refresh
from parcelwise.plans.refresh import applied_files, refresh_mart
from parcelwise.plans.versions_job import upsert_latest_permits
from parcelwise.sources import upserts
from parcelwise.streaming.assessment_upsert import upsert_assessments
from parcelwise.streaming.monthly import stream_monthly
from parcelwise.streaming.permit_ingest import ingest_permits


def land(records, landing):
    (records.withColumn("_file", F.col("source_file")).repartition("_file")
     .write.mode("append").partitionBy("_file").parquet(landing))


def same(a, b):
    ra, rb = rows_of(a.toPandas()), rows_of(b.toPandas())
    return len(ra) == len(rb) and all(all(same_value(x, y) for x, y in zip(u, v)) for u, v in zip(ra, rb))


def test_ingest_resumes_without_loss_or_duplicates(spark, small_dir):
    work = tempfile.mkdtemp(prefix="ingest-")
    landing, table, ckpt = (os.path.join(work, p) for p in ("landing", "table", "ckpt"))
    records = tables.permit_records(spark, small_dir)
    files = sorted(r[0] for r in records.select("source_file").distinct().collect())
    cut = files[len(files) // 2]
    land(records.filter(F.col("source_file") <= cut), landing)
    first = ingest_permits(spark, landing, table, ckpt, max_files_per_trigger=5)
    assert first.count() == records.filter(F.col("source_file") <= cut).count()
    land(records.filter(F.col("source_file") > cut), landing)
    ingest_permits(spark, landing, table, ckpt, max_files_per_trigger=5)
    final = ingest_permits(spark, landing, table, ckpt)
    assert final.count() == records.count()
    keyed = final.groupBy("permit_number", "received_at").count()
    expected = records.groupBy("permit_number", "received_at").count()
    assert keyed.exceptAll(expected).isEmpty() and expected.exceptAll(keyed).isEmpty()


def test_monthly_stream_counts_late_records_once(spark, small_dir):
    work = tempfile.mkdtemp(prefix="monthly-")
    landing = os.path.join(work, "landing")
    records = tables.permit_records(spark, small_dir)
    files = sorted(r[0] for r in records.select("source_file").distinct().collect())
    for chunk in (files[:10], files[10:40], files[40:]):
        land(records.filter(F.col("source_file").isin(chunk)), landing)
        out = stream_monthly(spark, landing, os.path.join(work, "store"), os.path.join(work, "ckpt"),
                             max_files_per_trigger=7)
    assert same(out, permits_monthly(tables.permit_rows(spark, small_dir)))


def test_refresh_equals_a_full_build_after_each_file(spark, small_dir):
    work = tempfile.mkdtemp(prefix="refresh-")
    landing, where = os.path.join(work, "landing"), os.path.join(work, "state")
    records, props = tables.permit_records(spark, small_dir), tables.property_rows(spark, small_dir)
    files = sorted(r[0] for r in records.select("source_file").distinct().collect())[-4:]
    figures = properties_by_neighbourhood(props)
    for n, name in enumerate(files, 1):
        land(records.filter(F.col("source_file") == name), landing)
        stored = refresh_mart(spark, landing, where, props)
        so_far = clean_permit_columns(records.filter(F.col("source_file").isin(files[:n])))
        assert same(stored, neighbourhood_monthly(permits_monthly(so_far), figures))
    assert applied_files(spark, where) == files
    # The same source file lands again elsewhere: it was applied, so nothing changes.
    records.filter(F.col("source_file") == files[0]).write.parquet(os.path.join(landing, "_file=again"))
    assert same(refresh_mart(spark, landing, where, props), stored)


def test_refresh_reads_the_records_of_all_waiting_files_at_once(spark, small_dir, monkeypatch):
    work = tempfile.mkdtemp(prefix="refresh-")
    records, props = tables.permit_records(spark, small_dir), tables.property_rows(spark, small_dir)
    files = sorted(r[0] for r in records.select("source_file").distinct().collect())[:3]
    rows = records.filter(F.col("source_file").isin(files))
    land(rows, os.path.join(work, "landing"))
    cleaned = []
    monkeypatch.setattr(refresh, "clean_permit_columns", lambda raw, **keep: cleaned.append(raw) or clean_permit_columns(raw, **keep))
    stored = refresh_mart(spark, os.path.join(work, "landing"), os.path.join(work, "state"), props)
    assert len(cleaned) == 1 and applied_files(spark, os.path.join(work, "state")) == files
    assert same(stored, neighbourhood_monthly(permits_monthly(clean_permit_columns(rows)), properties_by_neighbourhood(props)))


@pytest.fixture
def breaks_off(monkeypatch):
    """Lets the write to a table's folder of that name fail once, after it has removed what was there."""
    whole = upserts._overwrite

    def breaking(folder_name):
        def overwrite(df, folder, by):
            if folder.endswith(folder_name):
                monkeypatch.setattr(upserts, "_overwrite", whole)
                whole(df.limit(1), folder, by)
                raise OSError("the machine went away")
            whole(df, folder, by)

        monkeypatch.setattr(upserts, "_overwrite", overwrite)

    return breaking


@pytest.mark.parametrize("at", ["batches", "current"])
def test_refresh_repeats_a_file_that_broke_off(spark, small_dir, breaks_off, at):
    work = tempfile.mkdtemp(prefix="refresh-")
    landing, where = os.path.join(work, "landing"), os.path.join(work, "state")
    records, props = tables.permit_records(spark, small_dir), tables.property_rows(spark, small_dir)
    newest = records.agg(F.max("source_file")).first()[0]
    land(records.filter(F.col("source_file") == newest), landing)
    breaks_off(at)
    with pytest.raises(OSError):
        refresh_mart(spark, landing, where, props)
    assert applied_files(spark, where) == []
    rows = clean_permit_columns(records.filter(F.col("source_file") == newest))
    assert same(refresh_mart(spark, landing, where, props), neighbourhood_monthly(permits_monthly(rows), properties_by_neighbourhood(props)))
