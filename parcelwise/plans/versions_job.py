"""Current-version tables kept by upserting batches of raw records."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise import schemas
from parcelwise.config import run_folder
from parcelwise.operators.versions import latest_per_key
from parcelwise.sources.upserts import apply_batch, read_current

# Partitions of a table of current versions. Choose more where one would hold over a few gigabytes.
PARTS = 8


def upsert_latest(
    spark: SparkSession, records: DataFrame, key: str, store: str, batch: str | None = None, parts: int = PARTS
) -> DataFrame:
    """Merge ``records`` into the table at ``store`` and return its current rows.

    The row with the greatest ``received_at`` stays, so the order of batches doesn't matter,
    and records that come again, in a batch of another name too, change nothing. A table must
    always be given the same ``parts``.
    """
    part = F.pmod(F.xxhash64(key), F.lit(parts))
    apply_batch(spark, store, records, batch or uuid.uuid4().hex, part, lambda rows: latest_per_key(rows, key))
    return read_current(spark, store, records.schema)


def upsert_latest_permits(spark: SparkSession, records: DataFrame, store: str | None = None) -> DataFrame:
    """Current version of each permit; a new table for this run unless ``store`` is given."""
    store = store or run_folder(spark, "latest_permit_versions")
    return upsert_latest(spark, records.select(*schemas.RAW_PERMITS.fieldNames()), "permit_number", store)


def upsert_latest_assessments(spark: SparkSession, records: DataFrame, store: str | None = None) -> DataFrame:
    """Current record of each account; a new table for this run unless ``store`` is given."""
    store = store or run_folder(spark, "latest_assessment_versions")
    return upsert_latest(spark, records.select(*schemas.RAW_ASSESSMENTS.fieldNames()), "account_number", store)
