"""Arriving assessment records merged into the current-record-per-account table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelwise import schemas
from parcelwise.plans.versions_job import upsert_latest
from parcelwise.sources.upserts import read_current
from parcelwise.streaming.common import batch_name, read_arrivals, run


def upsert_assessments(spark: SparkSession, source: str, store: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Merge each micro-batch into the table at ``store`` (latest ``received_at`` wins).

    The merge is idempotent and order-free, so the at-least-once replay of ``foreachBatch``
    after a restart leaves the table as if every record had been applied exactly once.
    """
    arrivals = read_arrivals(spark, source, schemas.RAW_ASSESSMENTS, max_files_per_trigger)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_latest(batch.sparkSession, batch, "account_number", store, batch_name(checkpoint, batch_id))

    run(arrivals.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), available_now)
    return read_current(spark, store, schemas.RAW_ASSESSMENTS)
