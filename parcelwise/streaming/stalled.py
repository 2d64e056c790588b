"""Permits without any news for half a year, each reported once while records stream in.

Spark keeps what is known of each permit number as state, many numbers together, and a timer
for the day the next of them falls due. Time is that of the stream which is further behind, so a permit is only judged once both streams
have gone past that day.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from parcelwise import schemas
from parcelwise.streaming.common import from_micros, read_arrivals, run, to_micros
from parcelwise.streaming.groups import STATE, group_of, pack, unpack

PATIENCE_DAYS = 180
DAY_US = 86_400_000_000

REPORT = "permit_number string, job_category string, address string, first_received_us long"
# For each permit number: the first record's time and columns, the first news, and whether it needs no more watching.
WATCHED = pa.schema([
    ("permit_number", pa.string()), ("received_us", pa.int64()), ("job_category", pa.string()), ("address", pa.string()),
    ("news_us", pa.int64()), ("settled", pa.bool_()),
])
NOT_YET = 2**62
REPORTED = "permit_number string, job_category string, address string, first_received_at timestamp_ntz, due_at timestamp_ntz"


def _watch(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    rows = [unpack(state.get) if state.exists else WATCHED.empty_table().to_pandas()]
    for batch in [] if state.hasTimedOut else batches:
        at, is_news = batch["received_us"], batch["is_news"]
        rows.append(batch.assign(received_us=at.mask(is_news, NOT_YET), news_us=at.where(is_news, NOT_YET), settled=False)[WATCHED.names])
    everything = pd.concat(rows, ignore_index=True)
    by_number = everything.groupby("permit_number")
    permits = everything.sort_values("received_us", kind="stable").drop_duplicates("permit_number").set_index("permit_number")
    permits["news_us"], settled = by_number["news_us"].min(), by_number["settled"].max().reindex(permits.index).astype(bool)

    due = permits["received_us"] + PATIENCE_DAYS * DAY_US
    # The watermark lies one millisecond behind the newest record, so it reaches this once that one is later than due.
    timer, now = due // 1000, state.getCurrentWatermarkMs()
    watched = ~settled & (permits["received_us"] < NOT_YET)
    heard = permits["news_us"] <= due
    stalled = permits[watched & ~heard & (timer <= now)].reset_index()
    waiting = watched & ~heard & (timer > now)
    permits["settled"] = settled | (watched & ~waiting)
    permits.loc[permits["settled"], ["job_category", "address"]] = None
    state.update(pack(permits.reset_index(), WATCHED))
    if waiting.any():
        state.setTimeoutTimestamp(int(timer[waiting].min()))
    yield stalled.rename(columns={"received_us": "first_received_us"})[["permit_number", "job_category", "address", "first_received_us"]]


def stalled_permits(spark: SparkSession, permits: str, messages: str, table: str, checkpoint: str,
                    max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Add permits that fell due without news to the table at ``table`` and return all reported so far.

    ``permits`` and ``messages`` hold the raw records, read in the order they were received. A
    settled permit keeps a small state for good, so records sent again never start it anew.
    """
    def arrivals(source, schema, is_news):
        rows = read_arrivals(spark, source, schema, max_files_per_trigger)
        category = F.lit(None).cast("string") if is_news else F.col("job_category")
        return rows.select(
            group_of("permit_number").alias("group"), "permit_number", category.alias("job_category"), "address", F.lit(is_news).alias("is_news"),
            to_micros(F.col("received_at")).alias("received_us"), F.timestamp_micros(to_micros(F.col("received_at"))).alias("received_at"),
        ).withWatermark("received_at", "1 millisecond")

    both = arrivals(permits, schemas.RAW_PERMITS, False).union(arrivals(messages, schemas.RAW_STATUS_MESSAGES, True))
    found = both.groupBy("group").applyInPandasWithState(_watch, REPORT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    reports = found.select(
        "permit_number", "job_category", "address", from_micros(F.col("first_received_us")).alias("first_received_at"),
        from_micros(F.col("first_received_us") + PATIENCE_DAYS * DAY_US).alias("due_at"),
    )
    run(reports.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).option("path", table), available_now)
    return spark.read.schema(REPORTED).parquet(table)
