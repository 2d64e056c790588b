"""Construction episodes: permits issued in quick succession at one address, found while records stream in.

Spark keeps the open episodes of all addresses as state, many addresses together. A late record joins, extends or
merges them as if it had come in time. An episode is closed, and leaves the state, once no
record that would still be accepted can reach it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from parcelwise import schemas
from parcelwise.functions.dates import parse_issue_date
from parcelwise.operators.locations import normalize_address
from parcelwise.sources.storage import path_exists
from parcelwise.streaming.common import read_arrivals, run, to_micros
from parcelwise.streaming.groups import STATE, group_of, pack, unpack

MAX_GAP_DAYS = 90
MAX_LATE_DAYS = 1000
DAY_MS = 86_400_000

# What a group of addresses keeps: the different permits of each open episode, one row for each day of issue.
OPEN = pa.schema([("address", pa.string()), ("issue_day", pa.int32()), ("permit_number", pa.string())])
EPISODE = "first_day int, last_day int, n_permits long"
FOUND = f"address string, {EPISODE}, is_open boolean"
# Per address and batch: the episodes closed by it, and all that are open after it.
CHANGES = f"address string, closed array<struct<{EPISODE}>>, still_open array<struct<{EPISODE}>>"


def _update(key: tuple[int], batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    known = unpack(state.get) if state.exists else OPEN.empty_table().to_pandas()
    new = [] if state.hasTimedOut else [batch[OPEN.names] for batch in batches]
    rows = pd.concat([known, *new], ignore_index=True).drop_duplicates().sort_values(["address", "issue_day"], ignore_index=True)
    starts = (rows["address"] != rows["address"].shift()) | (rows["issue_day"].diff() > MAX_GAP_DAYS)
    rows["episode"] = starts.cumsum()
    episodes = rows.groupby("episode").agg(
        address=("address", "first"), first_day=("issue_day", "min"), last_day=("issue_day", "max"), n_permits=("permit_number", "nunique")
    )
    earliest = state.getCurrentWatermarkMs() // DAY_MS  # records received from now on are issued on this day or later
    episodes["is_open"] = episodes["last_day"] + MAX_GAP_DAYS >= earliest
    still_open = episodes[episodes["is_open"]]
    if len(still_open):
        state.update(pack(rows.loc[rows["episode"].isin(still_open.index), OPEN.names], OPEN))
        state.setTimeoutTimestamp((int(still_open["last_day"].min()) + MAX_GAP_DAYS + 1) * DAY_MS)
    elif state.exists:
        state.remove()
    changed = set(episodes.loc[~episodes["is_open"], "address"]).union(*(batch["address"] for batch in new))
    yield episodes[episodes["address"].isin(changed)]


def _by_address(episodes: DataFrame) -> DataFrame:
    episode = F.struct("first_day", "last_day", "n_permits")
    return episodes.groupBy("address").agg(
        F.collect_list(F.when(~F.col("is_open"), episode)).alias("closed"), F.collect_list(F.when(F.col("is_open"), episode)).alias("still_open")
    )


def _episodes(rows: DataFrame, column: str) -> DataFrame:
    day = lambda name: F.date_from_unix_date(f"episode.{name}").alias(name)
    return rows.select("address", F.explode(column).alias("episode")).select(
        "address", day("first_day"), day("last_day"), "episode.n_permits"
    )


def read_episodes(spark: SparkSession, store: str) -> DataFrame:
    """All episodes so far: the closed ones, and those open after the last change at their address."""
    changes = spark.read.schema(f"{CHANGES}, batch long").parquet(f"{store}/changes")
    newest = changes.groupBy("address").agg(F.max_by("still_open", "batch").alias("still_open"))
    return _episodes(changes, "closed").unionByName(_episodes(newest, "still_open"))


def construction_episodes(spark: SparkSession, source: str, store: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> DataFrame:
    """Keep the episodes at ``store`` current and return them.

    ``source`` holds permit records, read in the order they were received. Rows without an
    issue date or address are ignored. Those issued after they were received, or more than
    ``MAX_LATE_DAYS`` before, go to the table ``rejected`` under ``store``. Every batch is written
    to a partition of its own, so one that is replayed after a restart replaces itself.
    """
    arrivals = read_arrivals(spark, source, schemas.RAW_PERMITS, max_files_per_trigger)
    issued = F.to_date(parse_issue_date("permit_date"))
    rows = arrivals.withColumns({"address": normalize_address(F.col("address")), "issue_day": F.unix_date(issued)}).filter(
        "issue_day is not null and address <> ''"
    )
    late = F.date_diff(F.to_date("received_at"), issued)
    accepted = late.between(0, MAX_LATE_DAYS)

    def save(folder: str, shaped: Callable[[DataFrame], DataFrame] = lambda batch: batch):
        def write(batch: DataFrame, batch_id: int) -> None:
            numbered = shaped(batch).withColumn("batch", F.lit(batch_id))
            numbered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(folder)

        return write

    rejected = rows.filter(~accepted).drop("issue_day").writeStream.foreachBatch(save(f"{store}/rejected"))
    run(rejected.option("checkpointLocation", f"{checkpoint}/rejected"), available_now)
    timed = rows.filter(accepted).withColumn("received_at", F.timestamp_micros(to_micros(F.col("received_at"))))
    grouped = timed.select(group_of("address").alias("group"), *OPEN.names, "received_at").withWatermark("received_at", f"{MAX_LATE_DAYS} days")
    found = grouped.groupBy("group").applyInPandasWithState(_update, FOUND, STATE, "update", GroupStateTimeout.EventTimeTimeout)
    changes = found.writeStream.outputMode("update").foreachBatch(save(f"{store}/changes", _by_address))
    run(changes.option("checkpointLocation", f"{checkpoint}/changes"), available_now)
    if not path_exists(spark, f"{store}/changes"):
        return spark.createDataFrame([], "address string, first_day date, last_day date, n_permits long")
    return read_episodes(spark, store)
