"""Episodes and stalled permits from streams, with batches, restarts and late records, against plain computations."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from parcelwise import schemas
from parcelwise.plans import entrypoints as q
from parcelwise.plans import tables
from parcelwise.streaming.episodes import construction_episodes
from parcelwise.streaming.stalled import stalled_permits

START = dt.datetime(2020, 1, 1)


def records(spark, rows, schema=schemas.RAW_PERMITS):
    """Raw records from dictionaries; columns not given are null."""
    return spark.createDataFrame([tuple(row.get(name) for name in schema.fieldNames()) for row in rows], schema)


def plain_episodes(rows):
    """``rows``: permit number, address, issue day, day received."""
    days = defaultdict(lambda: defaultdict(set))
    for permit, address, issued, received in rows:
        if address and issued and 0 <= (received - issued).days <= 1000:
            days[address][issued].add(permit)
    out = set()
    for address, by_day in days.items():
        episode = []
        for day in sorted(by_day):
            if episode and (day - episode[-1]).days > 90:
                out.add((address, episode[0], episode[-1], len(set().union(*(by_day[d] for d in episode)))))
                episode = []
            episode.append(day)
        out.add((address, episode[0], episode[-1], len(set().union(*(by_day[d] for d in episode)))))
    return out


def test_episodes_take_late_records_and_restarts(spark, tmp_path):
    rng, rows = random.Random(3), []
    for i in range(400):  # made-up permits over ten years at a few addresses, some months late, some too late
        received = START + dt.timedelta(days=9 * i, hours=rng.randrange(24))
        issued = received.date() - dt.timedelta(days=rng.choice([0, 3, 40, 95, 400, 999, 1000, 1001, -1]))
        rows.append({"permit_number": f"p{rng.randrange(300)}", "address": rng.choice(["1 Elm", "2  elm", "3 Oak", " ", None]),
                     "permit_date": rng.choice([str(issued)] * 9 + ["TBD"]), "received_at": received})
    rows += rows[50:60]
    landing, where = f"{tmp_path}/landing", (f"{tmp_path}/store", f"{tmp_path}/ckpt")
    for at in range(0, len(rows), 70):
        part = sorted(rows[at : at + 70], key=lambda row: row["received_at"]) if at < 350 else rows[at:400]
        records(spark, part).coalesce(1).write.mode("append").parquet(landing)
        if at % 140:
            found = construction_episodes(spark, landing, *where, max_files_per_trigger=1)
    found = construction_episodes(spark, landing, *where, max_files_per_trigger=1)
    known = [(r["permit_number"], " ".join((r["address"] or "").split()).upper(), dt.date.fromisoformat(r["permit_date"]) if r["permit_date"] != "TBD" else None,
              r["received_at"].date()) for r in rows]
    expected = plain_episodes(known)
    assert found.count() == len(expected) and {tuple(r) for r in found.collect()} == expected
    rejected = spark.read.parquet(f"{tmp_path}/store/rejected")
    assert rejected.count() == sum(bool(a and i) and not 0 <= (r - i).days <= 1000 for _, a, i, r in known[:400])
    # Episodes that no record can reach any more have left the state.
    changes = spark.read.parquet(f"{tmp_path}/store/changes")
    assert changes.agg(F.sum(F.size("closed"))).first()[0] > 0


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_episodes_of_whole_tables(spark, data_root, folder):
    rows = tables.permit_rows(spark, f"{data_root}/{folder}").select("raw_address", F.to_date("issued_date"))
    raw = tables.permit_records(spark, f"{data_root}/{folder}").select("permit_number", F.to_date("received_at"))
    known = [(p, " ".join((a or "").split()).upper(), i, r) for (a, i), (p, r) in zip(rows.collect(), raw.collect(), strict=True)]
    found = q.construction_episodes(spark, f"{data_root}/{folder}").collect()
    assert {tuple(r) for r in found} == plain_episodes(known) and len(found) == len(plain_episodes(known))


def plain_stalled(permits, messages):
    first, news = {}, {}
    for number, category, address, at in permits:
        first[number] = min(first.get(number, (at, category, address)), (at, category, address), key=lambda row: row[0])
    for number, at in messages:
        news[number] = min(news.get(number, at), at)
    newest = min(max(row[3] for row in permits), max(at for _, at in messages))
    due = {number: row[0] + dt.timedelta(days=180) for number, row in first.items()}
    return {(n, c, a, at, due[n]) for n, (at, c, a) in first.items() if due[n] < newest and not (n in news and news[n] <= due[n])}


def test_stalled_permits_are_reported_once_whatever_the_batches(spark, tmp_path):
    rng, permits, messages = random.Random(6), [], []
    for i in range(300):  # made-up permits and messages; numbers repeat, so records are corrected later
        at = START + dt.timedelta(days=3 * i)
        permits.append({"permit_number": f"p{rng.randrange(200)}", "job_category": f"c{i}", "address": f"{i} Elm", "received_at": at})
        messages.append({"permit_number": f"p{rng.randrange(300)}", "status": "Inspected", "received_at": at + dt.timedelta(hours=rng.choice([0, 5]))})
    # News at the very moment that a permit falls due still counts; a moment later it doesn't.
    for number, late in (("edge1", 0), ("edge2", 1)):
        permits.append({"permit_number": number, "received_at": START + dt.timedelta(days=300)})
        messages.append({"permit_number": number, "received_at": START + dt.timedelta(days=480, microseconds=late)})
    by_time = lambda row: row["received_at"]
    permits.sort(key=by_time), messages.sort(key=by_time)
    folders = [f"{tmp_path}/permits", f"{tmp_path}/messages"]
    for at in range(0, 302, 60):
        # Messages run behind in some batches.
        records(spark, permits[at : at + 60]).coalesce(1).write.mode("append").parquet(folders[0])
        records(spark, messages[at : at + 60], schemas.RAW_STATUS_MESSAGES).coalesce(1).write.mode("append").parquet(folders[1])
        if at != 120:
            found = stalled_permits(spark, *folders, f"{tmp_path}/reports", f"{tmp_path}/ckpt", max_files_per_trigger=1)
    rows = [tuple(r) for r in found.collect()]
    expected = plain_stalled([(r["permit_number"], r.get("job_category"), r.get("address"), r["received_at"]) for r in permits],
                             [(r["permit_number"], r["received_at"]) for r in messages])
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert {"edge2"} == {r[0] for r in rows if r[0].startswith("edge")}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_stalled_permits_of_whole_tables(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    permits = tables.permit_records(spark, data_dir).select("permit_number", "job_category", "address", "received_at").collect()
    messages = tables.permit_status_records(spark, data_dir).select("permit_number", "received_at").collect()
    rows = [tuple(r) for r in q.stalled_permits(spark, data_dir).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_stalled(permits, messages) != set()
