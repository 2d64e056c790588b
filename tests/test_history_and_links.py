"""As-of joins, month-end stocks, links despite typing errors, and mergeable summaries."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from conftest import duck_over
from helpers import assert_same_rows
from parcelwise.operators import history, similar_texts, summaries
from parcelwise.plans import entrypoints as q
from parcelwise.plans import tables


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", [
    (q.permit_assessment_as_of, history.PERMIT_ASSESSMENT_AS_OF_SQL),
    (q.property_stock_history, history.PROPERTY_STOCK_HISTORY_SQL),
])
def test_history_matches_duckdb(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(query(spark, data_dir), duck_over(data_dir), sql)


def test_as_of_join_takes_the_last_row_not_later(spark):
    left = spark.createDataFrame(
        [("a", 5, "x"), ("a", 5, "y"), ("a", 1, "x"), ("b", 9, "x"), ("a", None, "x"), (None, 5, "x")], "k string, t int, name string"
    )
    right = spark.createDataFrame([("a", 2, 10), ("a", 5, None), ("a", 5, 20), ("a", 6, 30), (None, 1, 7)], "k string, at int, v int")
    found = history.join_as_of(left, right, ["k"], "t", "at")
    assert found.columns == ["k", "t", "name", "v"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        ("a", 5, "x", 20), ("a", 5, "y", 20), ("a", 1, "x", None), ("b", 9, "x", None), ("a", None, "x", None), (None, 5, "x", None),
    ]))


def test_stock_history_of_no_records_is_empty(spark):
    empty = spark.createDataFrame([], "account_number long, received_at timestamp_ntz, neighborhood string, assessed_value double")
    assert history.property_stock_history(empty).count() == 0


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_similar_texts_lose_no_pair(spark):
    rng = random.Random(1)
    base = ["".join(rng.choices("ABÉ 1", k=n)) for n in [0, 1, 2, 3, 4, 5, 6, 7, 9, 12] * 6]

    def changed(text):  # made-up typing errors
        for _ in range(rng.randrange(4)):
            at, what = rng.randrange(len(text) + 1), rng.choice(["A", "É", ""])
            text = text[:at] + what + text[at + rng.randrange(2):]
        return text

    left, right = sorted({changed(t) for t in base * 3}), sorted(set(base))
    found = similar_texts.similar_texts(
        spark.createDataFrame([(t,) for t in left], "text string"), spark.createDataFrame([(t, t) for t in right], "other string, same string")
    )
    digits = lambda text: [run for run in "".join(c if c.isdigit() else " " for c in text).split()]
    expected = {(a, b, n) for a in left for b in right if (n := edits(a, b)) <= 2 and digits(a) == digits(b)}
    assert {(r["text"], r["other"], r["edit_distance"]) for r in found.collect()} == expected and len(expected) > 200


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_every_message_gets_the_nearest_permit(spark, data_root, folder):
    import re

    data_dir = f"{data_root}/{folder}"
    clean = lambda text: re.sub(r"\s+", " ", text or "").strip().upper()
    newest = {}
    for row in tables.permit_records(spark, data_dir).select("permit_number", "received_at", "address").collect():
        newest[row[0]] = max(newest.get(row[0], (dt.datetime.min, "")), (row[1], row[2] or ""))
    addresses = {}
    for number, (_, address) in sorted(newest.items()):
        if clean(address):
            addresses.setdefault(clean(address), number)
    expected = set()
    for number, at, address in {tuple(r) for r in tables.permit_status_records(spark, data_dir).select("permit_number", "received_at", "address").collect()}:
        if number in newest:
            expected.add((number, at, number, "number", None))
            continue
        text, best = clean(address), None
        for other, permit in addresses.items() if text else ():
            if re.findall("[0-9]+", text) == re.findall("[0-9]+", other) and abs(len(text) - len(other)) <= 2 and (n := edits(text, other)) <= 2:
                best = min(best or (9, ""), (n, permit))
        expected.add((number, at, best and best[1], "address" if best else "none", best and best[0]))
    found = [tuple(r) for r in q.status_message_links(spark, data_dir).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(row[3] == "address" and row[4] for row in expected)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_ranges_from_summaries_stay_within_bounds(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = duck_over(data_dir).execute(summaries.PERMIT_RANGE_BOUNDS_SQL).df()
    exact["from_month"], exact["to_month"] = exact["from_month"].dt.date, exact["to_month"].dt.date
    both = q.permit_range_statistics(spark, data_dir).toPandas().merge(exact, on=["from_month", "to_month"], how="outer", suffixes=("", "_exact"))
    assert len(both) == len(exact)
    assert (both["n_records"] == both["n_records_exact"]).all() and (both["n_values"] == both["n_values_exact"]).all()
    assert ((both["n_permits"] / both["n_permits_exact"] - 1).abs() <= 0.05).all()
    valued = both[both["n_values"] > 0]
    assert valued["median_value"].between(valued["least_median"], valued["greatest_median"]).all()
    assert both[both["n_values"] == 0]["median_value"].isna().all()


def test_summaries_of_two_loads_merge(spark):
    rows = [(f"p{i % 50}", dt.datetime(2024, 1 + i % 3, 5), float(i) if i % 4 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "permit_number string, received_at timestamp_ntz, project_value double")
    early = F.col("project_value") < 150
    parts = summaries.monthly_summaries(df.filter(early)).unionByName(summaries.monthly_summaries(df.filter(~early | early.isNull())))
    assert sorted(summaries.range_statistics(parts).collect()) == sorted(summaries.range_statistics(summaries.monthly_summaries(df)).collect())


def test_cells_sent_to_many_tiles_are_not_broadcast(spark, small_dir):
    plan = q.nearby_permit_activity(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Join [x#" in plan and "BroadcastHashJoin [x#" not in plan
