"""Comparable properties: equal to comparing all accounts, also where many share a place."""

import math
import random

import pytest

from conftest import duck_over
from parcelwise.operators import comparables
from parcelwise.plans import entrypoints as q


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_comparables_match_duckdb(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    expected = {r[0]: r for r in duck_over(data_dir).execute(comparables.COMPARABLE_PROPERTIES_SQL).fetchall()}
    found = q.comparable_properties(spark, data_dir).collect()
    assert len(found) == len(expected) and {r["account_number"] for r in found} == set(expected)
    for row in found:
        want = expected[row["account_number"]]
        assert row["comparables"] == want[2], (row, want)
        for mine, other in zip((row[1], *row[3:]), (want[1], *want[3:])):
            assert mine == other or math.isclose(mine, other, rel_tol=1e-9, abs_tol=1e-6)


def metres(a, b):
    (lat, lon), (lat2, lon2) = [tuple(map(math.radians, p)) for p in (a, b)]
    share = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lon2 - lon) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(share, 1)))


def test_towers_far_places_and_missing_values(spark):
    rng = random.Random(5)
    # Made-up accounts: a tower, a dense street, farms far away, both sides of the date line, and gaps.
    spots = [(49.9, -97.1)] * 60 + [(49.9 + i * 1e-5, -97.1) for i in range(60)]
    spots += [(rng.uniform(-89, 89), rng.uniform(-180, 180)) for _ in range(40)] + [(10.0, 179.9999), (10.0, -179.9999)]
    spots += [(None, 1.0), (math.nan, 1.0), (1.0, math.inf)]
    rows = []
    for number, (lat, lon) in enumerate(rng.sample(spots, len(spots))):
        value = rng.choice([None, 0.0, 6e7, 1e5, 2e5, 3e5, 4e5])
        rows.append((number, value, rng.choice(["A", "A", "A", "B", None]) if number else "alone", lat, lon))
    schema = "account_number long, assessed_value double, tax_class string, latitude double, longitude double"
    found = {r["account_number"]: r for r in comparables.comparable_properties(spark.createDataFrame(rows, schema)).collect()}
    located = [r for r in rows if r[2] and r[3] is not None and math.isfinite(r[3]) and math.isfinite(r[4])]
    assert len(found) == len(rows)
    for row in rows:
        others = sorted(
            (metres(row[3:], o[3:]), o[0], o[1]) for o in located if row in located and o[0] != row[0] and o[2] == row[2] and o[1] and o[1] < 5e7
        )[:10]
        mine = found[row[0]]
        assert len(mine["comparables"]) == len(others) and row[0] not in mine["comparables"]
        if not others:
            assert mine["farthest_m"] is mine["median_value"] is mine["value_ratio"] is None
            continue
        assert mine["farthest_m"] == pytest.approx(others[-1][0], abs=1e-3)
        place = {o[0]: o for o in rows}
        assert [metres(row[3:], place[n][3:]) for n in mine["comparables"]] == pytest.approx([o[0] for o in others], abs=1e-3)
        values = sorted(place[n][1] for n in mine["comparables"])
        assert mine["median_value"] == (values[(len(values) - 1) // 2] + values[len(values) // 2]) / 2


def test_a_search_moves_its_finds_once(spark):
    schema = "home long, wanted long, tax_class string, latitude double, longitude double"
    places = spark.createDataFrame([(1, 1, "A", 49.9, -97.1)], schema)
    there = "account_number long, assessed_value double, tax_class string, latitude double, longitude double"
    candidates = spark.createDataFrame([(2, 1e5, "A", 49.9001, -97.1)], there)
    found = comparables._within_reach(places.hint("merge"), candidates, 64, 11)
    # The places, the candidates and what was found near each place.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
    assert [len(r["nearest"]) for r in found.collect()] == [1]


def test_unusual_coordinates_name_the_same_points(spark):
    # Made-up accounts: each pair is one point near a pole or the date line, written in two ways.
    spots = [(80.0, 10.0), (100.0, 190.0), (10.0, 179.99995), (10.0, -180.00005), (-89.99999, 5.0), (-90.00001, 185.0)]
    rows = [(i, 1e5, "A", lat, lon) for i, (lat, lon) in enumerate(spots)]
    schema = "account_number long, assessed_value double, tax_class string, latitude double, longitude double"
    found = comparables.comparable_properties(spark.createDataFrame(rows, schema), 1).collect()
    assert {r["account_number"]: r["comparables"] for r in found} == {0: [1], 1: [0], 2: [3], 3: [2], 4: [5], 5: [4]}


def test_no_properties(spark):
    empty = spark.createDataFrame([], "account_number long, assessed_value double, tax_class string, latitude double, longitude double")
    assert comparables.comparable_properties(empty).count() == 0
