"""Hot spots, combinations of work types and completion times against plain computations."""

import itertools
import math
import random
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import duck_over
from helpers import assert_same_rows
from parcelwise.lineage import COMPACT_CONF, checkpointed
from parcelwise.operators import permit_patterns
from parcelwise.operators.components import connected_components
from parcelwise.operators.hot_spots import construction_hot_spots
from parcelwise.plans import entrypoints as q
from parcelwise.plans import tables


def metres(a, b):
    (la, lo), (lb, lp) = (map(math.radians, place) for place in (a, b))
    return 2 * 6_371_000 * math.asin(math.sqrt(math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2))


def plain_hot_spots(permits, near=100, least=10):
    near_to = {p: [o for o in permits if abs(permits[p][0] - permits[o][0]) < 0.001 and metres(permits[p], permits[o]) <= near] for p in permits}
    cores = {p for p, others in near_to.items() if len(others) >= least}
    spot = {}
    for first in sorted(cores):
        waiting = [] if first in spot else [first]
        while waiting:
            p = waiting.pop()
            if p not in spot:
                spot[p] = first
                waiting += [o for o in near_to[p] if o in cores]
    return {p: (p in cores, spot.get(p) or min((spot[o] for o in near_to[p] if o in cores), default=None)) for p in permits}


@pytest.mark.parametrize("longitude", [-114.07, 180.0])
def test_hot_spots_match_plain_clustering(spark, longitude):
    rng, places = random.Random(4), []
    for i in range(60):  # a dense winding road, scattered places and a crowded one
        places += [(51 + i * 0.0004, longitude + 0.001 * math.sin(i / 5) + rng.uniform(-1, 1) * 0.0008) for _ in range(rng.randrange(5))]
    places += [(51 + rng.uniform(0, 0.03), longitude + rng.uniform(-0.02, 0.02)) for _ in range(150)] + [(50.9, longitude)] * 12
    permits = {f"24-{i:04d}": place for i, place in enumerate(places)}
    odd = [("x1", None, 1.0), ("x2", 0.0, 0.0), ("x3", math.nan, 1.0), ("x4", math.inf, 1.0)]
    df = spark.createDataFrame([(p, *place) for p, place in permits.items()] + odd, "permit_number string, latitude double, longitude double")
    found = {r["permit_number"]: (r["is_core"], r["hot_spot"]) for r in construction_hot_spots(df).collect()}
    expected = plain_hot_spots(permits)
    assert found == expected and len({spot for _, spot in expected.values()}) > 3
    assert any(spot and not core for core, spot in expected.values())
    assert construction_hot_spots(df.limit(0)).count() == 0


def test_hot_spots_of_the_smallest_tables(spark, small_dir):
    rows = q.construction_hot_spots(spark, small_dir).collect()
    expected = plain_hot_spots({r["permit_number"]: (r["latitude"], r["longitude"]) for r in rows})
    assert {r["permit_number"]: (r["is_core"], r["hot_spot"]) for r in rows} == expected


def test_crowded_places_are_not_compared_with_each_other(spark):
    # Made-up places: 40,000 within about 50 metres would be 1.6 billion pairs; one more lies 90 metres north of them.
    crowd = spark.range(40_000).selectExpr(
        "format_string('p%05d', id) AS permit_number", "51 + (id % 200) * 2e-6 AS latitude", "-114 + (id div 200) * 2e-6 AS longitude"
    )
    beside = spark.createDataFrame([("a", 51.0012, -114.0), ("b", 51.01, -114.0)], crowd.schema)
    found = construction_hot_spots(crowd.union(beside)).groupBy("is_core", "hot_spot").count().collect()
    assert {(r["is_core"], r["hot_spot"]): r["count"] for r in found} == {(True, "a"): 40_001, (False, None): 1}


def test_small_results_get_few_partitions(spark):
    setting = spark.conf.get(COMPACT_CONF)
    compact, plain = (checkpointed(spark.range(n).groupBy(F.expr("id % 50")).count(), compact=c) for n, c in ((100, True), (101, False)))
    assert compact.rdd.getNumPartitions() < plain.rdd.getNumPartitions()
    assert spark.conf.get(COMPACT_CONF) == setting


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(f"a{i:03d}", f"a{i + 1:03d}") for i in range(200)] + [("b", f"b{i}") for i in range(50)] + [("c", "c"), (None, "d")]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "src string, dst string")).collect()}
    assert found == {f"a{i:03d}": "a000" for i in range(201)} | {"b": "b"} | {f"b{i}": "b" for i in range(50)}


def plain_combinations(rows):
    baskets = defaultdict(set)
    for address, work in rows:
        baskets[address].add(work)
    n, counts = len(baskets), Counter()
    for types in baskets.values():
        counts.update(c for size in range(1, len(types) + 1) for c in itertools.combinations(sorted(types), size))
    least = max(2, n / 100_000)
    return {
        c: (k, k / n, (k / n) / math.prod(counts[(t,)] / n for t in c)) for c, k in counts.items() if len(c) > 1 and k >= least
    }


def assert_combinations(found, expected):
    rows = {tuple(r["work_types"]): (r["n_addresses"], r["support"], r["lift"]) for r in found.collect()}
    assert rows.keys() == expected.keys()
    for types, row in rows.items():
        assert row == pytest.approx(expected[types])


def test_combinations_match_plain_counts(spark, data_root):
    rng = random.Random(2)
    rows = [(f"{rng.randrange(300)} Elm st", rng.choice("ABCDÉF")) for _ in range(900)]
    df = spark.createDataFrame([*rows, (None, "A"), (" ", "A"), ("1 elm ST ", None)], "raw_address string, work_type string")
    expected = plain_combinations([(address.upper(), work) for address, work in rows])
    assert max(map(len, expected)) > 3
    assert_combinations(permit_patterns.work_type_combinations(df), expected)
    assert permit_patterns.work_type_combinations(df.limit(0)).count() == 0
    current = q._current_permits(spark, f"{data_root}/sf0.01").select("raw_address", "work_type").collect()
    clean = [(" ".join(a.split()).upper(), w) for a, w in current if a and a.strip() and w is not None]
    assert_combinations(q.work_type_combinations(spark, f"{data_root}/sf0.01"), plain_combinations(clean))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_completion_times_match_duckdb(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(q.permit_completion_times(spark, data_dir), duck_over(data_dir), permit_patterns.PERMIT_COMPLETION_TIMES_SQL)


def test_completion_times_by_hand(spark):
    day = lambda n: datetime(2024, 1, 1 + n)
    permits = spark.createDataFrame([(p, "House", day(0)) for p in "abcd"] + [("e", "House", None)], "permit_number string, job_category string, issued_date timestamp_ntz")
    messages = [("a", " completed", "2024-01-03", day(5)), ("b", "Cancelled", None, day(3)), ("c", "Completed", "TBD", day(4)), ("c", "Inspected", None, day(9)),
                ("a", "Completed", "2024-01-02", day(4))]
    df = spark.createDataFrame(messages, "permit_number string, status string, status_date string, received_at timestamp_ntz")
    found = permit_patterns.permit_completion_times(permits, df).orderBy("days").collect()
    assert [tuple(r) for r in found] == [("House", 2, 4, 1, 0.75), ("House", 4, 2, 1, 0.375)]
    assert permit_patterns.permit_completion_times(permits, df.limit(0)).count() == 0
