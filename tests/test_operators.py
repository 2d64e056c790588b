"""Operators on small rows built here, checked against hand-worked results."""

import math

import pytest
from pyspark.sql import functions as F

from parcelwise.operators import features, marts, quality


def test_permits_monthly_null_value_rules(spark):
    rows = [("A", 2020, 1, 100.0), ("A", 2020, 1, None), ("A", 2020, 2, None), (None, 2020, 1, 5.0)]
    df = spark.createDataFrame(rows, "neighborhood string, year long, month_number long, project_value double")
    got = {(r[0], r[2]): r for r in marts.permits_monthly(df).collect()}
    assert got[("A", 1)]["permits_count"] == 2 and got[("A", 1)]["total_construction_value"] == 100.0
    assert got[("A", 1)]["avg_construction_value"] == 100.0
    assert got[("A", 2)]["total_construction_value"] == 0.0 and got[("A", 2)]["avg_construction_value"] is None
    assert got[(None, 1)]["permits_count"] == 1


def test_rollup_means_of_months(spark):
    rows = [("A", 2020, 1, 1, 10.0, 10.0, 5, 1.0), ("A", 2020, 2, 2, 60.0, 30.0, 5, 1.0),
            ("A", 2020, 3, 1, 0.0, None, 5, 1.0), (None, 2020, 1, 1, 0.0, None, None, None)]
    mart = spark.createDataFrame(rows, "neighborhood string, year long, month_number long, permits_count long, "
                                       "total_construction_value double, avg_construction_value double, "
                                       "n_properties long, avg_assessed_value double")
    got = marts.neighbourhood_rollup(mart).collect()
    assert len(got) == 1
    r = got[0]
    assert r["avg_permit_size"] == 20.0
    assert math.isclose(r["avg_value_missing_rate"], 1 / 3)
    assert r["months_observed"] == 3 and r["total_permits"] == 4


def test_top_by_value_requires_min_valued_rows(spark):
    rows = [("A", float(i)) for i in range(199)] + [("A", None)] + [("B", 1.0)] * 200
    df = spark.createDataFrame(rows, "neighborhood string, assessed_value double")
    got = quality.top_by_assessed_value(df).collect()
    assert [r["neighborhood"] for r in got] == ["B"]


def test_missingness_on_empty_table_is_null(spark):
    df = spark.createDataFrame([], "issued_date timestamp_ntz, project_value double, neighborhood string")
    r = quality.permit_missingness(df).first()
    assert r["missing_date"] is None and r["total"] == 0


def test_null_profile_orders_and_cuts(spark):
    df = spark.createDataFrame([(None, 1, None), (None, None, 2)], "b int, a int, c int")
    got = [(r[0], r[1]) for r in quality.null_profile(df, top=2).collect()]
    assert got == [("b", 2), ("a", 1)]


def test_exact_median_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert features.exact_median(df, "x") == 2.5


def test_exact_median_large_column_matches_spark_median(spark):
    df = spark.range(0, 20001).select(((F.col("id") * 7919) % 20011).cast("double").alias("x"))
    assert features.exact_median(df, "x") == df.agg(F.median("x")).first()[0]


def test_mode_ties_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "x string")
    assert features.fit_modes(df, ["x"])["x"] == "a"


def test_standardize_population_deviation_and_constant(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (10.0, 5.0)], "x double, c double")
    out = features.standardize(df, ["x", "c"]).collect()
    sd = math.sqrt(sum((v - 4.0) ** 2 for v in (1, 2, 3, 10)) / 4)
    assert math.isclose(sd, 3.5355339, rel_tol=1e-6)
    assert math.isclose(out[0]["x"], (1 - 4) / sd)
    assert all(r["c"] == 0.0 for r in out)


def test_one_hot_unseen_is_all_zero(spark):
    df = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "x string")
    got = [r["h"] for r in features.one_hot(df, "x", ["a", "b"], "h").collect()]
    assert got == [[1.0, 0.0], [0.0, 1.0], [0.0, 0.0], [0.0, 0.0]]


def test_one_hot_from_index_edges(spark):
    df = spark.createDataFrame([(1,), (3,), (0,), (2,)], "i int")
    got = [r["h"] for r in df.select(features.one_hot_from_index("i", 3).alias("h")).collect()]
    assert got == [[1.0, 0.0, 0.0], [0.0, 0.0, 1.0], [0.0, 0.0, 0.0], [0.0, 1.0, 0.0]]
    single = [r["h"] for r in df.filter("i <= 1").select(features.one_hot_from_index("i", 1).alias("h")).collect()]
    assert sorted(single) == [[0.0], [1.0]]
    empty = df.select(features.one_hot_from_index("i", 0).alias("h")).first()["h"]
    assert empty == []


def test_rows_with_nulls_are_counted_and_refused(spark):
    df = spark.createDataFrame([(f"n{i}", None if i % 2 else 1.0, 2.0) for i in range(30)] + [(None, 1.0, None)], "name string, a double, b double")
    found = quality.rows_with_nulls(df, "name", ["a", "b"], n=3).collect()
    assert [(r["name"], r["n_rows_with_nulls"]) for r in found] == [("n1", 16), ("n11", 16), ("n13", 16)]
    with pytest.raises(ValueError, match="null values remain"):
        quality.require_no_nulls(df, ["a"])
    whole = df.filter("a is not null and b is not null")
    assert quality.require_no_nulls(whole, ["a", "b"]) is whole
