"""Approximate statistics stay within their stated error bounds of the exact values."""

import math

from pyspark.sql import functions as F

from parcelwise.operators import sketches
from parcelwise.plans import entrypoints as q
from parcelwise.plans import tables


def test_approx_median_rank_within_one_percent(spark, odd_dir):
    got = q.approx_median_value_by_neighbourhood(spark, odd_dir).collect()
    values = {}
    for r in tables.property_rows(spark, odd_dir).filter(F.col("assessed_value").isNotNull()).collect():
        values.setdefault(r["neighborhood"], []).append(r["assessed_value"])
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[r["neighborhood"]])
        n = len(vals)
        assert r["n_values"] == n
        target = math.ceil(n / 2)
        slack = max(1, math.ceil(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["median_value"]]
        assert any(abs(k - target) <= slack for k in ranks)


def test_approx_distinct_exact_for_small_groups(spark, odd_dir):
    got = {r["neighborhood"]: r for r in q.approx_distinct_accounts_by_neighbourhood(spark, odd_dir).collect()}
    exact = {r[0]: (r[1], r[2]) for r in tables.property_rows(spark, odd_dir).groupBy("neighborhood").agg(
        F.count(F.lit(1)), F.countDistinct("account_number")).collect()}
    assert set(got) == set(exact)
    for k, (n_rec, n_acc) in exact.items():
        assert got[k]["n_records"] == n_rec
        if n_acc < 1000:
            assert got[k]["n_accounts"] == n_acc
        else:
            assert abs(got[k]["n_accounts"] - n_acc) <= 0.05 * n_acc


def test_approx_distinct_estimates_large_groups(spark):
    # Made-up accounts: one large group sent twice, one small group.
    df = spark.range(0, 30000).select(
        F.when(F.col("id") < 25000, F.lit("BIG")).otherwise(F.lit("SMALL")).alias("neighborhood"),
        (F.col("id") % 12500).alias("account_number"))
    got = {r["neighborhood"]: r["n_accounts"] for r in sketches.approx_distinct_by(df, "neighborhood", "account_number").collect()}
    assert abs(got["BIG"] - 12500) <= 0.05 * 12500
    assert got["SMALL"] == 5000 or abs(got["SMALL"] - 5000) <= 250


def test_quantiles_within_half_percent_and_monotone(spark, odd_dir):
    got = q.approx_permit_value_quantiles(spark, odd_dir).orderBy("p").collect()
    vals = sorted(r[0] for r in tables.permit_rows(spark, odd_dir).select("project_value").dropna().collect())
    n = len(vals)
    assert [r["p"] for r in got] == sketches.DEFAULT_QUANTILES
    assert all(r["n"] == n for r in got)
    assert [r["value"] for r in got] == sorted(r["value"] for r in got)
    for r in got:
        target = math.ceil(r["p"] * n)
        slack = max(1, math.ceil(0.005 * n))
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["value"]]
        assert any(abs(k - target) <= slack for k in ranks)


def test_quantiles_empty_input_has_no_rows(spark):
    df = spark.createDataFrame([], "project_value double")
    assert sketches.approx_quantiles(df, "project_value").count() == 0


def test_feature_matrix_matches_hand_built_vectors(spark, small_dir):
    rows = q.valuation_rows(spark, small_dir).cache()
    got = {r["property_id"]: r["features"] for r in q.valuation_feature_matrix(spark, small_dir).collect()}
    pdf = rows.toPandas()
    numeric = ["latitude", "longitude", "permits_total", "permits_avg_monthly", "permits_total_value",
               "permits_avg_value", "permits_value_missing_rate"]
    med = {c: float(pdf[c].dropna().median()) for c in numeric}
    cats = {}
    modes = {}
    for c in ["tax_class", "garage", "ward", "neighborhood_id"]:
        s = pdf[c].dropna()
        counts = s.value_counts()
        top = counts.max()
        modes[c] = sorted(v for v, k in counts.items() if k == top)[0]
        cats[c] = sorted(set(s.tolist()), key=lambda v: v.encode() if isinstance(v, str) else v)
    for rec in pdf.head(200).itertuples(index=False):
        r = rec._asdict()
        want = [med[c] if (r[c] is None or r[c] != r[c]) else float(r[c]) for c in numeric]
        for c in ["tax_class", "garage", "ward", "neighborhood_id"]:
            v = r[c] if (r[c] is not None and r[c] == r[c]) else modes[c]
            want += [1.0 if v == x else 0.0 for x in cats[c]]
        have = got[r["property_id"]]
        assert len(have) == len(want)
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(have, want))
