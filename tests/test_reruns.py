"""Jobs follow their input when it changes, and what they write can be read back."""

import functools

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from helpers import rows_of
from parcelwise.operators import valuation
from parcelwise.operators.features import exact_median
from parcelwise.plans import entrypoints as q
from parcelwise.plans import  tables

RAW = ("permit_records", "assessment_records", "neighbourhood_profiles")


@pytest.fixture
def own_copy(spark, small_dir, tmp_path):
    for name in RAW:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_mart_follows_a_replaced_input(spark, own_copy, small_dir):
    total = lambda: q.neighbourhood_monthly(spark, own_copy).agg(F.sum("n_properties")).first()[0]
    before = total()
    records = spark.read.parquet(f"{small_dir}/assessment_records.parquet")
    records.unionByName(records).write.mode("overwrite").parquet(f"{own_copy}/assessment_records.parquet")
    assert total() == 2 * before


def test_clusters_of_two_folders_in_turn(spark, own_copy, small_dir):
    spark.read.parquet(f"{small_dir}/permit_records.parquet").filter("month_number < '5'").write.mode("overwrite").parquet(
        f"{own_copy}/permit_records.parquet")
    first, other, again = (q.neighbourhood_clusters(spark, d) for d in (small_dir, own_copy, small_dir))
    figures = lambda df: rows_of(df.select("neighborhood", "total_permits").toPandas())
    assert figures(first) == figures(again) != figures(other)
    assert {r[0] for r in again.select("cluster_ranked").distinct().collect()} == set(range(5))
    assert figures(spark.table("neighborhood_clusters")) == figures(again)


def test_saved_value_model_scores_like_the_fitted_one(spark, small_dir, tmp_path):
    rows = valuation.valuation_rows(tables.property_features(spark, small_dir))
    model = valuation.fit_value_model(rows, rounds=3)
    model.save(spark, f"{tmp_path}/model")
    loaded = valuation.ValueModel.load(spark, f"{tmp_path}/model")
    scores = [m.score(rows).select("property_id", "prediction", "baseline").toPandas() for m in (model, loaded)]
    assert rows_of(scores[0]) == rows_of(scores[1])


def test_modeling_sample_ranks_when_rows_exceed_it(spark, small_dir):
    rows = valuation.valuation_rows(tables.property_features(spark, small_dir))
    picked = [sorted(r[0] for r in valuation.modeling_sample(rows, 50).select("property_id").collect()) for _ in range(2)]
    assert picked[0] == picked[1] and len(set(picked[0])) == 50


def test_parse_failures_are_kept_as_tables(spark, small_dir):
    for name in ("permit_parse_failures", "property_parse_failures"):
        assert getattr(q, name)(spark, small_dir).count() == spark.table(name).count() > 0


def test_median_of_mostly_equal_values(spark):
    df = spark.range(100_001).select(F.when(F.col("id") % 10 == 0, F.col("id") + 0.5).otherwise(7.0).alias("x"))
    assert exact_median(df, "x") == 7.0
    assert exact_median(spark.createDataFrame([(1.0,), (4.0,), (None,)], "x double"), "x") == 2.5


def test_an_input_with_one_value_has_no_importance(spark, small_dir):
    rows = valuation.valuation_rows(tables.property_features(spark, small_dir)).withColumn("garage", F.lit("Y"))
    model = valuation.fit_value_model(rows, rounds=3)
    found = {r["feature"]: r["mae_increase"] for r in valuation.feature_importance(model, model.score(rows)).collect()}
    assert found["garage"] == 0
