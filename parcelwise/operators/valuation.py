"""The property value model: eligible rows, sample, split, features, boosting and scores.

The modeling sample is bounded (120,000 rows by default), so the fitted model is the
same size whatever the table size; everything before the sample is a scan, a join to a
per-neighbourhood table and a hash filter.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.functions.transforms import back_transform
from parcelwise.lineage import checkpointed
from parcelwise.operators import sampling
from parcelwise.operators.boosting import BoostedTrees, fit_boosted_trees
from parcelwise.operators.evaluation import regression_metrics
from parcelwise.operators.features import FeatureMatrix, exact_median
from parcelwise.operators.marts import PERMIT_FEATURE_COLUMNS, PROPERTY_FEATURES_SQL
from parcelwise.operators.quality import null_profile
from parcelwise.sources.storage import path_exists, publish_text, read_text

NUMERIC_FEATURES = ["latitude", "longitude", *PERMIT_FEATURE_COLUMNS]
CATEGORICAL_FEATURES = ["tax_class", "garage", "ward", "neighborhood_id"]
VALUE_BOUNDS = (0.0, 50_000_000.0)
SAMPLE_CAP = 120_000
TEST_FRACTION = 0.2
SEED = 42
MAX_TRAINING_PARTITIONS = 8

# Columns of the modeling sample, in order.
SAMPLE_COLUMNS = [
    "property_id", "neighborhood_id", "ward", "tax_class", "garage", "latitude", "longitude",
    *PERMIT_FEATURE_COLUMNS, "assessed_value", "log_value",
]


def filter_value_range(df: DataFrame, col: str = "assessed_value", lo: float = VALUE_BOUNDS[0],
                       hi: float = VALUE_BOUNDS[1]) -> DataFrame:
    """Keep ``lo < x < hi``; both bounds are excluded and nulls are dropped."""
    return df.filter((F.col(col) > lo) & (F.col(col) < hi))


def valuation_rows(features: DataFrame) -> DataFrame:
    """Properties with a usable value, plus the label ``log_value = ln(1 + assessed_value)``."""
    return filter_value_range(features).withColumn("log_value", F.log1p("assessed_value"))


def valuation_null_profile(rows: DataFrame, top: int = 12) -> DataFrame:
    """Null counts of the model's input columns, largest first, ``top`` kept."""
    inputs = [c for c in rows.columns if c not in ("property_id", "log_value")]
    return null_profile(rows.select(*inputs), top=top)


def modeling_sample(rows: DataFrame, n: int = SAMPLE_CAP, seed: int = SEED) -> DataFrame:
    """A seeded uniform sample of ``min(n, rows)`` eligible properties, keyed by ``property_id``."""
    return sampling.sample_exact(rows.select(*SAMPLE_COLUMNS), "property_id", n, seed, salt="modeling_sample")


def train_test_split(sample: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """``sample`` with ``is_test`` true for exactly ``ceil(test_fraction * n)`` rows."""
    return sampling.split_exact(sample, "property_id", test_fraction, seed, salt="test_split")


def feature_matrix(rows: DataFrame, fit_on: DataFrame | None = None) -> tuple[FeatureMatrix, DataFrame]:
    """Fit the feature preparation on ``fit_on`` (default: ``rows``) and add ``features``."""
    prep = FeatureMatrix.fit(fit_on if fit_on is not None else rows, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    return prep, prep.transform(rows)


def median_baseline(train: DataFrame, test: DataFrame, label: str = "log_value") -> DataFrame:
    """``test`` with ``baseline`` = the median of ``label`` over ``train``."""
    median = exact_median(train, label)
    return test.withColumn("baseline", F.lit(median).cast("double"))


def median_baseline_scores(rows: DataFrame, label: str = "log_value") -> DataFrame:
    """Scores of the constant median predictor, fitted and scored on the same rows."""
    scored = median_baseline(rows, rows, label)
    return regression_metrics(scored, label, "baseline").select(
        F.lit("baseline_median_log").alias("model"), "MAE", "RMSE", "R2", "n_test"
    )


class ValueModel:
    """A fitted value model with the feature preparation fitted on the same training rows."""

    def __init__(self, prep: FeatureMatrix, trees: BoostedTrees, baseline: float):
        self.prep = prep
        self.trees = trees
        self.baseline = baseline

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``prediction`` (log scale) and ``baseline``."""
        return rows.withColumns({
            "prediction": self.trees.predict(*self.prep.numbers(), *self.prep.positions()),
            "baseline": F.lit(self.baseline).cast("double"),
        })

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees with the preparation they need, as one file."""
        model = {"prep": self.prep.to_json(), "baseline": self.baseline, "trees": self.trees.to_dict()}
        publish_text(spark, f"{path}/model.json", json.dumps(model))

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return path_exists(spark, f"{path}/model.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ValueModel":
        saved = json.loads(read_text(spark, f"{path}/model.json"))
        return cls(FeatureMatrix.from_json(saved["prep"]), BoostedTrees(**saved["trees"]), saved["baseline"])


def fit_value_model(train: DataFrame, rounds: int = 300, depth: int = 6, rate: float = 0.06,
                    seed: int = SEED) -> ValueModel:
    """Fit medians, modes, categories and the boosted trees on the training rows only."""
    prep = FeatureMatrix.fit(train, NUMERIC_FEATURES, CATEGORICAL_FEATURES)
    trees = fit_boosted_trees(
        train, prep.numbers(), prep.positions(), [len(prep.categories[c]) for c in CATEGORICAL_FEATURES], "log_value",
        training_partitions(train), depth, rate, rounds, seed,
    )
    return ValueModel(prep, trees, exact_median(train, "log_value"))


def training_partitions(train: DataFrame, rows_per_partition: int = 50_000, most_rows: int = 500_000) -> int:
    """Partitions for a training set: enough to use the cores, few enough that each
    task of a tree level has real work.

    Every tree level is one job whose tasks each send the sums of all nodes, so many
    partitions only add work to merge them; below about fifty thousand rows per task, launch
    costs outweigh the split. No partition gets many more than ``most_rows``. The number
    follows from the rows alone, so that clusters of any size fit the same trees.
    """
    rows = train.count()
    return max(1, min(MAX_TRAINING_PARTITIONS, rows // rows_per_partition), rows // most_rows)


def model_scorecard(scored: DataFrame) -> DataFrame:
    """Baseline and model scores on held-out rows: log scale for both, and the model in dollars.

    One scan: each scored row is expanded into its three (model, truth, prediction)
    pairs and the metrics are grouped by model.
    """
    pairs = F.array(
        F.struct(F.lit("baseline_median_log").alias("model"), F.col("log_value").alias("y"), F.col("baseline").alias("p")),
        F.struct(F.lit("hgb_log_target").alias("model"), F.col("log_value").alias("y"), F.col("prediction").alias("p")),
        F.struct(F.lit("hgb_dollars_approx").alias("model"), back_transform("log_value").alias("y"),
                 back_transform("prediction").alias("p")),
    )
    long = scored.select(F.inline(pairs))
    return regression_metrics(long, "y", "p", by=["model"]).select("model", "MAE", "RMSE", "R2", "n_test")


def prediction_sample(scored: DataFrame, n: int = 5000, seed: int = SEED) -> DataFrame:
    """``min(n, rows)`` held-out rows with raw (unimputed) features and true and predicted dollars."""
    picked = sampling.sample_exact(scored, "property_id", n, seed, salt="prediction_sample")
    return picked.select(
        "property_id", *NUMERIC_FEATURES, *CATEGORICAL_FEATURES,
        back_transform("log_value").alias("assessed_value_true"),
        back_transform("prediction").alias("assessed_value_pred"),
    )


def value_estimates(model: ValueModel, accounts: DataFrame) -> DataFrame:
    """Estimated value of every account, with its assessed value and the ratio of the two.

    ``accounts`` has the model's raw features; accounts without a usable assessment are
    estimated like all others.
    """
    scored = model.score(accounts).withColumn("predicted_value", back_transform("prediction"))
    return scored.select(
        "account_number", "neighborhood", "assessed_value", "predicted_value",
        (F.col("assessed_value") / F.col("predicted_value")).alias("value_ratio"),
    )


def feature_importance(model: ValueModel, scored: DataFrame, seed: int = SEED) -> DataFrame:
    """How much the mean absolute log error of ``scored`` rows grows when one input is scrambled.

    ``scored`` are the held-out rows with their ``prediction``, at most a fifth of
    ``SAMPLE_CAP``. For each input its raw values, nulls too, are dealt anew among the rows.
    """
    inputs = [*NUMERIC_FEATURES, *CATEGORICAL_FEATURES]
    place = lambda name: F.row_number().over(Window.orderBy(F.xxhash64(F.lit(f"{seed}:{name}"), "property_id"), "property_id"))
    rows = checkpointed(scored.select(
        "property_id", "log_value", F.col("prediction").alias("before"), *inputs, place("row").alias("_place"),
        *[place(name).alias(f"_place_{name}") for name in inputs],
    ))
    scrambled = None
    for name in inputs:
        dealt = rows.select(F.col(f"_place_{name}").alias("_place"), F.col(name).alias("_dealt"))
        changed = rows.join(dealt, "_place").withColumn(name, F.col("_dealt")).select(
            F.lit(name).alias("feature"), "log_value", "before", *inputs
        )
        scrambled = changed if scrambled is None else scrambled.unionByName(changed)
    error = lambda guess: F.abs(F.col("log_value") - F.col(guess))
    growth = model.score(scrambled).groupBy("feature").agg(F.avg(error("prediction") - error("before")).alias("mae_increase"))
    ranked = F.row_number().over(Window.orderBy(F.desc("mae_increase"), "feature"))  # one row for each input
    return growth.withColumn("importance_rank", ranked)


# DuckDB statements computing the same relations from the raw tables.
VALUATION_ROWS_SQL = f"""
SELECT *, ln(1 + assessed_value) AS log_value FROM ({PROPERTY_FEATURES_SQL})
WHERE assessed_value > 0 AND assessed_value < 50000000
"""

VALUATION_NULL_PROFILE_SQL = f"""
WITH v AS ({VALUATION_ROWS_SQL}),
c AS (UNPIVOT (SELECT
        count_if(account_number IS NULL) AS account_number, count_if(neighborhood IS NULL) AS neighborhood,
        count_if(neighborhood_id IS NULL) AS neighborhood_id, count_if(ward IS NULL) AS ward,
        count_if(tax_class IS NULL) AS tax_class, count_if(garage IS NULL) AS garage,
        count_if(latitude IS NULL) AS latitude, count_if(longitude IS NULL) AS longitude,
        count_if(assessed_value IS NULL) AS assessed_value, count_if(permits_total IS NULL) AS permits_total,
        count_if(permits_avg_monthly IS NULL) AS permits_avg_monthly,
        count_if(permits_total_value IS NULL) AS permits_total_value,
        count_if(permits_avg_value IS NULL) AS permits_avg_value,
        count_if(permits_value_missing_rate IS NULL) AS permits_value_missing_rate
      FROM v) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM c
ORDER BY null_count DESC, column_name ASC LIMIT 12
"""

MODELING_SAMPLE_SQL = f"""
SELECT property_id, neighborhood_id, ward, tax_class, garage, latitude, longitude, permits_total,
       permits_avg_monthly, permits_total_value, permits_avg_value, permits_value_missing_rate,
       assessed_value, log_value
FROM ({VALUATION_ROWS_SQL})
ORDER BY md5('modeling_sample:42:' || CAST(property_id AS VARCHAR)), property_id LIMIT 120000
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH s AS ({MODELING_SAMPLE_SQL})
SELECT property_id,
       row_number() OVER (ORDER BY md5('test_split:42:' || CAST(property_id AS VARCHAR)), property_id)
         <= ceil(0.2 * (SELECT count(*) FROM s)) AS is_test
FROM s
"""

MEDIAN_BASELINE_SCORES_SQL = f"""
WITH v AS ({VALUATION_ROWS_SQL}), m AS (SELECT median(log_value) AS med, avg(log_value) AS mu FROM v),
e AS (SELECT log_value - med AS err, (log_value - mu) AS dev FROM v, m)
SELECT 'baseline_median_log' AS model, avg(abs(err)) AS MAE, sqrt(avg(err * err)) AS RMSE,
       CASE WHEN sum(dev * dev) = 0 THEN CASE WHEN sum(err * err) = 0 THEN 1.0 ELSE 0.0 END
            ELSE 1 - sum(err * err) / sum(dev * dev) END AS R2,
       CAST(count(*) AS BIGINT) AS n_test
FROM e
"""

STRATIFIED_SAMPLE_SQL = f"""
WITH v AS ({VALUATION_ROWS_SQL}),
tot AS (SELECT count(*) AS big_n, least(5000, count(*)) AS n FROM v),
sz AS (SELECT tax_class, count(*) AS s FROM v GROUP BY tax_class),
fl AS (SELECT tax_class, s, (n * s) // big_n AS fl, (n * s) % big_n AS rem, n FROM sz, tot),
q AS (SELECT tax_class, fl + CASE WHEN row_number() OVER (ORDER BY rem DESC, tax_class ASC NULLS LAST)
                                  <= n - sum(fl) OVER () THEN 1 ELSE 0 END AS quota FROM fl),
r AS (SELECT v.property_id, v.tax_class,
             row_number() OVER (PARTITION BY v.tax_class
                                ORDER BY md5('stratified_sample:42:' || CAST(v.property_id AS VARCHAR)), v.property_id) AS rk
      FROM v)
SELECT r.property_id, r.tax_class FROM r JOIN q ON r.tax_class IS NOT DISTINCT FROM q.tax_class
WHERE r.rk <= q.quota
"""
