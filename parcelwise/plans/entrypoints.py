"""Entry points: each takes ``(spark, data_dir)``, reads the raw tables in ``data_dir``
and returns the result of one job or report as a DataFrame.

``data_dir`` holds ``permit_records.parquet``, ``assessment_records.parquet`` and
``neighbourhood_profiles.parquet``; jobs on progress messages also read
``permit_status_records.parquet``. Jobs that write tables or files put them under the
storage root named by the session (see :mod:`parcelwise.config`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.lineage import checkpointed
from parcelwise.config import run_folder
from parcelwise.operators import (
    cleaning,
    clustering,
    comparables,
    history,
    hot_spots,
    locations,
    marts,
    permit_patterns,
    quality,
    reports,
    sampling,
    similar_texts,
    sketches,
    summaries,
    trends,
    valuation,
    versions,
)
from parcelwise.operators.joins import broadcast_if_small
from parcelwise.plans import jobs, model_jobs, tables, valuation_job, versions_job
from parcelwise.sources import inventory
from parcelwise.sources.catalog import replace_table
from parcelwise.sources.raw import table_path
from parcelwise.streaming import assessment_upsert, episodes, monthly, permit_ingest, stalled

# --- loading ---------------------------------------------------------------------------


def load_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_permits(spark, data_dir)


def load_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_properties(spark, data_dir)


def load_neighbourhood_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.load_neighbourhood_profiles(spark, data_dir)


def raw_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.raw_file_inventory(tables.permit_records(spark, data_dir))


def raw_file_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory.raw_file_preview(tables.permit_records(spark, data_dir))


def permit_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_table(spark, quality.permit_parse_failures(tables.permit_records(spark, data_dir)), "permit_parse_failures")


def property_parse_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    return replace_table(spark, quality.property_parse_failures(tables.assessment_records(spark, data_dir)), "property_parse_failures")


# --- the mart --------------------------------------------------------------------------


def _views(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return jobs.register_views(spark, tables.permit_rows(spark, data_dir), tables.property_rows(spark, data_dir))


def permits_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _views(spark, data_dir)["v_permits_monthly"]


def properties_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return _views(spark, data_dir)["v_properties_by_neighborhood"]


def neighbourhood_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return _views(spark, data_dir)["v_neighborhood_monthly"]


def export_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    mart, _ = jobs.export_monthly(spark, tables.mart(spark, data_dir))
    return mart


def development_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.development_overview(tables.permit_rows(spark, data_dir))


def neighbourhood_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.rollup(spark, data_dir)


def neighbourhood_permit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.neighbourhood_permit_features(tables.mart(spark, data_dir))


def property_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.property_features(spark, data_dir)


def permit_value_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.permits_by_category(tables.permit_rows(spark, data_dir))


def neighbourhood_profile_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.neighbourhood_profile_mart(tables.rollup(spark, data_dir), tables.profiles(spark, data_dir))


def neighbourhood_permit_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.neighbourhood_permit_trends(checkpointed(marts.permits_monthly(tables.permit_rows(spark, data_dir))))


def permit_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    records = tables.permit_records(spark, data_dir)
    return trends.permit_lead_time(cleaning.clean_permit_columns(records, keep=("source_file", "received_at")))


# --- load checks -----------------------------------------------------------------------


def permit_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.row_count(tables.permit_rows(spark, data_dir))


def permit_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.date_range(tables.permit_rows(spark, data_dir))


def permit_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.permit_missingness(tables.permit_rows(spark, data_dir))


def top_neighbourhoods_by_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.top_by_permit_count(tables.permit_rows(spark, data_dir))


def property_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.row_count(tables.property_rows(spark, data_dir))


def property_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.value_range(tables.property_rows(spark, data_dir))


def property_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.property_missingness(tables.property_rows(spark, data_dir))


def top_neighbourhoods_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.top_by_assessed_value(tables.property_rows(spark, data_dir))


def orphan_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.orphan_neighbourhoods(
        tables.permit_records(spark, data_dir), tables.assessment_records(spark, data_dir),
        tables.profile_records(spark, data_dir),
    )


def duplicate_record_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_record_report(
        tables.permit_records(spark, data_dir), tables.assessment_records(spark, data_dir)
    )


# --- current versions ------------------------------------------------------------------


def latest_permit_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions_job.upsert_latest_permits(spark, tables.permit_records(spark, data_dir))


def latest_assessment_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions_job.upsert_latest_assessments(spark, tables.assessment_records(spark, data_dir))


def current_permits_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.permits_monthly(_current_permits(spark, data_dir))


def _current_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_permit_columns(versions.latest_per_key(tables.permit_records(spark, data_dir), "permit_number"))


def _current_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = versions.latest_per_key(tables.assessment_records(spark, data_dir), "account_number")
    return cleaning.clean_property_columns(latest, keep=("received_at",))


def property_permit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.property_permit_history(_current_properties(spark, data_dir), _current_permits(spark, data_dir))


def nearby_permit_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return locations.nearby_permit_activity(_current_properties(spark, data_dir), _current_permits(spark, data_dir))


def comparable_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparables.comparable_properties(_current_properties(spark, data_dir))


# --- what was known when, and links between records ---------------------------------------


def permit_assessment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = versions.latest_per_key(tables.permit_records(spark, data_dir), "permit_number")
    records = tables.assessment_records(spark, data_dir)
    return history.permit_assessment_as_of(
        cleaning.clean_permit_columns(latest, keep=("permit_number",)), _current_properties(spark, data_dir),
        cleaning.clean_property_columns(records, keep=("received_at",)),
    )


def property_stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    records = tables.assessment_records(spark, data_dir)
    return history.property_stock_history(cleaning.clean_property_columns(records, keep=("received_at",)))


def status_message_links(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = versions.latest_per_key(tables.permit_records(spark, data_dir), "permit_number")
    return similar_texts.status_message_links(tables.permit_status_records(spark, data_dir), latest)


def permit_range_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores one summary per month of arrival, then answers every range of months from these."""
    records = cleaning.clean_permit_columns(tables.permit_records(spark, data_dir), keep=("permit_number", "received_at"))
    folder = run_folder(spark, "permit_summaries")
    summaries.monthly_summaries(records).write.parquet(folder)
    return summaries.range_statistics(spark.read.parquet(folder))


def construction_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_spots.construction_hot_spots(versions.latest_per_key(tables.permit_records(spark, data_dir), "permit_number"))


def work_type_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    return permit_patterns.work_type_combinations(_current_permits(spark, data_dir))


def permit_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    latest = versions.latest_per_key(tables.permit_records(spark, data_dir), "permit_number")
    permits = cleaning.clean_permit_columns(latest, keep=("permit_number",))
    return permit_patterns.permit_completion_times(permits, tables.permit_status_records(spark, data_dir))


# --- sketches --------------------------------------------------------------------------


def approx_median_value_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_median_by(tables.property_rows(spark, data_dir), "neighborhood", "assessed_value")


def approx_distinct_accounts_by_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_by(tables.property_rows(spark, data_dir), "neighborhood", "account_number")


def approx_permit_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_quantiles(tables.permit_rows(spark, data_dir), "project_value")


# --- value model -----------------------------------------------------------------------


def valuation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.valuation_rows(tables.property_features(spark, data_dir))


def valuation_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.valuation_null_profile(valuation_rows(spark, data_dir))


def modeling_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return valuation.modeling_sample(valuation_rows(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    sample = checkpointed(valuation.modeling_sample(valuation_rows(spark, data_dir)))
    return valuation.train_test_split(sample).select("property_id", "is_test")


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = valuation_rows(spark, data_dir)
    return sampling.stratified_sample(rows, "tax_class", "property_id", 5000).select("property_id", "tax_class")


def valuation_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    _, out = valuation.feature_matrix(checkpointed(valuation_rows(spark, data_dir)))
    return out.select("property_id", "log_value", "features")


def median_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = valuation.valuation_rows(tables.property_rows(spark, data_dir))
    return valuation.median_baseline_scores(checkpointed(rows.select("log_value")))


def _permit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The neighbourhoods' permit features, computed once and small enough to be sent to the properties."""
    return broadcast_if_small(marts.neighbourhood_permit_features(tables.mart(spark, data_dir)))


def _value_model(spark: SparkSession, data_dir: str, permit_features: DataFrame | None = None) -> valuation_job.ValueModelRun:
    permit_features = permit_features or _permit_features(spark, data_dir)
    return valuation_job.run_value_model(spark, marts.property_features(tables.properties(spark, data_dir), permit_features))


def property_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _value_model(spark, data_dir).scorecard


def prediction_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return _value_model(spark, data_dir).predictions


def _model_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _value_model(spark, data_dir).report_rows()


def value_model_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.residual_analysis(_model_predictions(spark, data_dir))


def value_model_error_by_price_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.error_by_price_bucket(reports.residual_analysis(_model_predictions(spark, data_dir)))


def value_model_kpis_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.kpis_by_slice(_model_predictions(spark, data_dir))


def score_all_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    features = _permit_features(spark, data_dir)
    model = _value_model(spark, data_dir, features).model
    accounts = _current_properties(spark, data_dir).withColumn("property_id", F.col("account_number"))
    return valuation.value_estimates(model, marts.property_features(accounts, features))


def value_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    run = _value_model(spark, data_dir)
    return valuation.feature_importance(run.model, run.scored)


def value_model_renewal(spark: SparkSession, data_dir: str) -> DataFrame:
    records = cleaning.clean_property_columns(tables.assessment_records(spark, data_dir), keep=("received_at",))
    return valuation_job.renew_value_model(spark, records, _permit_features(spark, data_dir), run_folder(spark, "value_model_renewal"))


# --- clusters and forecasts ------------------------------------------------------------


def clustering_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.clustering_features(model_jobs.clusterable_rows(tables.mart(spark, data_dir)))


def rows_with_null_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.rows_with_null_features(model_jobs.clusterable_rows(tables.mart(spark, data_dir)))


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.kmeans_elbow(clustering_features(spark, data_dir))


def neighbourhood_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_jobs.cluster_neighbourhoods(spark, tables.mart(spark, data_dir))


def cluster_transition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return model_jobs.cluster_transition_report(tables.permit_records(spark, data_dir), tables.assessment_records(spark, data_dir))


def cluster_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    mart = checkpointed(tables.mart(spark, data_dir))
    return model_jobs.forecast_cluster_permits(spark, mart, model_jobs.cluster_neighbourhoods(spark, mart))


# --- streams ---------------------------------------------------------------------------


def stream_permit_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_permit_ingest")
    return permit_ingest.ingest_permits(
        spark, table_path(data_dir, "permit_records"), f"{root}/permits", f"{root}/checkpoint")


def construction_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "construction_episodes")
    return episodes.construction_episodes(spark, table_path(data_dir, "permit_records"), f"{root}/episodes", f"{root}/checkpoint")


def stalled_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stalled_permits")
    permits, messages = (table_path(data_dir, name) for name in ("permit_records", "permit_status_records"))
    return stalled.stalled_permits(spark, permits, messages, f"{root}/reports", f"{root}/checkpoint")


def stream_permits_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_permits_monthly")
    return monthly.stream_monthly(
        spark, table_path(data_dir, "permit_records"), f"{root}/monthly", f"{root}/checkpoint")


def stream_assessment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_folder(spark, "stream_assessment_upsert")
    return assessment_upsert.upsert_assessments(
        spark, table_path(data_dir, "assessment_records"), f"{root}/current", f"{root}/checkpoint")


# --- the whole chain -------------------------------------------------------------------


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.run_all_jobs(spark, data_dir)
