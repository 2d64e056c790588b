import pytest

from conftest import duck_over
from helpers import assert_same_rows
from parcelwise.operators import cleaning, locations, marts, quality, trends
from parcelwise.plans import entrypoints as q
from parcelwise.sources import inventory

CASES = [
    (q.neighbourhood_permit_trends, trends.NEIGHBOURHOOD_PERMIT_TRENDS_SQL),
    (q.property_permit_history, locations.PROPERTY_PERMIT_HISTORY_SQL),
    (q.permit_lead_time, trends.PERMIT_LEAD_TIME_SQL),
    (q.permits_monthly, marts.PERMITS_MONTHLY_SQL),
    (q.properties_by_neighbourhood, marts.PROPERTIES_BY_NEIGHBOURHOOD_SQL),
    (q.neighbourhood_monthly, marts.NEIGHBOURHOOD_MONTHLY_SQL),
    (q.development_overview, marts.DEVELOPMENT_OVERVIEW_SQL),
    (q.neighbourhood_rollup, marts.NEIGHBOURHOOD_ROLLUP_SQL),
    (q.neighbourhood_permit_features, marts.NEIGHBOURHOOD_PERMIT_FEATURES_SQL),
    (q.property_features, marts.PROPERTY_FEATURES_SQL),
    (q.permit_row_count, quality.PERMIT_ROW_COUNT_SQL),
    (q.permit_date_range, quality.PERMIT_DATE_RANGE_SQL),
    (q.permit_missingness, quality.PERMIT_MISSINGNESS_SQL),
    (q.top_neighbourhoods_by_permits, quality.TOP_NEIGHBOURHOODS_BY_PERMITS_SQL),
    (q.property_row_count, quality.PROPERTY_ROW_COUNT_SQL),
    (q.property_value_range, quality.PROPERTY_VALUE_RANGE_SQL),
    (q.property_missingness, quality.PROPERTY_MISSINGNESS_SQL),
    (q.top_neighbourhoods_by_value, quality.TOP_NEIGHBOURHOODS_BY_VALUE_SQL),
    (q.orphan_neighbourhoods, quality.ORPHAN_NEIGHBOURHOODS_SQL),
    (q.duplicate_record_report, quality.DUPLICATE_RECORD_REPORT_SQL),
    (q.raw_file_inventory, inventory.RAW_FILE_INVENTORY_SQL),
    (q.load_permits, cleaning.PERMITS_SQL),
    (q.load_properties, cleaning.PROPERTIES_SQL),
    (q.load_neighbourhood_profiles, cleaning.NEIGHBORHOOD_PROFILES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same_rows(query(spark, odd_dir), duck_over(odd_dir), sql)


def test_mart_counts_sum_to_permit_count(spark, small_dir):
    from pyspark.sql import functions as F
    mart = q.neighbourhood_monthly(spark, small_dir)
    total = mart.agg(F.sum("permits_count")).first()[0]
    assert total == q.permit_row_count(spark, small_dir).first()[0]


def test_mart_unchanged_by_repartition(spark, small_dir):
    from parcelwise.plans import tables
    p = tables.permit_rows(spark, small_dir)
    from helpers import rows_of, same_value
    a = rows_of(marts.permits_monthly(p).toPandas())
    b = rows_of(marts.permits_monthly(p.repartition(7)).toPandas())
    assert len(a) == len(b)
    assert all(all(same_value(u, v) for u, v in zip(x, y)) for x, y in zip(a, b))


def test_permits_nearby_match_distances_to_fifty_metres(spark, odd_dir):
    found = {r["account_number"]: r for r in q.nearby_permit_activity(spark, odd_dir).collect()}
    bounds = duck_over(odd_dir).execute(locations.NEARBY_PERMIT_BOUNDS_SQL).fetchall()
    assert sum(least for _, least, _ in bounds) > 0
    for account, least, greatest in bounds:
        assert least <= found.pop(account)["n_permits_nearby"] <= greatest
    assert all(r["n_permits_nearby"] is None and r["nearby_permit_value"] is None for r in found.values())
