import os

import pytest

from strainline.plans import results_reports as rr
from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    (rr.results_dedup, rr.RESULTS_DEDUP_SQL),
    (rr.pellet_property_summary, rr.PELLET_PROPERTY_SUMMARY_SQL),
    (rr.extrusion_direction_ratio, rr.EXTRUSION_DIRECTION_RATIO_SQL),
    (rr.specimen_outliers, rr.SPECIMEN_OUTLIERS_SQL),
    (rr.operator_daily_counts, rr.OPERATOR_DAILY_COUNTS_SQL),
    (rr.humidity_band_stats, rr.HUMIDITY_BAND_STATS_SQL),
    (rr.test_sessions, rr.TEST_SESSIONS_SQL),
    (rr.overlapping_sessions, rr.OVERLAPPING_SESSIONS_SQL),
    (rr.rolling_stress_trend, rr.ROLLING_STRESS_TREND_SQL),
    (rr.stress_humidity_fit, rr.STRESS_HUMIDITY_FIT_SQL),
    (rr.top_pellets_by_tests, rr.TOP_PELLETS_BY_TESTS_SQL),
    (rr.repeated_loads, rr.REPEATED_LOADS_SQL),
    (rr.instrument_bias, rr.INSTRUMENT_BIAS_SQL),
    (rr.similar_materials, rr.SIMILAR_MATERIALS_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, which, query, sql):
    tables = os.path.join(data_dir, which)
    assert_same(query(spark, tables), duck(tables), sql, digits=5)
