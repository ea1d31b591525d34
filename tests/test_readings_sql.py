"""Reading jobs compared with their SQL that restates its result on the sf0.01 tables and the odd-rows tables."""

from __future__ import annotations

import pytest

from tests.sql_check import assert_same
from voltsift.plans import readings as R

CASES = [
    (R.parse_timestamps, R.PARSE_TIMESTAMPS_SQL),
    (R.complete_readings, R.COMPLETE_READINGS_SQL),
    (R.build_features, R.BUILD_FEATURES_SQL),
    (R.id_range_slice, R.ID_RANGE_SLICE_SQL),
    (R.latest_readings, R.LATEST_READINGS_SQL),
    (R.tail_readings, R.TAIL_READINGS_SQL),
    (R.slice_readings, R.SLICE_READINGS_SQL),
    (R.number_readings, R.NUMBER_READINGS_SQL),
    (R.dedupe_readings, R.DEDUPE_READINGS_SQL),
    (R.reading_quality_report, R.READING_QUALITY_REPORT_SQL),
    (R.reading_counts, R.READING_COUNTS_SQL),
    (R.channel_series, R.CHANNEL_SERIES_SQL),
    (R.channel_envelope, R.CHANNEL_ENVELOPE_SQL),
    (R.meter_registry_check, R.METER_REGISTRY_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
