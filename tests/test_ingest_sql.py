"""Loading and file jobs, and those on a meter over time, compared with their SQL that restates its result."""

from __future__ import annotations

import pytest

from tests.sql_check import assert_same
from voltsift.plans import ingest as I
from voltsift.plans import meters as M

CASES = [
    (I.parse_reading_lines, I.PARSE_READING_LINES_SQL),
    (I.rejected_reading_lines, I.REJECTED_READING_LINES_SQL),
    (I.parse_meter_messages, I.PARSE_METER_MESSAGES_SQL),
    (I.write_readings_by_day, I.WRITE_READINGS_BY_DAY_SQL),
    (I.export_readings_csv, I.EXPORT_READINGS_CSV_SQL),
    (I.upsert_readings, I.UPSERT_READINGS_SQL),
    (I.merge_reading_sources, I.MERGE_READING_SOURCES_SQL),
    (M.reporting_gaps, M.REPORTING_GAPS_SQL),
    (M.hourly_baseline_anomalies, M.HOURLY_BASELINE_ANOMALIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf_mid, job, sql):
    assert_same(job(spark, sf_mid), sf_mid, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), odd_dir, sql)
