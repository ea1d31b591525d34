"""Physical plans: pushed filters, partial top-k before the shuffle, no row-at-a-time Python."""

from __future__ import annotations

from voltsift.plans import detection, labels, readings


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_id_window_filters_reach_the_scan(spark, sf_small):
    p = plan(readings.id_range_slice(spark, sf_small))
    assert "PushedFilters" in p and "GreaterThan(ID,1000)" in p and "LessThanOrEqual(ID,1050)" in p


def test_latest_limits_each_meter_before_the_shuffle(spark, sf_small):
    p = readings.latest_readings(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in p
    assert p.count("WindowGroupLimit") >= 2  # partial before the exchange, final after it


def test_column_pruning_on_parse(spark, sf_small):
    p = plan(readings.parse_timestamps(spark, sf_small))
    read_schema = p[p.index("ReadSchema"):].split("\n")[0]
    assert "global_active_power" not in read_schema and "Date" in read_schema


def test_no_row_at_a_time_python(spark, sf_small):
    for df in [readings.number_readings(spark, sf_small), labels.label_by_contamination(spark, sf_small),
               detection.detect_latest(spark, sf_small)]:
        p = plan(df)
        assert "BatchEvalPython" not in p
