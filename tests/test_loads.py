"""Loads that are stopped at any point, repeated, or arrive in parts. The upload lines are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from voltsift.plans import ingest
from voltsift.schema import READINGS_SCHEMA
from voltsift.sources import versions
from voltsift.streaming import uploads

AT = dt.datetime(2023, 3, 5)


class Stopped(Exception):
    pass


def upload_lines(spark, uploads_and_lines):
    """Lines of uploads: line 1 is the header, every fifth line has too few fields."""
    rows = [(u * 100 + n, u, f"uploads/mt1/mt1_{u}.csv", n,
             "Date,Time" if n == 1 else "5/3/2023,10:00:00" if n % 5 == 0 else f"5/3/2023,10:00:{n:02},1,1,1,1,1,1,1", AT)
            for u, n in uploads_and_lines]
    return spark.createDataFrame(rows, uploads.LINE_SCHEMA)


def held(spark, folder):
    """The lines of the readings and of the quarantine, each sorted."""
    good = ingest.loaded_readings(spark, f"{folder}/readings").select("upload_id", "line_no", "ID").collect()
    bad = versions.read_version(spark, f"{folder}/bad", ingest.LOADED_SCHEMA).select("upload_id", "line_no").collect()
    assert len({r["ID"] for r in good}) == len(good)
    return sorted((r[0], r[1]) for r in good), sorted((r[0], r[1]) for r in bad)


def expected(lines):
    return ([x for x in lines if x[1] != 1 and x[1] % 5], [x for x in lines if x[1] != 1 and x[1] % 5 == 0])


def stop_at(monkeypatch, call):
    """Make the job stop when it makes a version visible for the `call`-th time."""
    publish, calls = versions._publish, []

    def stopping(*args):
        calls.append(1)
        if len(calls) == call:
            raise Stopped
        publish(*args)

    monkeypatch.setattr(versions, "_publish", stopping)


@pytest.mark.parametrize("call", [1, 2])
def test_stopped_load_is_made_good_by_the_next(spark, scratch_dir, monkeypatch, call):
    first = [(u, n) for u in (1, 2) for n in range(1, 12)]
    both = first + [(3, n) for n in range(1, 4)]
    args = (f"{scratch_dir}/readings", f"{scratch_dir}/bad")
    with monkeypatch.context() as m:
        stop_at(m, call)
        with pytest.raises(Stopped):
            ingest.load_uploads(spark, upload_lines(spark, first), *args)
    assert held(spark, scratch_dir)[0] == []  # nothing of the stopped load shows
    ingest.load_uploads(spark, upload_lines(spark, first), *args)
    assert held(spark, scratch_dir) == expected(first)
    ingest.load_uploads(spark, upload_lines(spark, both), *args)
    assert ingest.load_uploads(spark, upload_lines(spark, both), *args) == 0
    assert held(spark, scratch_dir) == expected(both)


def test_upload_over_several_stream_batches(spark, scratch_dir):
    lines = [(u, n) for u in (1, 2) for n in range(1, 12)]

    def run(part):
        upload_lines(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/landing")
        uploads.start_upload_loading(spark, f"{scratch_dir}/landing", f"{scratch_dir}/readings", f"{scratch_dir}/bad",
                                     f"{scratch_dir}/checkpoint", files_per_trigger=1).awaitTermination()

    run(lines[:4])
    run(lines[4:17])
    run(lines[10:])
    assert held(spark, scratch_dir) == expected(lines)


def test_replacement_shows_only_when_complete(spark, scratch_dir, monkeypatch):
    old, new = [(1, n) for n in range(1, 12)], [(2, n) for n in range(1, 8)]
    args = (f"{scratch_dir}/readings", f"{scratch_dir}/bad")
    ingest.replace_uploads(spark, upload_lines(spark, old), *args)
    reader = ingest.loaded_readings(spark, args[0])
    with monkeypatch.context() as m:
        stop_at(m, 2)
        with pytest.raises(Stopped):
            ingest.replace_uploads(spark, upload_lines(spark, new), *args)
    assert held(spark, scratch_dir)[0] == expected(old)[0]
    for _ in range(2):
        ingest.replace_uploads(spark, upload_lines(spark, new), *args)
        assert held(spark, scratch_dir) == expected(new)
    assert reader.count() == len(expected(old)[0])  # a reader keeps the version it began with
    ingest.replace_uploads(spark, upload_lines(spark, []), *args)
    assert held(spark, scratch_dir) == ([], [])


def test_two_writers_do_not_undo_each_other(spark, scratch_dir):
    rows = spark.range(3)
    versions.append_rows(rows, scratch_dir)
    number, folders = versions.current_version(spark, scratch_dir)
    versions.append_rows(rows, scratch_dir)
    with pytest.raises(Exception, match="FileAlreadyExists"):
        versions._publish(spark, scratch_dir, number, folders)
    assert versions.read_version(spark, scratch_dir, rows.schema).count() == 6


def test_stopped_merge_loses_no_day(spark, scratch_dir, monkeypatch):
    def batch(*readings):
        rows = [(i, "m", day, "10:00:00", *[None] * 7, AT + dt.timedelta(hours=h)) for i, day, h in readings]
        return spark.createDataFrame(rows, READINGS_SCHEMA)

    def merge(rows):
        ingest.upsert_batch(spark, rows, f"{scratch_dir}/table", f"{scratch_dir}/untimed")

    def ids():
        rows = versions.read_version(spark, f"{scratch_dir}/table", ingest.UPSERT_SCHEMA)
        return [r[0] for r in rows.orderBy("ts").select("ID").collect()]

    merge(batch((1, "5/3/2023", 2), (2, "6/3/2023", 2), (3, "31/4/2023", 2)))
    late = batch((4, "5/3/2023", 1), (5, "6/3/2023", 3), (6, "7/3/2023", 0), (3, "31/4/2023", 2))
    with monkeypatch.context() as m:
        stop_at(m, 1)
        with pytest.raises(Stopped):
            merge(late)
    assert ids() == [1, 2]
    for _ in range(2):
        merge(late)
        assert ids() == [1, 5, 6]
    assert versions.read_version(spark, f"{scratch_dir}/untimed", READINGS_SCHEMA).select(F.count("*")).first()[0] == 1
