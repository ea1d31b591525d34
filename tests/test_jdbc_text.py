"""SQL text and table definition used by the JDBC sources (no database is started)."""

from __future__ import annotations

from voltsift.schema import READING_COLUMNS
from voltsift.sources import jdbc


def test_window_query_bounds():
    assert jdbc.id_window_query("power", 1000, 50) == "SELECT * FROM power WHERE ID > 1000 AND ID <= 1050"


def test_bounds_query():
    assert jdbc.id_bounds_query("power") == "SELECT MIN(ID) AS lo, MAX(ID) AS hi FROM power"
    assert jdbc.id_bounds_query("power", above=7).endswith("WHERE ID > 7")


def test_ddl_covers_every_column_in_order():
    names = [part.strip().split()[0] for part in jdbc.READINGS_DDL.split(", ") if part.strip().split()[0].isidentifier()]
    assert names == list(READING_COLUMNS)
