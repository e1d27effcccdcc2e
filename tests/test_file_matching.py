"""The matching from CSV files against the same tables, and text that is hard to keep in a file."""

from __future__ import annotations

from collections import Counter

import pytest

from lodgeflow.plans import queries, runs
from lodgeflow.schemas import RESORTS
from lodgeflow.sources.sinks import csv_handover_sink
from lodgeflow.sources.tables import csv_source


def test_text_survives_in_files(spark, tmp_path):
    # Names made up for the test.
    names = ["a,b", 'say "hi"', "back\\slash\\", '\\"', "two\nlines", "cr\r\nlf", "  outer  ", "NULL", "nan", "é 中", None, "", '"', "#x"]
    rows = spark.createDataFrame([(i, n, 2) for i, n in enumerate(names)], RESORTS)
    csv_handover_sink(rows, str(tmp_path / "a"))
    csv_handover_sink(rows.selectExpr("'more' AS extra", "VendorId", "Name", "ResortId"), str(tmp_path / "b"))
    got = csv_source(spark, [str(tmp_path / "a"), str(tmp_path / "b")], RESORTS)
    assert Counter(map(tuple, got.collect())) == Counter([(i, n or None, 2) for i, n in enumerate(names)] * 2)
