"""Column helpers: rounding, normalisation, labels, ids, slugs and date parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lodgeflow.functions import columns as C


def _one(spark, expr, value, ddl):
    return spark.createDataFrame([(value,)], f"x {ddl}").select(expr(F.col("x")).alias("y")).first().y


def test_r2_rounds_half_to_even_on_x100(spark):
    assert _one(spark, C.r2, 23 / 40, "double") == 0.57
    assert _one(spark, C.r2, 0.125, "double") == 0.12


def test_pyround_uses_exact_binary_value(spark):
    for value, want in [(0.05, 0.1), (0.15, 0.1), (0.25, 0.2), (0.35, 0.3), (1234567.25, 1234567.2)]:
        assert _one(spark, lambda c: C.pyround(c, 1), value, "double") == want
        assert round(value, 1) == want


def test_discount_of_one_in_two_thousand(spark):
    df = spark.createDataFrame([(2000, 1999), (0, 5), (35400, 14160)], "b bigint, a bigint")
    got = [r.p for r in df.select(C.discount_percentage("b", "a").alias("p")).collect()]
    assert got == [0.1, 0.0, 60.0]


def test_property_type_tokens(spark):
    values = ["N/A", "n/a", "NA", "na", "", " ", "nan", "NaN", "null", "NULL", None, "Na", "  ", "Condo"]
    df = spark.createDataFrame([(v,) for v in values], "p string")
    got = [r.q for r in df.select(C.normalize_property_type("p").alias("q")).collect()]
    assert got == ["None"] * 11 + ["Na", "  ", "Condo"]


def test_bed_label(spark):
    df = spark.createDataFrame([(v,) for v in ["Bed1", " Bed4 ", "Studio", "Loft", None]], "b string")
    got = [r.l for r in df.select(C.bed_label("b").alias("l")).collect()]
    assert got == ["1 Bedroom", "4 Bedroom", "Studio", "Loft", "Unknown"]


def test_product_id_pads_and_never_cuts(spark):
    df = spark.createDataFrame([(568.0,), (1234567890123.0,), (77.9,)], "e double")
    got = [r.p for r in df.select(C.product_id("e").alias("p")).collect()]
    assert got == ["PI|R000000000568", "PI|R1234567890123", "PI|R000000000077"]


def test_archive_slug_keeps_unicode_letters(spark):
    df = spark.createDataFrame([("Château d'Été & Spa  ",), ("Bay-View_Inn <b>",)], "n string")
    got = [r.s for r in df.select(C.archive_slug("n").alias("s")).collect()]
    assert got == ["Château_dÉté__Spa", "Bay-View_Inn_b"]


def test_parse_date_formats(spark):
    values = ["2026-02-05", "02/05/2026", "2026-02-05 00:00:00", "2026-02-30", " 2026-02-05", "TBD", "", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.d for r in df.select(C.parse_date("s").alias("d")).collect()]
    day = dt.date(2026, 2, 5)
    assert got == [day, day, day, None, None, None, None, None]


def test_risk_level_order(spark):
    df = spark.createDataFrame([(v,) for v in [0, 1, -1, 2, 3, 4]], "m bigint")
    got = [r.k for r in df.select(C.risk_level("m").alias("k")).collect()]
    assert got == ["Critical", "High Risk", "High Risk", "Medium Risk", "Medium Risk", "Low Risk"]


def test_coerce_bed_flags_from_text(spark):
    df = spark.createDataFrame([("true", "0", None, "YES", "x")], "Studio string, Bed1 string, Bed2 string, "
                               "Bed3 string, Other string")
    row = C.coerce_bed_flags(df).first()
    assert (row.Studio, row.Bed1, row.Bed2, row.Bed3, row.Other) == (True, False, True, True, "x")
    assert C.coerce_bed_flags(df, null_flag=False).first().Bed2 is False
