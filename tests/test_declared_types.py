"""Declared types: manifest type text and strict casts of field text."""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerframe.functions.declared_types import cast_field, dynamic_value, spark_type_of


def test_type_text(spark):
    texts = ["VARCHAR", "date", " numeric ( 38 , 2 ) ", "NUMERIC(38,4)", "NUMERIC(39,2)",
             "NUMERIC(2,3)", "INT", "NUMERIC"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(spark_type_of(F.col("t"))).collect()]
    assert got == ["STRING", "DATE", "DECIMAL(38,2)", "DECIMAL(38,4)", None, None, None, None]


@pytest.mark.parametrize("raw,expected", [
    ("1.005", D("1.01")), ("-1.005", D("-1.01")), ("12345678901234567.89",
                                                   D("12345678901234567.89")),
    ("+7", D("7.00")), ("", None), ("NA", None), ("N/A", None), ("NaN", None), ("NULL", None),
    ("1,000", None), ("1e5", None), (" 5", None), ("5.", None)])
def test_decimal_cast(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "r string")
    assert df.select(cast_field(F.col("r"), "DECIMAL(38,2)")).first()[0] == expected


@pytest.mark.parametrize("raw,expected,failed", [
    ("2024-02-29", date(2024, 2, 29), False), ("2024-02-30", None, True), ("2024", None, True),
    ("03/15/2024", None, True), ("NA", None, False), ("", None, False)])
def test_date_cast(spark, raw, expected, failed):
    df = spark.createDataFrame([(raw, "DATE")], "r string, t string")
    assert df.select(cast_field(F.col("r"), "DATE")).first()[0] == expected
    value, fail = dynamic_value(F.col("r"), F.col("t"), ["DATE", "STRING"])
    assert df.select(fail).first()[0] is failed


def test_tokens_are_text_in_string_columns(spark):
    df = spark.createDataFrame([("NA",), ("00123",), ("",)], "r string")
    got = [r[0] for r in df.select(cast_field(F.col("r"), "STRING")).collect()]
    assert got == ["NA", "00123", None]


def test_value_text_keeps_scale(spark):
    df = spark.createDataFrame([("2.5", "DECIMAL(38,4)"), ("2024-01-05", "DATE")],
                               "r string, t string")
    value, fail = dynamic_value(F.col("r"), F.col("t"), ["DATE", "DECIMAL(38,4)"])
    assert [r[0] for r in df.select(value).collect()] == ["2.5000", "2024-01-05"]
