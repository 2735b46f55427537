"""Currency text, report lines and report files."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from conftest import rows
from ledgerframe.functions.text import currency, report_line


def test_currency(spark):
    vals = [D("1234567.5"), D("-0.3"), D("0"), None, D("-50"),
            D("123456789012345678901234567890123456.78")]
    df = spark.createDataFrame([(v,) for v in vals], "v decimal(38,2)")
    got = [r[0] for r in df.select(currency(F.col("v"))).collect()]
    assert got == ["$1,234,567.50", "$-0.30", "$0.00", "$0.00", "$-50.00",
                   "$123,456,789,012,345,678,901,234,567,890,123,456.78"]


def test_report_line_pads_without_cutting(spark):
    df = spark.createDataFrame([("Ann", None), ("Élodie-Marguerite", "Lee")],
                               "f string, l string")
    got = [r[0] for r in df.select(report_line(F.col("f"), F.col("l"), F.lit("$1.00"))).collect()]
    assert got == ["Ann" + " " * 12 + " " + " " * 15 + " $1.00",
                   "Élodie-Marguerite Lee" + " " * 12 + " $1.00"]
