"""Declared column types: parsing manifest type text and casting field text to it.

A manifest names each column's type as text. ``VARCHAR`` is a string, ``DATE`` a calendar date
and ``NUMERIC(p,s)`` an exact decimal; case and spaces in the type text do not matter.

Field text is typed strictly:

* an empty field is NULL in every column;
* in DECIMAL and DATE columns the tokens below are NULL too (in STRING columns they are text);
* DECIMAL(p,s) takes ``[sign]digits[.digits]``, rounded half away from zero to ``s`` places;
* DATE takes a valid ``yyyy-MM-dd``;
* any other non-NULL text fails the cast.

Where the reader marks quoted fields without text, these are empty strings in STRING columns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .csv_fields import QUOTED_EMPTY

# Field texts that mean "no value" in DECIMAL and DATE columns.
NULL_TOKENS = ("NA", "N/A", "NaN", "NULL")
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_FORMAT = "yyyy-MM-dd"


def spark_type_of(data_type: Column) -> Column:
    """Spark type text (``STRING``, ``DATE``, ``DECIMAL(p,s)``) of a manifest type; NULL if unknown."""
    t = F.upper(F.regexp_replace(data_type, r"\s+", ""))
    p = F.regexp_extract(t, r"^NUMERIC\(([0-9]{1,2}),([0-9]{1,2})\)$", 1)
    s = F.regexp_extract(t, r"^NUMERIC\(([0-9]{1,2}),([0-9]{1,2})\)$", 2)
    pi, si = p.try_cast("int"), s.try_cast("int")
    decimal_ok = (p != "") & (pi >= 1) & (pi <= 38) & (si <= pi)
    return (F.when(t == "VARCHAR", F.lit("STRING"))
            .when(t == "DATE", F.lit("DATE"))
            .when(decimal_ok, F.concat(F.lit("DECIMAL("), pi.cast("string"), F.lit(","),
                                       si.cast("string"), F.lit(")"))))


def is_missing(raw: Column, spark_type: str | Column) -> Column:
    """True when the field text stands for NULL in a column of this type."""
    typed = spark_type if isinstance(spark_type, Column) else F.lit(spark_type)
    token = raw.isin(QUOTED_EMPTY, *NULL_TOKENS) & (typed != F.lit("STRING"))
    return raw.isNull() | (raw == F.lit("")) | token


def cast_field(raw: Column, spark_type: str) -> Column:
    """Typed value of field text for one static Spark type text; NULL when missing or failed."""
    missing = is_missing(raw, spark_type)
    if spark_type == "STRING":
        return F.when(raw == QUOTED_EMPTY, "").when(~missing, raw).cast("string")
    if spark_type == "DATE":
        return F.when(~missing & raw.rlike(DATE_TEXT), raw.try_cast("date")).cast("date")
    if spark_type.startswith("DECIMAL("):
        return F.when(~missing & raw.rlike(DECIMAL_TEXT), raw.try_cast(spark_type.lower())) \
            .cast(spark_type.lower())
    raise ValueError(f"unknown declared type {spark_type!r}")


def value_text(typed: Column, spark_type: str) -> Column:
    """A typed value rendered as text: decimals with exactly their scale, dates yyyy-MM-dd."""
    if spark_type == "DATE":
        return F.date_format(typed, DATE_FORMAT)
    return typed.cast("string")


def dynamic_value(raw: Column, type_col: Column, spark_types: list[str]) -> tuple[Column, Column]:
    """(value text, failed) for field text whose type text is a column.

    ``spark_types`` lists the type texts that can occur (taken from the manifests); each gets
    its own static cast in one CASE expression.
    """
    value = None
    for t in spark_types:
        branch = value_text(cast_field(raw, t), t)
        value = F.when(type_col == t, branch) if value is None else value.when(type_col == t, branch)
    value = F.lit(None).cast("string") if value is None else value
    return value, cast_fails(raw, type_col, spark_types)


def cast_fails(raw: Column, type_col: Column, spark_types: list[str]) -> Column:
    """Whether field text has no value of its type though it is not missing; the type text is a column."""
    # Any text is a STRING, and no text has a type that is not listed.
    fails = F.when(type_col == "STRING", "STRING" not in spark_types)
    for t in spark_types:
        if t != "STRING":
            fails = fails.when(type_col == t, cast_field(raw, t).isNull())
    return ~is_missing(raw, type_col) & fails.otherwise(True)
