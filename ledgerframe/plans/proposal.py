"""A manifest proposed from the data, for deliveries of CSV files that come without one.

What is known of a column is a few figures that can be merged: whether all values are dates, whether all
are plain numbers, and the most digits on either side of the point. So files of any size are summed up
where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.csv_fields import quote_field
from ..functions.declared_types import DATE_FORMAT, DATE_TEXT, is_missing
from ..sources.landing import MANIFEST_NAME, file_parts, write_text_file
from ..sources.manifest import MANIFEST_FIELDS
from .drops import Drops

# Digits without a leading zero, since a number would lose it, as in an account's code.
PLAIN_NUMBER = r"^[+-]?(0|[1-9][0-9]*)(\.[0-9]+)?\z"
DIGITS = 38


def propose_manifest(drops: Drops, namespace: str = "dbo") -> DataFrame:
    """One row per table and column: table_schema, table_name, ordinal_position, column_name, data_type.

    Files of one name feed one table, whatever their drop and case. A column gets the type that all its values
    fit without loss: DATE, else NUMERIC, else VARCHAR, which is also the type of a column without values. Files
    that end inside quotes and records of another length than their header count for nothing. Manifests are not
    read, and columns without a name are left out.
    """
    name = file_parts(F.col("file_path"))[1]
    unfinished = drops.file_counts.where("unfinished").select("file_path")
    headers = (drops.headers.where(name.rlike(r"(?i).\.csv\z") & (name != MANIFEST_NAME))
               .join(unfinished, "file_path", "left_anti")
               .select("file_path", F.upper(F.regexp_replace(name, r"(?i)\.csv\z", "")).alias("table_name"),
                       F.transform("header", lambda h: F.upper(F.trim(h))).alias("header")))
    # The header itself counts as a record without values, so that empty files have columns too.
    nothing = F.transform("header", lambda h: F.lit(None).cast("string"))
    records = (drops.data_records.where("well_formed").join(headers, "file_path")
               .select("table_name", "header", "fields")
               .unionByName(headers.select("table_name", "header", nothing.alias("fields"))))
    cells = records.select("table_name", F.posexplode(F.arrays_zip(F.col("header").alias("name"),
                                                                   F.col("fields").alias("raw")))
                           .alias("place", "cell")).select("table_name", "place", "cell.*")
    raw = F.col("raw")
    given = ~is_missing(raw, "DATE")
    is_date = raw.rlike(DATE_TEXT) & F.try_to_date(raw, DATE_FORMAT).isNotNull()
    columns = cells.where("name <> ''").groupBy("table_name", F.col("name").alias("column_name")).agg(
        F.min("place").alias("place"),
        F.coalesce(F.bool_and(F.when(given, is_date)), F.lit(False)).alias("dates"),
        F.coalesce(F.bool_and(F.when(given, raw.rlike(PLAIN_NUMBER))), F.lit(False)).alias("numbers"),
        F.max(F.when(given, F.length(F.regexp_extract(raw, r"^[+-]?([0-9]+)", 1)))).alias("whole"),
        F.max(F.when(given, F.length(F.regexp_extract(raw, r"\.([0-9]+)\z", 1)))).alias("scale"))
    data_type = (F.when(F.col("dates"), "DATE")
                 .when(F.col("numbers") & (F.col("whole") + F.col("scale") <= DIGITS),
                       F.format_string(f"NUMERIC({DIGITS},%d)", "scale"))
                 .otherwise("VARCHAR"))
    position = F.row_number().over(Window.partitionBy("table_name").orderBy("place", "column_name"))
    return columns.select(F.lit(namespace).alias("table_schema"), "table_name", position.alias("ordinal_position"),
                          "column_name", data_type.alias("data_type"))


def write_manifest(proposal: DataFrame, folder: str) -> str:
    """Write the rows of a proposal, or of any manifest, as the manifest file of ``folder``; returns its path.

    One row per declared column comes to the driver.
    """
    cells = [quote_field(F.col(f).cast("string")) for f in MANIFEST_FIELDS]
    lines = proposal.orderBy("table_schema", "table_name", "ordinal_position").select(F.concat_ws(", ", *cells))
    path = f"{folder}/{MANIFEST_NAME}"
    write_text_file(proposal.sparkSession, path, [", ".join(f.upper() for f in MANIFEST_FIELDS),
                                                  *[r[0] for r in lines.collect()]])
    return path
