"""Column manifests of the export drops.

A drop's manifest is its file named exactly ``INFORMATION_SCHEMA.csv``, with the header
``TABLE_SCHEMA, TABLE_NAME, ORDINAL_POSITION, COLUMN_NAME, DATA_TYPE`` and one record per
declared column. A manifest is valid when it has a header, every record has five fields, every
position is an integer, no column is declared twice for one table (case ignored) and every type
is known (see :mod:`ledgerframe.functions.declared_types`). Names are compared lower-cased;
positions are sort keys only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.declared_types import spark_type_of
from .landing import MANIFEST_NAME

MANIFEST_FIELDS = ("table_schema", "table_name", "ordinal_position", "column_name", "data_type")


def manifest_records(files: DataFrame, records: DataFrame) -> DataFrame:
    """One row per manifest record after the header, fields trimmed, case kept.

    Columns: ``drop, record_no`` (1 = first record after the header), the five manifest fields
    (``ordinal_position`` as an integer, NULL if it is not one) and ``n_fields``.
    """
    manifests = files.where(F.col("file_name") == MANIFEST_NAME).select("file_path", "drop")
    body = records.where(F.col("record_no") > 1).join(manifests, "file_path")
    field = (lambda i: F.trim(F.try_element_at("fields", F.lit(i))))
    return body.select(
        "drop", (F.col("record_no") - 1).alias("record_no"),
        field(1).alias("table_schema"), field(2).alias("table_name"),
        field(3).try_cast("int").alias("ordinal_position"),
        field(4).alias("column_name"), field(5).alias("data_type"),
        F.coalesce(F.size("fields"), F.lit(-1)).alias("n_fields"))


def manifest_validity(files: DataFrame, records: DataFrame, mrecs: DataFrame) -> DataFrame:
    """One row per drop: ``drop, valid`` (False also when the drop has no manifest)."""
    drops = files.select("drop").distinct()
    headers = (files.where(F.col("file_name") == MANIFEST_NAME).select("file_path", "drop")
               .join(records.where(F.col("record_no") == 1), "file_path")
               .select("drop", F.coalesce(F.size("fields") == 5, F.lit(False)).alias("_header_ok")))
    dup = (mrecs.groupBy("drop", F.lower("table_schema"), F.lower("table_name"),
                         F.lower("column_name")).count()
           .where(F.col("count") > 1).select("drop").distinct().withColumn("_dup", F.lit(True)))
    bad = (mrecs.groupBy("drop").agg(F.max(
        (F.col("n_fields") != 5) | F.col("ordinal_position").isNull()
        | spark_type_of(F.col("data_type")).isNull()).alias("_bad")))
    return (drops.join(headers, "drop", "left").join(bad, "drop", "left").join(dup, "drop", "left")
            .select("drop", (F.coalesce(F.col("_header_ok"), F.lit(False))
                             & ~F.coalesce(F.col("_bad"), F.lit(False))
                             & ~F.coalesce(F.col("_dup"), F.lit(False))).alias("valid")))


def declared_columns(mrecs: DataFrame, validity: DataFrame) -> DataFrame:
    """Declared columns of drops with a valid manifest.

    Columns: ``drop, namespace, table_name, position`` (1-based rank of the ordinal position),
    ``column_name`` (lower-case), ``data_type`` (as written), ``spark_type``, and the trimmed
    spellings ``schema_text, table_text, column_text``.
    """
    valid = mrecs.join(validity.where("valid").select("drop"), "drop", "left_semi")
    w = Window.partitionBy("drop", "namespace", "table_name").orderBy("ordinal_position",
                                                                       "record_no")
    return (valid.select("drop", "record_no", "ordinal_position",
                         F.lower("table_schema").alias("namespace"),
                         F.lower("table_name").alias("table_name"),
                         F.lower("column_name").alias("column_name"), "data_type",
                         spark_type_of(F.col("data_type")).alias("spark_type"),
                         F.col("table_schema").alias("schema_text"),
                         F.col("table_name").alias("table_text"),
                         F.col("column_name").alias("column_text"))
            .withColumn("position", F.row_number().over(w)))


def declared_tables(columns: DataFrame) -> DataFrame:
    """Distinct ``drop, namespace, table_name`` of the declared columns."""
    return columns.select("drop", "namespace", "table_name").distinct()


def distinct_tables(mrecs: DataFrame) -> DataFrame:
    """Per drop with a manifest (valid or not): distinct lower-cased (namespace, table) pairs."""
    return (mrecs.groupBy("drop", F.lower("table_schema").alias("namespace"),
                          F.lower("table_name").alias("table_name"))
            .agg(F.count(F.lit(1)).alias("columns"))
            .orderBy("drop", "namespace", "table_name"))


def column_definitions(columns: DataFrame) -> DataFrame:
    """Per declared table: its qualified name and ``NAME TYPE, ...`` definition list as written."""
    item = F.struct("position", F.concat_ws(" ", "column_text", F.trim(F.col("data_type")))
                    .alias("text"))
    return (columns.groupBy("drop", "namespace", "table_name")
            .agg(F.min(F.struct("position", "schema_text", "table_text")).alias("_first"),
                 F.sort_array(F.collect_list(item)).alias("_cols"))
            .select("drop", F.concat_ws(".", "_first.schema_text", "_first.table_text")
                    .alias("qualified_name"),
                    F.array_join(F.transform("_cols", lambda c: c["text"]), ", ")
                    .alias("definition")))
