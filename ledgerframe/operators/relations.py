"""Which columns of a set of tables refer to which key columns.

All columns are counted value by value in one pass. Then the counts of equal values meet once, and give the
matches of every pair of columns at the same time, instead of one join for each pair.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, column_name, type, value (as text) and n of each different non-NULL value."""
    counted = []
    for name, table in tables.items():
        cells = [F.struct(F.lit(f.name.lower()).alias("column_name"), F.lit(_kind(f.dataType)).alias("type"),
                          F.col(f"`{f.name}`").cast("string").alias("value")) for f in table.schema.fields]
        counted.append(table.select(F.lit(name.lower()).alias("table_name"), F.inline(F.array(*cells))))
    keys = ["table_name", "column_name", "type", "value"]
    return (reduce(DataFrame.unionByName, counted).where("value is not null")
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("n")))


def _kind(data_type) -> str:
    """The type as far as values can be equal: decimals compare at the same scale, whatever their precision."""
    return f"decimal({data_type.scale})" if data_type.typeName() == "decimal" else data_type.simpleString()


def key_relations(tables: dict[str, DataFrame], least: float = 0.9) -> DataFrame:
    """table_name, column_name, key_table, key_column, rows and matched_rows of each relation.

    A key column has different values in at least ``least`` of its rows. A column refers to it if at least that
    share of the column's rows have a value that occurs there. NULLs do not count, repeated rows do, and text
    compares exactly.
    """
    counts = materialize(value_counts(tables), "values")
    columns = counts.groupBy("table_name", "column_name").agg(F.sum("n").alias("rows"),
                                                              F.count(F.lit(1)).alias("distinct_values"))
    keys = (columns.where(F.col("distinct_values") >= F.lit(least).cast("decimal(9,6)") * F.col("rows"))
            .select("table_name", "column_name"))
    held = counts.join(keys, ["table_name", "column_name"], "left_semi").select(
        F.col("table_name").alias("key_table"), F.col("column_name").alias("key_column"), "type", "value")
    same = (F.col("table_name") == F.col("key_table")) & (F.col("column_name") == F.col("key_column"))
    pair = ["table_name", "column_name", "key_table", "key_column"]
    return (counts.join(held, ["type", "value"]).where(~same).groupBy(*pair).agg(F.sum("n").alias("matched_rows"))
            .join(columns, ["table_name", "column_name"])
            .where(F.col("matched_rows") >= F.lit(least).cast("decimal(9,6)") * F.col("rows"))
            .select(*pair, "rows", "matched_rows"))
