"""What each full refresh changes in the loaded tables.

A drop replaces all tables of the namespaces that it declares. Rows are counted per drop, as each table
holds them after it. A row's copies then count for their own drop and against the namespace's next one,
so one sum per row and drop gives the difference, and no two states of a table are ever joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.declared_types import dynamic_value
from .drops import Drops

TABLE = ["drop", "namespace", "table_name"]


def row_texts(drops: Drops) -> DataFrame:
    """The rows that each drop loads, as sorted lists of ``column=value`` without NULLs, and their copies."""
    types = drops.spark_types

    def shown(column: Column) -> Column:
        raw = F.try_element_at(F.col("fields"), column["source_index"])
        return F.concat(column["column_name"], F.lit("="), dynamic_value(raw, column["spark_type"], types)[0])

    filled = drops.statuses.where("status = 'ok'").select(*TABLE)
    bound = filled.join(drops.bound_sets, TABLE).select(*TABLE, "file_path", F.array_sort("bound").alias("bound"))
    texts = F.filter(F.transform("bound", shown), lambda text: text.isNotNull())
    return (drops.data_records.join(bound, "file_path").select(*TABLE, texts.alias("fields"))
            .groupBy(*TABLE, "fields").count())


def refresh_changes(drops: Drops) -> DataFrame:
    """Rows that each drop adds to and removes from each table: drop, namespace, table_name, fields,
    change (``added`` or ``removed``) and copies.

    Drops follow each other by name. One without a valid manifest changes nothing. In the namespaces that a
    drop declares, tables that are not ``ok``, or not declared any more, have no rows after it. ``drops`` should
    be settled.
    """
    in_order = Window.partitionBy("namespace").orderBy("drop")
    refreshes = drops.columns.select("drop", "namespace").distinct().withColumn("next", F.lead("drop").over(in_order))
    here = F.struct("drop", F.col("count").alias("copies"))
    there = F.struct(F.col("next").alias("drop"), (-F.col("count")).alias("copies"))
    moved = (row_texts(drops).join(refreshes, ["drop", "namespace"])
             .select("namespace", "table_name", "fields", F.inline(F.array(here, there)))
             .where(F.col("drop").isNotNull())
             .groupBy(*TABLE, "fields").agg(F.sum("copies").alias("more")).where("more <> 0"))
    return moved.select(*TABLE, "fields", F.when(F.col("more") > 0, "added").otherwise("removed").alias("change"),
                        F.abs("more").alias("copies"))
