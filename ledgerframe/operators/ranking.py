"""Global ranks without funnelling all rows through one task.

A window with ``orderBy`` and no ``partitionBy`` sends every row to a single task. Here the
distinct sort keys are counted first (so any number of tied rows is one weighted key), range
partitioned, ranked within each range, and offset by the weights of the ranges before it. Only
one row per range partition ever meets in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_by(df: DataFrame, keys: list[str], order: list[Column], out: str = "position",
            partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + the number of rows of ``df`` that sort strictly before each row.

    ``keys`` are the columns the sort looks at and ``order`` the sort expressions over them
    (direction and NULL placement included); rows tied on all keys share a rank, as SQL
    ``RANK()`` gives.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    weighted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_w"))
    ranged = weighted.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    before = Window.partitionBy("_pid").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_before", F.coalesce(F.sum("_w").over(before), F.lit(0)))
    totals = ranged.groupBy("_pid").agg(F.sum("_w").alias("_size"))
    # One row per range partition: a bounded, tiny table.
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_pid", "_offset")
    renamed = [f"_key{i}" for i in range(len(keys))]
    ranks = (local.join(F.broadcast(offsets), "_pid")
             .select(*[F.col(k).alias(r) for k, r in zip(keys, renamed)],
                     (F.lit(1) + F.col("_offset") + F.col("_before")).cast("bigint").alias(out)))
    left = df.alias("_rows")
    cond = [F.col(f"_rows.{k}").eqNullSafe(F.col(r)) for k, r in zip(keys, renamed)]
    return left.join(ranks, cond).select(*[F.col(f"_rows.{c}") for c in df.columns], F.col(out))


def running_total(df: DataFrame, order: list[Column], weight: str, out: str,
                  partitions: int | None = None) -> DataFrame:
    """Add ``out``, the sum of ``weight`` over all rows up to and including each row.

    Rows are taken in ``order``, which must be a total order (ties make the split between tied
    rows arbitrary). The work is spread like :func:`rank_by`: range partitions are summed on
    their own and offset by the totals of the partitions before them.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id())
    upto = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_upto", F.sum(weight).over(upto))
    totals = ranged.groupBy("_pid").agg(F.sum(weight).alias("_size"))
    offsets = totals.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0))).select("_pid", "_offset")
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(out, (F.col("_offset") + F.col("_upto")).cast("bigint"))
            .drop("_pid", "_upto", "_offset"))
