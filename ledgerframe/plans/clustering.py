"""Storing a table so that searches by either of two columns read few of its files.

The rows are cut into slices by the first column and each slice into files by the second one. So a search by
the first column reads the files of its slice, and a search by the second one a file or two of each slice:
about the square root of all files either way.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, isqrt

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize

LEAST_FILES = 64
ROWS_A_FILE = 5_000_000


def write_clustered(table: DataFrame, path: str, first: str, second: str, rows_a_file: int = ROWS_A_FILE) -> None:
    """Write all rows of ``table`` to ``path`` as Parquet files, clustered by two columns.

    There are at least 64 files, or one for each row of a smaller table.
    """
    rows = table.count()
    sides = max(isqrt(LEAST_FILES), ceil((rows / rows_a_file) ** 0.5))
    if rows <= LEAST_FILES:
        # Too few rows to estimate ranges from; each is a file.
        place = F.row_number().over(Window.orderBy(first, second)) - 1
        whole = table.withColumn("_file", place)
        whole.repartitionByRange(max(rows, 1), "_file").drop("_file").write.parquet(path)
        return
    # Rows with the same value may have to be spread over files, so a number settles ties.
    tie = F.xxhash64(first, second, F.monotonically_increasing_id())
    slices = materialize(table.withColumn("_tie", tie).repartitionByRange(sides, first, "_tie")
                         .withColumn("_slice", F.spark_partition_id()), "slices")
    (slices.repartitionByRange(sides * sides + sides, "_slice", second, "_tie")
     .drop("_slice", "_tie").write.parquet(path))


def file_ranges(spark: SparkSession, path: str, first: str, second: str) -> DataFrame:
    """Each file's name, its rows, and the least and greatest value of both columns."""
    rows = spark.read.parquet(path).select(F.col("_metadata.file_name").alias("file"), first, second)
    a, b = (field.dataType.simpleString() for field in rows.schema.fields[1:])
    # Spark sorts all rows to find the least text of each group, so batches of rows are summed up first.
    parts = rows.mapInArrow(_batch_ranges, f"file string, rows long, first_least {a}, first_most {a}, "
                                           f"second_least {b}, second_most {b}")
    return parts.groupBy("file").agg(F.sum("rows").alias("rows"), *[
        (F.min(c) if c.endswith("least") else F.max(c)).alias(c) for c in parts.columns[2:]])


def _batch_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows and ranges of each file's part of a batch."""
    for batch in batches:
        for name in batch.column(0).unique():
            own = batch.filter(pc.equal(batch.column(0), name))
            ranges = [pc.min_max(column) for column in own.columns[1:]]
            values = [name, pa.scalar(own.num_rows, pa.int64()), *[r[end] for r in ranges for end in ("min", "max")]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([v.as_py()], v.type) for v in values],
                names=["file", "rows", "first_least", "first_most", "second_least", "second_most"])
