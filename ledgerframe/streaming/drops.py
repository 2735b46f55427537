"""Loading export drops as they land.

A drop may come in several batches, and its files do not tell whether more will follow. The sender does: a
delivery note gives the number of files of each drop. Arrivals are kept until that many files are there; then
the drop is loaded, once and whole. A batch that runs again after a restart replaces its own arrivals, and
finds the drops that it had loaded in the journal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans import load as ld
from ..session import materialize
from ..sources.landing import file_parts


def _keep(batch: DataFrame, epoch: int, kept_in: str) -> DataFrame:
    """Keep the landing lines of a batch; returns all lines so far, with their batch and drop."""
    schema = "file_path string, line_no bigint, line string, batch bigint, drop string"
    lines = batch.withColumn("drop", file_parts(F.col("file_path"))[0]).withColumn("batch", F.lit(epoch))
    (ld.gathered(lines, "line_no")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch", "drop").parquet(kept_in))
    return batch.sparkSession.read.schema(schema).parquet(kept_in)


def arrivals(batch: DataFrame, epoch: int, kept_in: str) -> DataFrame:
    """Keep the landing lines of a batch; returns all lines so far of the drops that it adds to."""
    kept = _keep(batch, epoch, kept_in)
    touched = kept.where(F.col("batch") == epoch).select("drop").distinct()
    return kept.join(touched, "drop", "left_semi").select("file_path", "line_no", "line")


def _complete(batch: DataFrame, epoch: int, kept_in: str, notes: DataFrame) -> DataFrame:
    """Keep which files a batch brings; returns the drops of which all files have arrived."""
    (batch.select(file_parts(F.col("file_path"))[0].alias("drop"), "file_path").distinct()
     .withColumn("batch", F.lit(epoch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch").parquet(kept_in))
    here = (batch.sparkSession.read.schema("drop string, file_path string, batch bigint").parquet(kept_in)
            .groupBy("drop").agg(F.countDistinct("file_path").alias("arrived")))
    return here.join(notes.select("drop", "files"), "drop").where("arrived >= files").select("drop").distinct()


def start_drop_load(lines_stream: DataFrame, notes: Callable[[], DataFrame], root: str, checkpoint: str,
                    database_prefix: str = "", trigger: dict | None = None) -> StreamingQuery:
    """Load each drop into ``root`` once all its files have arrived; the journal is the load report.

    ``notes`` is called for each batch and returns the delivery notes so far: ``drop`` and ``files``, the
    number of its files, the manifest included. The lines of one file arrive together. A drop without a note
    waits for it, until any later batch. Files that come after a drop was loaded do not change it.
    """
    spark = lines_stream.sparkSession

    def sink(batch: DataFrame, epoch: int) -> None:
        kept = _keep(batch, epoch, f"{root}/_arrived")
        ready = _complete(batch, epoch, f"{root}/_files", notes())
        done = ld.Warehouse(spark, root, database_prefix).completed_drops()
        if done is not None:
            ready = ready.join(done.select("drop").distinct(), "drop", "left_anti")
        ready = materialize(ready, "ready")
        if not ready.isEmpty():
            ld.load_directory(spark, kept.join(ready, "drop", "left_semi").select("file_path", "line_no", "line"),
                              root, replace=True, database_prefix=database_prefix)

    return (lines_stream.writeStream.foreachBatch(sink)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def load_report(spark, root: str, database_prefix: str = "") -> DataFrame:
    """The current load report: every journalled drop and table."""
    wh = ld.Warehouse(spark, root, database_prefix)
    journal = wh.completed_drops()
    if journal is None:
        return spark.createDataFrame([], "drop string, namespace string, table_name string, "
                                         "status string, source_rows bigint, "
                                         "target_rows bigint")
    return journal.select(*ld.REPORT_COLUMNS)
