"""Custom attributes kept current per guid while export drops land.

The current attributes of a guid are the rows of the greatest drop that loaded any for it, whatever the
order in which drops arrive. Two tables are kept: what each drop loaded, and the current rows. A batch
looks only at the guids of the drops that it adds to. Usually their current rows and the new ones decide.
Only where a drop loses rows, because more of its file has arrived and turned out bad, are earlier drops
read again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.drops import Drops
from ..plans.load import gathered, path_exists
from ..session import materialize
from ..sources.landing import MANIFEST_NAME, file_parts
from .drops import arrivals
from .tables import BucketedTable

TABLE = "custom_fields"
COLUMNS = [("custom_guid", "STRING"), ("custom_date", "DATE"), ("custom_text", "STRING"),
           ("custom_numeric", "DECIMAL(38,4)")]
KEY = ["namespace", "custom_guid"]
SCHEMA = ", ".join(["namespace string", "drop string", "record_no bigint", *[f"{c} {t}" for c, t in COLUMNS]])


def loaded_attributes(lines: DataFrame) -> DataFrame:
    """The attribute rows that a load of the drops in ``lines`` gives, without those that have no guid."""
    drops = Drops(lines).settled()
    namespaces = drops.statuses.where((F.col("table_name") == TABLE) & (F.col("status") == "ok")).select("namespace")
    rows = [drops.typed_rows(r[0], TABLE, COLUMNS).withColumn("namespace", F.lit(r[0]))
            for r in namespaces.distinct().collect()]
    none = lines.sparkSession.createDataFrame([], SCHEMA)
    return reduce(DataFrame.unionByName, rows, none).where("custom_guid is not null")


def merge_attributes(spark: SparkSession, root: str, drops: DataFrame, new: DataFrame) -> None:
    """Replace what ``drops`` (a column drop) loaded before by ``new``, and bring the current rows up to date.

    The table of loaded rows is written last, so a merge that was stopped can simply run again.
    """
    path, current = f"{root}/loaded", _current(spark, root)
    loaded = (spark.read.schema(SCHEMA).parquet(path) if path_exists(spark, path)
              else spark.createDataFrame([], SCHEMA)).where("custom_guid is not null")
    touched = (loaded.join(drops, "drop", "left_semi").select(*KEY).unionByName(new.select(*KEY)).distinct())
    held = materialize(current.read().where("record_no is not null").join(touched, KEY, "left_semi"), "held")

    newest = new.groupBy(*KEY).agg(F.max("drop").alias("has"))
    lost = (held.join(drops, "drop", "left_semi").select(*KEY, "drop").distinct().join(newest, KEY, "left")
            .where(F.col("has").isNull() | (F.col("has") < F.col("drop"))).select(*KEY))
    rows = new.unionByName(held.join(drops, "drop", "left_anti"))
    if not lost.isEmpty():
        rows = rows.unionByName(loaded.join(drops, "drop", "left_anti").join(lost, KEY, "left_semi"))
    best = rows.groupBy(*KEY).agg(F.max("drop").alias("drop"))
    # A guid that no drop has any more keeps one row without a record number in place of its old ones.
    gone = touched.join(best, KEY, "left_anti")
    current.upsert(rows.join(best, [*KEY, "drop"], "left_semi").unionByName(gone, allowMissingColumns=True))
    # The same for drops: each leaves a row without a guid, so that its earlier rows are always replaced.
    (gathered(new.unionByName(drops, allowMissingColumns=True), "record_no").write.mode("overwrite").partitionBy("drop")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def _current(spark: SparkSession, root: str) -> BucketedTable:
    return BucketedTable(spark, f"{root}/current", KEY, SCHEMA)


def start_current_attributes(lines_stream: DataFrame, root: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Keep the current attributes below ``root`` up to date with a stream of landing lines."""
    spark = lines_stream.sparkSession
    drop, name = file_parts(F.col("file_path"))

    def sink(batch: DataFrame, epoch: int) -> None:
        own = batch.where((name == MANIFEST_NAME) | (F.lower(name) == f"{TABLE}.csv"))
        lines = materialize(arrivals(own, epoch, f"{root}/_arrived"), "arrived")
        drops = materialize(lines.select(drop.alias("drop")).distinct(), "touched")
        merge_attributes(spark, root, drops, materialize(loaded_attributes(lines), "attributes"))

    return (lines_stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def current_attributes(spark: SparkSession, root: str) -> DataFrame:
    """namespace, custom_guid, drop, record_no and the typed columns of every current attribute row."""
    return (_current(spark, root).read().where("record_no is not null")
            .select("namespace", "custom_guid", "drop", "record_no", *[c for c, _ in COLUMNS[1:]]))
