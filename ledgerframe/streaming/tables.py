"""Tables that streaming jobs keep current, written so that a replayed batch changes nothing.

:class:`BucketedTable` is keyed and hash-bucketed into Parquet partitions. An upsert rewrites
only the buckets its rows fall in: the old rows of those buckets minus the replaced keys, plus
the new rows, written with dynamic partition overwrite. Upserted rows carry absolute values,
never deltas, so applying the same batch twice gives the same table.

:class:`VersionedTable` keeps one complete copy per applied batch, ``<path>/v=<batch>``. A batch
whose version already exists is not applied again; readers take the newest complete version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..plans.load import path_exists
from ..session import materialize


def _ls(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


class BucketedTable:
    """A keyed Parquet table at ``path``, partitioned by ``pmod(xxhash64(keys), buckets)``."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: str,
                 buckets: int = 64):
        self.spark, self.path, self.keys, self.schema, self.buckets = (spark, path, keys, schema,
                                                                       buckets)
        self.columns = spark.createDataFrame([], schema).columns

    def _bucket(self) -> F.Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def exists(self) -> bool:
        # Dynamic partition overwrite leaves no _SUCCESS marker; the folder appears at the
        # first commit.
        return path_exists(self.spark, self.path)

    def read(self) -> DataFrame:
        if not self.exists():
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema + ", _bucket int").parquet(self.path) \
            .drop("_bucket")

    def upsert(self, rows: DataFrame) -> None:
        """Replace (or add) the rows of ``rows``' keys; other keys are kept."""
        cols = self.columns
        new = rows.select(*cols).withColumn("_bucket", self._bucket())
        if self.exists():
            old = self.spark.read.schema(self.schema + ", _bucket int").parquet(self.path)
            touched = new.select("_bucket").distinct()
            kept = (old.join(touched, "_bucket", "left_semi").alias("o")
                    .join(new.select(*self.keys).alias("n"),
                          [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in self.keys],
                          "left_anti"))
            merged = kept.select(*cols, "_bucket").unionByName(new)
        else:
            merged = new
        # The merged rows are read from the table they replace; materialise them first.
        merged = materialize(merged, "merged")
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("_bucket").parquet(self.path))


class VersionedTable:
    """One complete copy of a table per applied batch, below ``<path>/v=<batch>/<attempt>``.

    Each attempt writes a fresh folder, so a stopped attempt is never overwritten or removed;
    a version counts once one of its attempts has committed (``_SUCCESS``).
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def _complete(self) -> dict[int, str]:
        out = {}
        for name in _ls(self.spark, self.path):
            if not name.startswith("v="):
                continue
            for attempt in sorted(_ls(self.spark, f"{self.path}/{name}")):
                folder = f"{self.path}/{name}/{attempt}"
                if path_exists(self.spark, f"{folder}/_SUCCESS"):
                    out[int(name[2:])] = folder
                    break
        return out

    def versions(self) -> list[int]:
        return sorted(self._complete())

    def read(self, before: int | None = None) -> DataFrame:
        """The newest complete version (below ``before``, if given); empty if there is none."""
        done = self._complete()
        vs = sorted(v for v in done if before is None or v < before)
        if not vs:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(done[vs[-1]])

    def apply(self, batch_id: int, build) -> bool:
        """Write version ``batch_id`` as ``build(previous)``; False if it was already there."""
        if batch_id in self._complete():
            return False
        attempt = uuid.uuid4().hex[:12]
        build(self.read(before=batch_id)).write.mode("errorifexists").parquet(
            f"{self.path}/v={batch_id}/a={attempt}")
        return True
