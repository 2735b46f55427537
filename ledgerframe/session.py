"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins from runtime sizes (turning a
# small side into a broadcast only once its real size is known) and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # lower()/upper() through the JVM's own case mapping: the same results for names, without
    # loading the ICU tables into every executor (seconds per JVM, serialised across tasks).
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "ledgerframe",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings above; used by scripts and tests, not by library code."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions),
                       **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that must materialise intermediate tables or keep streaming state write below it, so
    that the data survives the loss of any executor. It is read from the session. Only a
    local-mode session without one gets a fresh temporary folder, since there the machine's
    disk is the whole cluster; on a cluster an unset folder is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs that write intermediate "
                               "data need a shared folder")
        root = tempfile.mkdtemp(prefix="ledgerframe-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/ledgerframe/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Change one of Spark's own settings for the jobs that run inside."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def materialize(df: DataFrame, name: str = "view", by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once as Parquet below the checkpoint root and return it read back.

    This cuts the lineage like ``checkpoint()`` does, so that later plans start from the stored
    rows and survive the loss of executors, but in one job instead of a count followed by a
    recomputing write, and later reads prune columns and push filters into the files. Filters on the
    columns ``by`` skip whole folders; these should have few different values and no empty texts.
    """
    path = run_folder(df.sparkSession, name)
    # Nothing reads the shuffle files of this job again, so they go at once and not with the session.
    with setting(df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
        df.write.partitionBy(*by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
