"""Loading export drops into typed, per-namespace tables, with a report of what happened.

The load follows the manifest of each drop:

1. Manifests are read and validated first; nothing is created or written before that. A drop
   without a valid manifest loads nothing and reports ``bad_manifest``.
2. Every declared table is created as a Parquet table partitioned by ``drop``, at
   ``<root>/<namespace>/<table>``, and registered in the session catalog as
   ``<prefix><namespace>.<table>``; a table is created even when no data arrives. Columns that a
   later drop declares are added to it.
3. Drops are loaded in groups. Rows of ``ok`` tables are written by column name, all drops of a
   group in one job per table. Malformed, empty and missing tables stay empty while others load. The
   landing lines are parsed once for all groups, and each group reads only its own records.
4. The report (status, source rows, rows that reached the table) of each group goes to a journal
   ``<root>/_load_report``; a drop is complete once its report rows are there.

A drop that is loaded again replaces all its earlier rows, also in tables that it no longer fills.
Loading into tables that already exist is refused before anything changes, unless one of these is
given: ``reset`` starts all declared namespaces anew (with ``only_drops``: only those drops are
loaded again), ``resume`` skips the drops that the journal marks complete, and ``replace`` loads
every given drop again beside the others.
"""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.ranking import running_total
from ..session import materialize, setting
from ..sources.landing import file_parts, folder_lines
from ..sources.tables import LEDGER_SCHEMAS
from .drops import Drops

REPORT_COLUMNS = ("drop", "namespace", "table_name", "status", "source_rows", "target_rows")
REPORT_TYPES = ("string", "string", "string", "string", "bigint", "bigint")
JOURNAL = "_load_report"
JOURNAL_SCHEMA = ", ".join(f"`{c}` {t}" for c, t in zip(REPORT_COLUMNS, REPORT_TYPES))
# Tables written at the same time; most are too small to keep a cluster busy.
WRITERS = 4
FEW_DROPS = 50
# Rows of a drop that one task writes; a smaller drop is one file.
ROWS_A_TASK = 1_000_000
# Journal status of a drop that is being loaded again.
STARTED = "started"


class LoadRefused(RuntimeError):
    """A load would write into tables that already exist and no reset was asked for."""


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def catalog_name(name: str) -> str:
    """A declared name as the catalog takes it: signs other than letters, digits and ``_`` are
    spelled by their code, as in ``my_x2d_table``."""
    return re.sub(r"[^0-9A-Za-z_]", lambda m: f"_x{ord(m[0]):x}_", name)


def common_type(types: list[str]) -> str:
    """The type that holds a column declared with several types: a decimal wide enough for all, or
    text for values of different kinds."""
    if len(types) == 1:
        return types[0]
    sizes = [re.fullmatch(r"DECIMAL\((\d+),(\d+)\)", t) for t in types]
    if not all(sizes):
        return "STRING"
    scale = max(int(m[2]) for m in sizes)
    whole = max(int(m[1]) - int(m[2]) for m in sizes)
    return f"DECIMAL({whole + scale},{scale})" if whole + scale <= 38 else "STRING"


def table_schemas(drops: Drops) -> dict[tuple[str, str], list[tuple[str, str]]]:
    """Each declared ``(namespace, table)`` and its columns, in declared order, with types.

    This is catalog metadata: one row per distinct declared column across all drops.
    """
    rows = (drops.columns.groupBy("namespace", "table_name", "column_name")
            .agg(F.collect_set("spark_type").alias("types"), F.min("position").alias("pos"))
            .collect())
    out: dict[tuple[str, str], list[tuple[int, str, str]]] = {}
    for r in rows:
        out.setdefault((r["namespace"], r["table_name"]), []).append(
            (r["pos"], r["column_name"], common_type(r["types"])))
    return {k: [(c, t) for _, c, t in sorted(v)] for k, v in sorted(out.items())}


class Warehouse:
    """Where loaded tables live: a root folder and the catalog names of its tables."""

    def __init__(self, spark: SparkSession, root: str, database_prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = database_prefix

    def database(self, namespace: str) -> str:
        return self.prefix + catalog_name(namespace)

    def table_name(self, namespace: str, table: str) -> str:
        return f"{_ident(self.database(namespace))}.{_ident(catalog_name(table))}"

    def path(self, namespace: str, table: str) -> str:
        return f"{self.root}/{catalog_name(namespace)}/{catalog_name(table)}"

    @property
    def journal(self) -> str:
        return f"{self.root}/{JOURNAL}"

    def registered(self, namespace: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.table_name(namespace, table))

    def exists(self, namespace: str, table: str) -> bool:
        return (self.registered(namespace, table)
                or path_exists(self.spark, self.path(namespace, table)))

    def tables(self, namespace: str) -> list[str]:
        """Catalog names of the tables in a namespace."""
        if not self.spark.catalog.databaseExists(self.database(namespace)):
            return []
        return [t.name for t in self.spark.catalog.listTables(self.database(namespace))
                if not t.isTemporary]

    def create(self, namespace: str, table: str, schema: list[tuple[str, str]]) -> None:
        """Register the table over its folder, or add the columns that it does not have yet."""
        name = self.table_name(namespace, table)
        if self.registered(namespace, table):
            known = {c.lower() for c in self.spark.table(name).columns}
            new = ", ".join(f"{_ident(c)} {t}" for c, t in schema if c not in known)
            if new:
                self.spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({new})")
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(self.database(namespace))} "
                       f"LOCATION '{self.root}/{catalog_name(namespace)}'")
        cols = ", ".join(f"{_ident(c)} {t}" for c, t in schema)
        self.spark.sql(f"CREATE TABLE {name} ({cols}, record_no BIGINT, "
                       f"`drop` STRING) USING parquet PARTITIONED BY (`drop`) "
                       f"LOCATION '{self.path(namespace, table)}'")
        if path_exists(self.spark, self.path(namespace, table)):
            # Rows that an earlier session loaded.
            self.spark.sql(f"MSCK REPAIR TABLE {name}")

    def write(self, namespace: str, table: str, rows: DataFrame, mode: str = "dynamic") -> None:
        """Write rows by column name; replaces the drops in ``rows``, or with the mode ``static``
        the whole table."""
        name = self.table_name(namespace, table)
        fields = self.spark.table(name).schema.fields
        ordered = rows.select(*[(F.col(_ident(f.name)) if f.name in rows.columns else F.lit(None))
                                .cast(f.dataType).alias(f.name) for f in fields])
        ordered.write.option("partitionOverwriteMode", mode).insertInto(name, overwrite=True)

    def clear(self, namespace: str) -> None:
        """Empty and unregister every table of a namespace."""
        for table in self.tables(namespace):
            name = f"{_ident(self.database(namespace))}.{_ident(table)}"
            nothing = self.spark.createDataFrame([], self.spark.table(name).schema)
            nothing.write.option("partitionOverwriteMode", "static").insertInto(name, overwrite=True)
            self.spark.sql(f"DROP TABLE {name}")

    def forget(self, namespaces: list[str], drops: list[str]) -> None:
        """Take the rows of some drops out of every table of the namespaces."""
        for namespace in namespaces:
            for table in self.tables(namespace):
                name = f"{_ident(self.database(namespace))}.{_ident(table)}"
                held = {r[0] for r in self.spark.sql(f"SHOW PARTITIONS {name}").select(
                    F.url_decode(F.substring_index("partition", "drop=", -1))).collect()}
                gone = ", ".join("PARTITION (`drop`='" + d.replace("\\", "\\\\").replace("'", "\\'") + "')"
                                 for d in sorted(held.intersection(drops)))
                if gone:
                    self.spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {gone}")

    def read(self, namespace: str, table: str) -> DataFrame:
        return self.spark.table(self.table_name(namespace, table))

    def completed_drops(self) -> DataFrame | None:
        """The report rows of all drops that are loaded completely; None before the first load."""
        if not path_exists(self.spark, self.journal):
            return None
        latest = F.max("entry").over(Window.partitionBy("drop"))
        return (self._entries().withColumn("_latest", latest)
                .where((F.col("entry") == F.col("_latest")) & (F.col("status") != STARTED)).select(*REPORT_COLUMNS))

    def _entries(self) -> DataFrame:
        return self.spark.read.schema(f"{JOURNAL_SCHEMA}, entry int").parquet(self.journal)

    def record(self, report: DataFrame, mode: str = "dynamic") -> None:
        """Put report rows in the journal as its latest entry, which counts for all drops in it.

        With the mode ``static``, earlier entries go.
        """
        last = self._entries().agg(F.max("entry")).first()[0] if path_exists(self.spark, self.journal) else None
        (report.select(*REPORT_COLUMNS, F.lit((last or 0) + 1).alias("entry")).write.mode("overwrite")
         .partitionBy("entry").option("partitionOverwriteMode", mode).parquet(self.journal))


def gathered(rows: DataFrame, number: str, drops: int | None = None) -> DataFrame:
    """Rows dealt by drop, to be written to a folder for each drop.

    Every task that meets a drop's rows puts a file there. ``number`` orders the rows of a drop, so that a large
    one has several tasks. With few ``drops``, Spark may take fewer tasks.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(*([tasks] if drops is None or drops > tasks else []),
                            "drop", F.floor(F.col(number) / ROWS_A_TASK))


def _bad_manifest_rows(drops: Drops) -> DataFrame:
    return drops.validity.where(~F.col("valid")).select(
        "drop", F.lit(None).cast("string").alias("namespace"),
        F.lit(None).cast("string").alias("table_name"), F.lit("bad_manifest").alias("status"),
        F.lit(None).cast("bigint").alias("source_rows"),
        F.lit(None).cast("bigint").alias("target_rows"))


def load_directory(spark: SparkSession, lines: DataFrame, root: str, reset: bool = False,
                   resume: bool = False, database_prefix: str = "",
                   only_drops: list[str] | None = None, chunk_lines: int | None = None,
                   replace: bool = False, group_size: int = 500, **reading: bool) -> DataFrame:
    """Load every drop of a landing table into ``root``; returns the load report.

    Report columns: ``drop, namespace, table_name, status, source_rows, target_rows``.
    ``only_drops`` restricts the load to the named drops (the others are left untouched). After
    each group of ``group_size`` drops (more, if there would be over eight groups) the journal is written,
    so that a load that was stopped can ``resume`` there. ``reading`` takes the options of
    :func:`~ledgerframe.sources.landing.csv_records`: ``crlf`` and ``mark_quoted_empty``, which
    loads ``""`` as an empty string.
    """
    if chunk_lines is not None:
        reading["chunk_lines"] = chunk_lines
    wh = Warehouse(spark, root, database_prefix)
    of_drop = file_parts(F.col("file_path"))[0]
    if only_drops is not None:
        lines = lines.where(of_drop.isin(list(only_drops)))
    journal = wh.completed_drops()
    if resume and journal is not None:
        done = journal.select(F.col("drop").alias("_done")).distinct()
        lines = lines.join(done, of_drop == F.col("_done"), "left_anti")

    drops = Drops(lines, **reading).settled(group_size=group_size)
    schemas = table_schemas(drops)
    existing = [f"{ns}.{t}" for ns, t in schemas if wh.exists(ns, t)]
    if existing and not (reset or resume or replace):
        raise LoadRefused(f"tables already exist: {', '.join(existing)}; load with reset=True "
                          f"to replace them")
    namespaces = {ns for ns, _ in schemas} if existing else set()
    if journal is not None:
        again = journal.join(drops.drop_names(), "drop", "left_semi")
        filled = {r[0] for r in again.select("namespace").distinct().collect() if r[0] is not None}
        if reset and only_drops is None:
            for ns in {ns for ns, _ in schemas}:
                wh.clear(ns)
        # Until such a drop is loaded again, it does not count as complete.
        wh.record(materialize(again.select("drop").distinct().select(
            "drop", *[F.lit(STARTED if c == "status" else None).cast(t).alias(c)
                      for c, t in zip(REPORT_COLUMNS[1:], REPORT_TYPES[1:])]), "started"),
                  "static" if reset and only_drops is None else "dynamic")
        namespaces |= filled
    for (ns, t), schema in schemas.items():
        wh.create(ns, t, schema)
    # Each drop has a folder in each table; by default Spark starts a task for every one to list its files.
    with setting(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism",
                 str(spark.sparkContext.defaultParallelism)):
        for group in drops.groups():
            # One short name for each drop of the group.
            names = sorted(r[0] for r in group.drop_names().collect())
            if names:
                wh.forget(sorted(namespaces), names)
                wh.record(_load_group(wh, group, schemas))

    full = wh.completed_drops()
    if full is None:
        return spark.createDataFrame([], JOURNAL_SCHEMA).select(*REPORT_COLUMNS)
    return full if only_drops is None else full.where(F.col("drop").isin(list(only_drops)))


def _load_group(wh: Warehouse, drops: Drops, schemas: dict) -> DataFrame:
    """Write the tables of some drops, all of which exist; returns the drops' report."""
    keys = ["drop", "namespace", "table_name"]
    names = [r[0] for r in drops.drop_names().collect()]
    own = F.col("drop").isin(names)
    # A few files can be looked for by name; of many, every part of the records holds some.
    path = F.col("file_path") if len(names) <= FEW_DROPS else F.lit(None)
    files: dict[tuple[str, str], list[str]] = {}
    for r in drops.statuses.where("status = 'ok'").select("namespace", "table_name", path).distinct().collect():
        files.setdefault((r[0], r[1]), []).append(r[2])
    filled = sorted(files)
    rows = [drops.typed_rows(*table, schemas[table], files[table] if len(names) <= FEW_DROPS else None)
            for table in filled]
    if len(names) > 1:
        rows = [gathered(r, "record_no", len(names)) for r in rows]
    with ThreadPoolExecutor(WRITERS) as pool:
        list(pool.map(lambda table, typed: wh.write(*table, typed), filled, rows))
    # Rows that reached the tables, read back from the tables themselves.
    counts = wh.spark.createDataFrame([], "drop string, namespace string, table_name string, target_rows bigint")
    for ns, t in filled:
        counts = counts.unionByName(
            wh.read(ns, t).where(own).groupBy("drop").agg(F.count(F.lit(1)).alias("target_rows"))
            .select("drop", F.lit(ns).alias("namespace"), F.lit(t).alias("table_name"), "target_rows"))
    report = drops.statuses.select(*keys, "status", "source_rows").join(counts, keys, "left").withColumn(
        "target_rows", F.coalesce("target_rows", F.lit(0)).cast("bigint"))
    return report.unionByName(_bad_manifest_rows(drops)).select(*REPORT_COLUMNS)


def load_folder(spark: SparkSession, folder: str, root: str, **options) -> DataFrame:
    """Load the CSV files of ``<folder>/<drop>/``, with either kind of line end, by :func:`load_directory`."""
    return load_directory(spark, folder_lines(spark, folder), root, crlf=True, **options)


def loaded_rows(spark: SparkSession, root: str, namespace: str, table: str,
                database_prefix: str = "") -> DataFrame:
    """A loaded table's rows with ``drop`` and ``namespace`` (empty if it was never created)."""
    wh = Warehouse(spark, root, database_prefix)
    return wh.read(namespace, table).withColumn("namespace", F.lit(namespace))


def reconcile_counts(report: DataFrame) -> DataFrame:
    """Per table whose file exists: source records, rows in the table and whether they agree."""
    return (report.where(F.col("source_rows").isNotNull())
            .select("drop", "namespace", "table_name", "source_rows", "target_rows",
                    (F.col("source_rows") == F.col("target_rows")).alias("ok")))


def create_declared_tables(spark: SparkSession, drops: Drops, root: str,
                           database_prefix: str = "") -> dict:
    """Create (empty if new) every table the valid manifests declare; returns their schemas."""
    wh = Warehouse(spark, root, database_prefix)
    schemas = table_schemas(drops)
    for (ns, t), schema in schemas.items():
        wh.create(ns, t, schema)
    return schemas


def _names_in(spark: SparkSession, sql: str) -> list[tuple[bool, list[str], int]]:
    """The qualified names in SQL text, as Spark's parser reads it: whether a name stands for a table (or
    else for columns), its parts, and where in the text it begins."""
    gateway = spark.sparkContext._gateway
    catalyst = "org.apache.spark.sql.catalyst."
    parts_of = {"UnresolvedRelation": lambda n: n.multipartIdentifier(), "UnresolvedAttribute": lambda n: n.nameParts(),
                "UnresolvedStar": lambda n: n.target().get() if n.target().isDefined() else None}
    todo, found = [spark._jsparkSession.sessionState().sqlParser().parsePlan(sql)], {}
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        parts = parts_of[kind](node) if kind in parts_of else None
        if parts is not None and parts.size() > 1 and node.origin().startIndex().isDefined():
            found[node.origin().startIndex().get()] = (
                kind == "UnresolvedRelation", [parts.apply(i).lower() for i in range(parts.size())])
        inner = [node.children(), node.innerChildren()]
        if is_instance_of(gateway, node, catalyst + "plans.QueryPlan"):
            inner.append(node.expressions())
        todo += [some.apply(i) for some in inner for i in range(some.size())]
        if is_instance_of(gateway, node, catalyst + "expressions.PlanExpression"):
            todo.append(node.plan())
    return [(table, parts, start) for start, (table, parts) in found.items()]


def run_sql(spark: SparkSession, sql: str, database_prefix: str = "") -> DataFrame:
    """Run SQL text over loaded tables named ``namespace.table``, case ignored.

    The catalog holds the databases under ``database_prefix``; the text uses the plain names. Only names of
    tables, and of columns that are qualified by such a table, are completed. Literals, comments and aliases
    that look the same stay. An empty prefix needs nothing of this: ``spark.sql`` finds the tables itself.
    """
    if not database_prefix:
        return spark.sql(sql)
    held = {db.name[len(database_prefix):].lower(): db.name for db in spark.catalog.listDatabases(database_prefix + "*")}
    names = _names_in(spark, sql)
    tables = {tuple(parts) for is_table, parts, _ in names if is_table and len(parts) == 2 and parts[0] in held}
    for _, parts, start in sorted(names, key=lambda n: n[2], reverse=True):
        if tuple(parts[:2]) in tables:
            sql = sql[:start] + re.sub(r"`[^`]*`|\w+", _ident(held[parts[0]]), sql[start:], count=1)
    return spark.sql(sql)


def loaded_namespaces(spark: SparkSession, root: str, table: str,
                      database_prefix: str = "") -> list[str]:
    """Namespaces in which a load under ``root`` created ``table``."""
    wh = Warehouse(spark, root, database_prefix)
    journal = wh.completed_drops()
    if journal is None:
        return []
    names = [r[0] for r in journal.where(F.col("table_name") == table)
             .select("namespace").distinct().collect()]
    return sorted(ns for ns in names if ns and wh.exists(ns, table))


def namespace_table(spark: SparkSession, root: str, namespace: str, table: str,
                    database_prefix: str = "") -> DataFrame:
    """A loaded ledger table with its ``drop`` column; empty with the ledger schema if absent."""
    wh = Warehouse(spark, root, database_prefix)
    if wh.registered(namespace, table):
        return wh.read(namespace, table)
    return spark.createDataFrame([], LEDGER_SCHEMAS[table] + ", record_no bigint, drop string")


def append_batches(spark: SparkSession, rows: DataFrame | None, batches: DataFrame,
                   batch_keys: list[str], columns: list[str], path: str,
                   table: str) -> DataFrame:
    """Append batches of rows to one standing table by column name, reporting its size.

    ``batches`` lists every batch (its ``batch_keys``), including those with no rows. All
    batches are appended in a single write job; ``table_rows`` is the table's row count right
    after each batch in ascending key order, as appending them one by one would leave it.
    Columns: the batch keys, ``appended_rows`` and ``table_rows``.
    """
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {_ident(table)} ({', '.join(columns)}) USING parquet "
                  f"LOCATION '{path}'")
    names = [c.split()[0] for c in columns]
    before = spark.table(table).count()
    if rows is not None:
        rows.select(*names).write.mode("append").saveAsTable(table)
        sizes = rows.groupBy(*batch_keys).agg(F.count(F.lit(1)).alias("appended_rows"))
    else:
        sizes = batches.select(*batch_keys).withColumn("appended_rows", F.lit(0).cast("bigint"))
    per_batch = (batches.select(*batch_keys).distinct().join(sizes, batch_keys, "left")
                 .withColumn("appended_rows", F.coalesce("appended_rows", F.lit(0))
                             .cast("bigint")))
    totals = running_total(per_batch, [F.col(k).asc_nulls_first() for k in batch_keys],
                           "appended_rows", "_so_far")
    return totals.select(*batch_keys, "appended_rows",
                         (F.lit(before) + F.col("_so_far")).cast("bigint").alias("table_rows"))
