"""Everything known about a set of export drops before anything is written.

:class:`Drops` derives, lazily and on Spark, the files, CSV records, manifests, file matches,
header bindings, per-table statuses and typed cells of the drops in a landing table. The
loader (:mod:`ledgerframe.plans.load`) writes from it; the inspection jobs read it directly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..functions.declared_types import cast_fails, cast_field, dynamic_value, is_missing
from ..operators.ranking import running_total
from ..sources import manifest as mf
from ..sources.landing import DEFAULT_CHUNK_LINES, MANIFEST_NAME, csv_records, file_parts, landing_files

STATUSES = ("ok", "missing", "empty", "malformed")
# Each group of drops takes the same number of jobs, so there are only so many groups.
MOST_GROUPS = 8


class Drops:
    """Lazy views over the drops of a landing table (``file_path, line_no, line``)."""

    def __init__(self, lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES,
                 records: DataFrame | None = None, files: DataFrame | None = None,
                 **reading: bool):
        """``reading``: how :func:`~ledgerframe.sources.landing.csv_records` reads the files."""
        self.lines = lines
        self.spark = lines.sparkSession
        self._chunk_lines = chunk_lines
        self._records = records
        self._files = files
        self._reading = reading
        self._numbered: DataFrame | None = None

    # -- files and records -------------------------------------------------------------------
    @cached_property
    def files(self) -> DataFrame:
        return self._files if self._files is not None else landing_files(self.lines)

    @cached_property
    def records(self) -> DataFrame:
        if self._records is not None:
            return self._records
        return csv_records(self.lines, self._chunk_lines, **self._reading)

    def materialized(self, group_size: int | None = None) -> "Drops":
        """A copy whose files and records are written once below the shared checkpoint folder.

        The record scan feeds many branches of a load; storing it cuts its lineage so that it
        runs once and survives the loss of executors. With more than ``group_size`` drops, the records
        of each group of drops are stored in a folder of their own, see :meth:`groups`.
        """
        files = materialize(self.files, "files")
        # Only the parsed fields are kept; the raw record text is not needed downstream.
        fields = csv_records(self.lines, self._chunk_lines, store=True, **self._reading).select(
            "file_path", "record_no", "fields")
        names = files.select("drop").distinct()
        count = names.count()
        if group_size is None or count <= group_size:
            return Drops(self.lines, self._chunk_lines, materialize(fields, "records"), files, **self._reading)
        group_size = max(group_size, ceil(count / MOST_GROUPS))
        place = running_total(names.withColumn("_one", F.lit(1)), [F.col("drop")], "_one", "_place")
        numbered = materialize(place.select(F.col("drop").alias("_drop"), F.floor(
            (F.col("_place") - 1) / group_size).cast("int").alias("_group")), "groups")
        fields = fields.join(numbered, file_parts(F.col("file_path"))[0] == F.col("_drop")).drop("_drop")
        stored = Drops(self.lines, self._chunk_lines, materialize(fields, "records", by=["_group"]), files,
                       **self._reading)
        stored._numbered = numbered
        return stored

    METADATA = ("validity", "columns", "matches", "headers", "bindings", "bound_sets", "file_counts",
                "cast_failures", "statuses")

    def settled(self, last: str = "statuses", group_size: int | None = None) -> "Drops":
        """Materialised records plus stored metadata views, in dependency order up to ``last``.

        The metadata views (manifest columns, file matches, header bindings, per-file counts,
        statuses) are small next to the records but feed each other many times over; keeping
        each one once stops every plan from repeating the whole chain beneath it.
        """
        d = self if self._records is not None else self.materialized(group_size)
        for name in self.METADATA[:self.METADATA.index(last) + 1]:
            setattr(d, name, materialize(getattr(d, name), name))
        return d

    def groups(self) -> Iterator["Drops"]:
        """The settled drops in groups, in the order of their names. Each reads only its own records."""
        if self._numbered is None:
            yield self
            return
        for i in range(self._numbered.agg(F.max("_group")).first()[0] + 1):
            names = [r[0] for r in self._numbered.where(F.col("_group") == i).collect()]
            own = F.col("drop").isin(names)
            group = Drops(self.lines, self._chunk_lines, self.records.where(F.col("_group") == i),
                          self.files.where(own), **self._reading)
            for name in self.METADATA:
                view = getattr(self, name)
                setattr(group, name, view.where(own) if "drop" in view.columns else view)
            yield group

    def drop_names(self) -> DataFrame:
        return self.files.select("drop").distinct()

    # -- manifests ---------------------------------------------------------------------------
    @cached_property
    def _manifest_files(self) -> DataFrame:
        """Records of the manifests; where none are stored yet, only the manifests' lines are read."""
        if self._records is not None:
            return self._records
        lines = self.lines.where(F.col("file_path").endswith("/" + MANIFEST_NAME))
        return csv_records(lines, self._chunk_lines, **self._reading)

    @cached_property
    def manifest_records(self) -> DataFrame:
        return mf.manifest_records(self.files, self._manifest_files)

    @cached_property
    def validity(self) -> DataFrame:
        return mf.manifest_validity(self.files, self._manifest_files, self.manifest_records)

    @cached_property
    def columns(self) -> DataFrame:
        return mf.declared_columns(self.manifest_records, self.validity)

    @cached_property
    def tables(self) -> DataFrame:
        return mf.declared_tables(self.columns)

    @cached_property
    def spark_types(self) -> list[str]:
        """Distinct declared Spark types (a handful; collected to build static casts)."""
        return sorted(r[0] for r in self.columns.select("spark_type").distinct().collect())

    # -- matching and binding ----------------------------------------------------------------
    @cached_property
    def matches(self) -> DataFrame:
        """Per declared table: ``file_path, file_name`` of the file named TABLE_NAME.csv (any
        case), NULL when there is none; the smallest name wins if several differ only in case."""
        data_files = (self.files.where(F.col("file_name") != MANIFEST_NAME)
                      .select("drop", F.lower("file_name").alias("_lname"),
                              F.struct("file_name", "file_path").alias("_f"))
                      .groupBy("drop", "_lname").agg(F.min("_f").alias("_f")))
        t = self.tables.withColumn("_lname", F.concat(F.col("table_name"), F.lit(".csv")))
        return (t.join(data_files, ["drop", "_lname"], "left")
                .select("drop", "namespace", "table_name", F.col("_f.file_path").alias("file_path"),
                        F.col("_f.file_name").alias("file_name")))

    @cached_property
    def headers(self) -> DataFrame:
        return self.records.where((F.col("record_no") == 1) & F.col("fields").isNotNull()).select(
            "file_path", F.col("fields").alias("header"))

    @cached_property
    def data_records(self) -> DataFrame:
        """Records after the header with ``n_header`` and ``well_formed`` (equal field count)."""
        h = self.headers.select("file_path", F.size("header").alias("n_header"))
        return (self.records.where((F.col("record_no") > 1) & F.col("fields").isNotNull())
                .join(h, "file_path")
                .select("file_path", (F.col("record_no") - 1).alias("record_no"), "fields",
                        "n_header", (F.size("fields") == F.col("n_header")).alias("well_formed")))

    @cached_property
    def file_counts(self) -> DataFrame:
        """Per file with records: ``data_rows``, ``bad_rows`` (wrong field count) and ``unfinished``
        (the file ends inside quotes)."""
        counts = self.data_records.groupBy("file_path").agg(
            F.count(F.lit(1)).alias("data_rows"),
            F.count_if(~F.col("well_formed")).alias("bad_rows"))
        read = self.records.groupBy("file_path").agg(
            F.bool_or(F.col("fields").isNull()).alias("unfinished"))
        return (read.join(counts, "file_path", "left")
                .select("file_path", F.coalesce("data_rows", F.lit(0)).alias("data_rows"),
                        F.coalesce("bad_rows", F.lit(0)).alias("bad_rows"), "unfinished"))

    @cached_property
    def bindings(self) -> DataFrame:
        """Per declared column of a table whose file has a header: its 1-based header index."""
        header_fields = self.headers.select(
            "file_path", F.posexplode("header").alias("_i", "_name")).select(
            "file_path", (F.col("_i") + 1).alias("_idx"),
            F.lower(F.trim("_name")).alias("column_name"))
        first_idx = header_fields.groupBy("file_path", "column_name").agg(
            F.min("_idx").alias("source_index"))
        with_file = (self.matches.where(F.col("file_path").isNotNull())
                     .join(self.headers.select("file_path"), "file_path", "left_semi"))
        cols = self.columns.join(with_file, ["drop", "namespace", "table_name"])
        return (cols.join(first_idx, ["file_path", "column_name"], "left")
                .select("drop", "namespace", "table_name", "file_path", "file_name", "position",
                        "column_name", "spark_type", F.col("source_index").cast("int")))

    @cached_property
    def bound_sets(self) -> DataFrame:
        """Per (table, file): the array of bound columns and a name-to-index map."""
        b = self.bindings.where(F.col("source_index").isNotNull())
        return b.groupBy("drop", "namespace", "table_name", "file_path").agg(
            F.collect_list(F.struct("column_name", "spark_type", "source_index")).alias("bound"),
            F.map_from_entries(F.collect_list(F.struct("column_name", "source_index")))
            .alias("bind"),
            F.map_from_entries(F.collect_list(F.struct("column_name", "spark_type")))
            .alias("declared"))

    # -- typed cells and statuses ------------------------------------------------------------
    @cached_property
    def cells(self) -> DataFrame:
        """One row per well-formed data record and bound column, with value text and failure."""
        bound = self.bindings.where(F.col("source_index").isNotNull())
        recs = self.data_records.where("well_formed").select("file_path", "record_no", "fields")
        raw = F.try_element_at("fields", F.col("source_index"))
        value, failed = dynamic_value(F.col("raw"), F.col("spark_type"), self.spark_types)
        return (recs.join(bound, "file_path")
                .select("drop", "namespace", "table_name", "record_no", "column_name",
                        "spark_type", raw.alias("raw"))
                .select("*", value.alias("value"), failed.alias("failed")))

    @cached_property
    def cast_failures(self) -> DataFrame:
        """Per (table, file): number of well-formed records with a field that fails its cast."""
        recs = self.data_records.where("well_formed").select("file_path", "fields")
        types = self.spark_types

        def fails(b):
            return cast_fails(F.try_element_at(F.col("fields"), b["source_index"]), b["spark_type"], types)

        # Any text is a STRING, so only the other columns need a look.
        typed = F.filter("bound", lambda b: b["spark_type"] != "STRING")
        return (recs.join(self.bound_sets.select("drop", "namespace", "table_name", "file_path",
                                                 typed.alias("bound")).where(F.size("bound") > 0), "file_path")
                .groupBy("drop", "namespace", "table_name")
                .agg(F.count_if(F.exists("bound", fails)).alias("failed_rows")))

    @cached_property
    def statuses(self) -> DataFrame:
        """Per declared table of a valid drop: ``file_path, file_name, status, source_rows``."""
        bound = self.bound_sets.select("drop", "namespace", "table_name",
                                       F.size("bound").alias("_bound"))
        s = (self.matches.join(self.file_counts, "file_path", "left")
             .join(bound, ["drop", "namespace", "table_name"], "left")
             .join(self.cast_failures, ["drop", "namespace", "table_name"], "left"))
        status = (F.when(F.col("file_path").isNull(), "missing")
                  .when(F.col("unfinished"), "malformed")
                  .when(F.coalesce(F.col("data_rows"), F.lit(0)) == 0, "empty")
                  .when(F.col("bad_rows") > 0, "malformed")
                  .when(F.coalesce(F.col("_bound"), F.lit(0)) == 0, "malformed")
                  .when(F.coalesce(F.col("failed_rows"), F.lit(0)) > 0, "malformed")
                  .otherwise("ok"))
        source_rows = F.when(F.col("file_path").isNotNull(),
                             F.coalesce(F.col("data_rows"), F.lit(0)))
        return s.select("drop", "namespace", "table_name", "file_path", "file_name",
                        status.alias("status"), source_rows.cast("bigint").alias("source_rows"))

    def typed_rows(self, namespace: str, table: str, schema: list[tuple[str, str]],
                   files: list[str] | None = None) -> DataFrame:
        """Rows of ``namespace.table`` from every drop where it is ok, typed by ``schema``.

        ``schema`` is the table's ``(column, spark type)`` list; see :meth:`typed`. With ``files``, the paths
        of the table's files, the stored records of other files are passed over.
        """
        ok = (self.statuses.where((F.col("status") == "ok") & (F.col("namespace") == namespace)
                                  & (F.col("table_name") == table))
              .select("drop", "namespace", "table_name", "file_path"))
        binds = ok.join(self.bound_sets, ["drop", "namespace", "table_name", "file_path"])
        recs = self.data_records if files is None else self.data_records.where(F.col("file_path").isin(files))
        recs = recs.join(binds.select("drop", "file_path", "bind", "declared"), "file_path")
        return self.typed(recs, schema)

    def typed(self, recs: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
        """``drop, record_no`` and the columns of ``schema`` of records with their drop's bindings.

        A column that a drop does not declare, or whose file lacks it, is NULL. Each value is read
        as its own drop declares it and then takes the table's type.
        """
        def value(i: int, name: str, to: str) -> Column:
            raw, declared = F.col(f"_raw{i}"), F.col(f"_type{i}")
            kinds = [k for k in self.spark_types if to in ("STRING", k) or k[:7] == to[:7] == "DECIMAL"]
            each = [F.when(declared == k, cast_field(raw, k).cast(to)) for k in kinds]
            return F.coalesce(F.lit(None).cast(to), *each).alias(name)

        # Texts are looked up once, before the casts that name them several times.
        names = [F.lit(c) for c, _ in schema]
        texts = recs.select(
            "drop", "record_no",
            *[F.try_element_at("fields", F.try_element_at("bind", c)).alias(f"_raw{i}") for i, c in enumerate(names)],
            *[F.try_element_at("declared", c).alias(f"_type{i}") for i, c in enumerate(names)])
        return texts.select("drop", "record_no", *[value(i, c, t) for i, (c, t) in enumerate(schema)])

    def missing_cells(self) -> DataFrame:
        """Cells whose text stands for NULL, with the token that marked them ('' for empty)."""
        c = self.cells
        return c.where(is_missing(F.col("raw"), F.col("spark_type"))).select(
            "drop", "namespace", "table_name", "column_name", F.col("raw").alias("token"))
