"""Runnable jobs over the landing table of export drops (``<folder>/landing_lines.parquet``).

Inspection jobs only read; load jobs write their tables into a fresh folder below the session's
checkpoint folder and return what they wrote, read back from the written tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators import history
from .plans import load as ld
from .plans import quarantine
from .plans.changes import refresh_changes as changes_of
from .plans.drops import Drops
from .plans.proposal import propose_manifest as proposal_of
from .plans.proposal import write_manifest
from .plans.standing import KEYS, POSTINGS, ledger_reports, merge_drops, standing_tables
from .session import materialize, run_folder
from .sources.landing import MANIFEST_NAME, file_parts
from .sources import manifest as mf
from .sources.tables import read_table

LEDGER_NAMESPACE = "dbo"


def landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "landing_lines")


def drops_of(spark: SparkSession, folder: str, settle: str | None = None) -> Drops:
    """The drops of a folder's landing table.

    With ``settle``, records and the metadata views up to the named one are stored once first, for
    the views that stack statuses, bindings and casts on top of each other.
    """
    d = Drops(landing(spark, folder))
    return d.settled(settle) if settle else d


# -- inspection -------------------------------------------------------------------------------
def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    d = drops_of(spark, folder)
    # A pattern, not lower(): the extension test runs on every record.
    return (d.records.where(F.col("file_path").rlike(r"(?i)\.csv\z") & F.col("fields").isNotNull())
            .select("file_path", "record_no", "fields"))


def file_discovery(spark: SparkSession, folder: str) -> DataFrame:
    return (drops_of(spark, folder).files.where(F.col("file_name") != MANIFEST_NAME)
            .select("drop", "file_name", "bytes"))


def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    return drops_of(spark, folder).manifest_records.select(
        "drop", "record_no", *mf.MANIFEST_FIELDS)


def distinct_tables(spark: SparkSession, folder: str) -> DataFrame:
    return mf.distinct_tables(drops_of(spark, folder).manifest_records)


def ordered_columns(spark: SparkSession, folder: str) -> DataFrame:
    return drops_of(spark, folder).columns.select(
        "drop", "namespace", "table_name", F.col("position").cast("int"), "column_name",
        F.trim("data_type").alias("data_type"))


def column_definitions(spark: SparkSession, folder: str) -> DataFrame:
    return mf.column_definitions(drops_of(spark, folder).columns)


def match_files(spark: SparkSession, folder: str) -> DataFrame:
    return drops_of(spark, folder).matches.select("drop", "namespace", "table_name", "file_name")


def tables_without_file(spark: SparkSession, folder: str) -> DataFrame:
    return (drops_of(spark, folder).matches.where(F.col("file_name").isNull())
            .select("drop", "namespace", "table_name"))


def load_status(spark: SparkSession, folder: str) -> DataFrame:
    return drops_of(spark, folder, settle="statuses").statuses.select("drop", "namespace", "table_name",
                                                   "file_name", "status")


def project_declared(spark: SparkSession, folder: str) -> DataFrame:
    return drops_of(spark, folder, settle="bindings").bindings.select(
        "drop", "namespace", "table_name", F.col("position").cast("int"), "column_name",
        "source_index")


def fill_absent(spark: SparkSession, folder: str) -> DataFrame:
    d = drops_of(spark, folder, settle="bindings")
    return (d.bindings.where(F.col("source_index").isNull())
            .join(d.file_counts, "file_path")
            .select("drop", "namespace", "table_name", "column_name",
                    F.col("data_rows").alias("rows")))


def namespace_fanout(spark: SparkSession, folder: str) -> DataFrame:
    d = drops_of(spark, folder, settle="statuses")
    fed = d.matches.where(F.col("file_path").isNotNull())
    shared = (fed.groupBy("drop", "file_path").agg(F.countDistinct("namespace").alias("_ns"))
              .where(F.col("_ns") >= 2).select("drop", "file_path"))
    cols = (d.columns.groupBy("drop", "namespace", "table_name")
            .agg(F.sort_array(F.collect_list(F.struct("position", "column_name"))).alias("_c"))
            .select("drop", "namespace", "table_name",
                    F.transform("_c", lambda c: c["column_name"]).alias("columns")))
    st = d.statuses.select("drop", "namespace", "table_name", "status", "source_rows")
    return (fed.join(shared, ["drop", "file_path"], "left_semi")
            .join(cols, ["drop", "namespace", "table_name"])
            .join(st, ["drop", "namespace", "table_name"])
            .select("drop", "file_name", "namespace", "table_name", "columns",
                    F.when(F.col("status") == "ok", F.col("source_rows")).otherwise(F.lit(0))
                    .cast("bigint").alias("rows")))


def typed_tables(spark: SparkSession, folder: str) -> DataFrame:
    """The typed schema of every declared table; the empty tables are created as well."""
    d = drops_of(spark, folder)
    root = run_folder(spark, "typed_tables")
    ld.create_declared_tables(spark, d, root, database_prefix=_prefix(root))
    return d.columns.select("drop", "namespace", "table_name", F.col("position").cast("int"),
                            "column_name", "spark_type")


def cast_declared(spark: SparkSession, folder: str) -> DataFrame:
    return drops_of(spark, folder, settle="bindings").cells.select(
        "drop", "namespace", "table_name", F.col("record_no").cast("bigint"), "column_name",
        "raw", "value", "failed")


def null_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return (drops_of(spark, folder, settle="bindings").missing_cells()
            .groupBy("drop", "namespace", "table_name", "column_name", "token")
            .agg(F.count(F.lit(1)).alias("n")))


# -- loads ------------------------------------------------------------------------------------
def _prefix(root: str) -> str:
    return "l" + root.rsplit("-", 1)[-1] + "_"


def _load(spark: SparkSession, folder: str, name: str, source: str = "landing_lines"):
    root = run_folder(spark, name)
    report = ld.load_directory(spark, read_table(spark, folder, source), root,
                               database_prefix=_prefix(root))
    return root, report


def load_directory(spark: SparkSession, folder: str) -> DataFrame:
    return _load(spark, folder, "load_directory")[1]


def reconcile_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ld.reconcile_counts(_load(spark, folder, "reconcile_counts")[1])


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load all drops, then load them again with reset; returns the second report."""
    root = run_folder(spark, "full_refresh")
    lines = landing(spark, folder)
    ld.load_directory(spark, lines, root, database_prefix=_prefix(root))
    return ld.load_directory(spark, lines, root, reset=True, database_prefix=_prefix(root))


def _loaded(spark, root, table, columns):
    parts = []
    for ns in ld.loaded_namespaces(spark, root, table, _prefix(root)):
        df = ld.loaded_rows(spark, root, ns, table, _prefix(root))
        parts.append(df.select("drop", "namespace", F.col("record_no").cast("bigint"),
                               *[F.col(c) if c in df.columns else F.lit(None).alias(c)
                                 for c in columns]))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _load_table(spark, folder, table, columns, types, source="landing_lines"):
    root, _ = _load(spark, folder, f"load_{table}", source)
    out = _loaded(spark, root, table, columns)
    if out is None:
        schema = ", ".join(["drop string", "namespace string", "record_no bigint"]
                           + [f"{c} {t}" for c, t in zip(columns, types)])
        return spark.createDataFrame([], schema)
    return out.select("drop", "namespace", "record_no",
                      *[F.col(c).cast(t) for c, t in zip(columns, types)])


def load_members(spark: SparkSession, folder: str, source: str = "landing_lines") -> DataFrame:
    return _load_table(spark, folder, "members",
                       ["member_guid", "first_name", "last_name", "dob"],
                       ["string", "string", "string", "date"], source)


def member_history(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily drops and follow each member's names and birth date through them."""
    members = load_members(spark, folder, "daily_lines")
    return history.member_history(members.where(F.col("namespace") == LEDGER_NAMESPACE))


def postings_with_names(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily drops and give each posting the name that its account's owner bore that day."""
    root, _ = _load(spark, folder, "postings_with_names", "daily_lines")
    members, accounts, postings = (ld.namespace_table(spark, root, LEDGER_NAMESPACE, t, _prefix(root))
                                   for t in ("members", "accounts", "transactions"))
    return history.postings_with_names(postings, accounts, history.member_history(members))


def refresh_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that each of the daily drops adds to and removes from each table, as full refreshes."""
    return changes_of(Drops(read_table(spark, folder, "daily_lines")).settled())


def propose_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Propose a manifest for the data files of the daily drops, and write it as a manifest file."""
    drops = Drops(read_table(spark, folder, "daily_lines")).materialized()
    proposal = materialize(proposal_of(drops), "proposal")
    write_manifest(proposal, run_folder(spark, "proposed_manifest"))
    return proposal


def load_with_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sound records of all drops; returns the others with the reasons."""
    root = run_folder(spark, "load_with_quarantine")
    return quarantine.load_with_quarantine(spark, landing(spark, folder), root, _prefix(root))


def load_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return _load_table(spark, folder, "accounts",
                       ["account_guid", "member_guid", "creation_date"],
                       ["string", "string", "date"])


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _load_table(spark, folder, "transactions",
                       ["account_guid", "transaction_amount", "post_date"],
                       ["string", "decimal(38,2)", "date"])


def load_custom_fields(spark: SparkSession, folder: str) -> DataFrame:
    return _load_table(spark, folder, "custom_fields",
                       ["custom_guid", "custom_date", "custom_text", "custom_numeric"],
                       ["string", "date", "string", "decimal(38,4)"])


def load_openings(spark: SparkSession, folder: str) -> DataFrame:
    root, _ = _load(spark, folder, "load_openings")
    parts = []
    for table, product, col in (("checking", "checking", "starting_balance"),
                                ("loans", "loan", "starting_debt")):
        df = _loaded(spark, root, table, ["account_guid", col])
        if df is not None:
            parts.append(df.select("drop", "namespace", "record_no",
                                   F.lit(product).alias("product"), "account_guid",
                                   F.col(col).cast("decimal(38,2)").alias("opening")))
    if not parts:
        return spark.createDataFrame([], "drop string, namespace string, record_no bigint, "
                                         "product string, account_guid string, "
                                         "opening decimal(38,2)")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def drop_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load every drop, then run the three reports on each drop's own ``dbo`` tables.

    The report rows are written partitioned by drop and returned as written.
    """
    root, _ = _load(spark, folder, "drop_reports")
    valid = drops_of(spark, folder).validity.where("valid").select("drop")
    tables = {}
    for t in ("members", "accounts", "checking", "loans", "transactions"):
        tables[t] = ld.namespace_table(spark, root, LEDGER_NAMESPACE, t, _prefix(root))
    rows = ledger_reports(tables, ("drop",), valid)
    rows.write.partitionBy("drop").parquet(f"{root}/_drop_reports")
    return spark.read.schema(rows.schema).parquet(f"{root}/_drop_reports").select(*rows.columns)


def standing_ledger_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily drops, merge them into one standing ledger and run the three reports on it."""
    root, _ = _load(spark, folder, "standing_ledger", "daily_lines")
    loaded = {t: ld.namespace_table(spark, root, LEDGER_NAMESPACE, t, _prefix(root)) for t in [*KEYS, POSTINGS]}
    merge_drops(spark, f"{root}/_standing", loaded)
    return ledger_reports(standing_tables(spark, f"{root}/_standing"))


def unterminated_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """CSV files of the daily drops that break off inside quotes, and where."""
    records = Drops(read_table(spark, folder, "daily_lines")).records
    drop, name = file_parts(F.col("file_path"))
    return (records.where(F.col("open_line_no").isNotNull() & F.col("file_path").rlike(r"(?i)\.csv\z"))
            .select(drop.alias("drop"), name.alias("file_name"),
                    F.when(name == MANIFEST_NAME, "bad_manifest").otherwise("malformed").alias("status"),
                    (F.col("record_no") - 1).alias("complete_records"), "open_line_no"))


# Activity of each owner over all loaded drops.
OWNER_ACTIVITY_SQL = """
WITH owned AS (
  SELECT DISTINCT account_guid, member_guid FROM dbo.ACCOUNTS
  WHERE account_guid IS NOT NULL AND member_guid IS NOT NULL),
moved AS (
  SELECT account_guid, count(*) AS postings, sum(transaction_amount) AS net
  FROM dbo.TRANSACTIONS GROUP BY account_guid)
SELECT member_guid, count(*) AS accounts, sum(postings) AS postings,
       CAST(sum(net) AS DECIMAL(38,2)) AS net
FROM owned JOIN moved USING (account_guid) GROUP BY member_guid
"""


def sql_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the daily drops, then ask SQL text for the activity of each owner."""
    root, _ = _load(spark, folder, "sql_after_load", "daily_lines")
    return ld.run_sql(spark, OWNER_ACTIVITY_SQL, _prefix(root))


def bulk_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append every drop's typed transactions to one standing table; sizes after each append.

    Every (drop, namespace) that declares a transactions table is one batch; batches whose
    table is not ok append nothing but still get a row.
    """
    root, report = _load(spark, folder, "bulk_append")
    batches = (report.where((F.col("table_name") == "transactions")
                            & (F.col("status") != "bad_manifest"))
               .select("drop", "namespace"))
    rows = _loaded(spark, root, "transactions",
                   ["account_guid", "transaction_amount", "post_date"])
    return ld.append_batches(spark, rows, batches, ["drop", "namespace"],
                             ["account_guid string", "transaction_amount decimal(38,2)",
                              "post_date date"],
                             f"{root}/standing_transactions", _prefix(root) + "transactions")


def export_drop_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the six ledger tables as a drop, reload it, and compare each table as a bag."""
    from .plans import export
    from .sources.tables import LEDGER_TABLES

    sources = {t: read_table(spark, folder, t) for t in LEDGER_TABLES}
    root = run_folder(spark, "export_drop_roundtrip")
    lines_path = f"{root}/landing_lines.parquet"
    export.drop_lines(spark, sources, "export_00000", LEDGER_NAMESPACE).write.parquet(lines_path)
    report = ld.load_directory(spark, spark.read.parquet(lines_path), f"{root}/loaded",
                               database_prefix=_prefix(root), mark_quoted_empty=True)
    counts = {r["table_name"]: r for r in report.collect()}
    rows = []
    for t, df in sources.items():
        loaded = ld.namespace_table(spark, f"{root}/loaded", LEDGER_NAMESPACE, t, _prefix(root))
        rows.append((t, df.count(), int(counts[t]["target_rows"]) if t in counts else 0,
                     export.bag_equal(df, loaded.select(*df.columns))))
    return spark.createDataFrame(rows, "table_name string, rows_in bigint, rows_out bigint, "
                                       "equal boolean")
