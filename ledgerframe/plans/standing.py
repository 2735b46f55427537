"""One standing ledger that successive export drops are merged into.

Of members, accounts and openings the newest row of each guid counts: that of the greatest drop name, and
there the one that stands last in its file. Postings are kept from every drop. Since the newest row does not
depend on what was merged first, drops may arrive in any order, and merging one again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reports
from ..session import materialize
from ..sources.tables import LEDGER_SCHEMAS
from ..streaming.tables import BucketedTable
from .load import path_exists

KEYS = {"members": "member_guid", "accounts": "account_guid", "checking": "account_guid", "loans": "account_guid"}
POSTINGS = "transactions"


def _schema(table: str) -> str:
    return LEDGER_SCHEMAS[table] + ", record_no bigint, drop string"


def _typed(spark: SparkSession, table: str, rows: DataFrame) -> DataFrame:
    """The ledger's columns of loaded rows; a column that no drop declared is NULL."""
    fields = spark.createDataFrame([], _schema(table)).schema.fields
    return rows.select(*[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                         for f in fields])


def _newest(rows: DataFrame, key: str) -> DataFrame:
    """The newest row of each key, whole: a NULL in it does not let an older value through."""
    others = [c for c in rows.columns if c not in (key, "drop", "record_no")]
    best = rows.groupBy(key).agg(F.max(F.struct("drop", "record_no", *others)).alias("_best"))
    return best.select(key, "_best.*").select(*rows.columns)


def merge_drops(spark: SparkSession, root: str, loaded: dict[str, DataFrame]) -> None:
    """Merge the loaded rows of some drops into the standing ledger below ``root``.

    ``loaded`` has, by table name, the ledger's columns with ``drop`` and ``record_no``. Rows without a
    guid are left out, except for postings. A merge that was stopped can simply run again.
    """
    for table, key in KEYS.items():
        held = BucketedTable(spark, f"{root}/{table}", [key], _schema(table))
        new = materialize(_newest(_typed(spark, table, loaded[table]).where(F.col(key).isNotNull()), key), "newest")
        known = held.read().join(new.select(key), key, "left_semi")
        held.upsert(_newest(new.unionByName(known), key))
    (_typed(spark, POSTINGS, loaded[POSTINGS]).write.mode("overwrite").partitionBy("drop")
     .option("partitionOverwriteMode", "dynamic").parquet(f"{root}/{POSTINGS}"))


def standing_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the standing ledger, each row with the drop and record that it came from."""
    tables = {t: BucketedTable(spark, f"{root}/{t}", [key], _schema(t)).read() for t, key in KEYS.items()}
    path = f"{root}/{POSTINGS}"
    tables[POSTINGS] = (spark.read.schema(_schema(POSTINGS)).parquet(path) if path_exists(spark, path)
                        else spark.createDataFrame([], _schema(POSTINGS)))
    return tables


def ledger_reports(tables: dict[str, DataFrame], by: tuple[str, ...] = (),
                   scopes: DataFrame | None = None) -> DataFrame:
    """The three ledger reports as rows of one table: report, first_name, last_name and amount.

    With ``by``, each scope has its own reports, and ``scopes`` lists those that must have a total.
    """
    people = [tables["members"], tables["accounts"]]
    found = {"overdrawn": reports.overdrawn_checking(*people, tables["checking"], tables[POSTINGS], by),
             "overpaid": reports.overpaid_loans(*people, tables["loans"], tables[POSTINGS], by)}
    total = reports.total_assets(tables["loans"], tables[POSTINGS], by, scopes)
    nobody = F.lit(None).cast("string")
    rows = total.select(*by, F.lit("assets").alias("report"), nobody.alias("first_name"), nobody.alias("last_name"),
                        F.col("total_institution_assets").alias("amount"))
    for name, report in found.items():
        rows = rows.unionByName(report.select(*by, F.lit(name).alias("report"), "first_name", "last_name",
                                              F.col(report.columns[-1]).alias("amount")))
    return rows
