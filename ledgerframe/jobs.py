"""Runnable jobs: each takes a session and the folder holding the tables it reads.

Every job returns a lazy DataFrame over the whole of its input tables; jobs that must write
(loaded tables, exported files, streaming state) write below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.text import currency, report_line
from .operators import history, ledger, relations, reports, transfers
from .plans import clustering
from .session import run_folder
from .sources.tables import read_ledger, read_table


def _t(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


def overdrawn_checking(spark: SparkSession, folder: str) -> DataFrame:
    m, a, c, t = _t(spark, folder, "members", "accounts", "checking", "transactions")
    return reports.overdrawn_checking(m, a, c, t)


def overpaid_loans(spark: SparkSession, folder: str) -> DataFrame:
    m, a, lo, t = _t(spark, folder, "members", "accounts", "loans", "transactions")
    return reports.overpaid_loans(m, a, lo, t)


def total_assets(spark: SparkSession, folder: str) -> DataFrame:
    lo, t = _t(spark, folder, "loans", "transactions")
    return reports.total_assets(lo, t)


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    c, lo, t = _t(spark, folder, "checking", "loans", "transactions")
    return ledger.account_balances(c, lo, t)


def negative_balances(spark: SparkSession, folder: str) -> DataFrame:
    c, lo, t = _t(spark, folder, "checking", "loans", "transactions")
    return reports.negative_balances(c, lo, t)


def outstanding_loans(spark: SparkSession, folder: str) -> DataFrame:
    lo, t = _t(spark, folder, "loans", "transactions")
    return reports.outstanding_loans(lo, t)


def total_balance(spark: SparkSession, folder: str) -> DataFrame:
    c, t = _t(spark, folder, "checking", "transactions")
    return reports.total_balance(c, t)


def member_accounts(spark: SparkSession, folder: str) -> DataFrame:
    m, a = _t(spark, folder, "members", "accounts")
    return ledger.member_accounts(m, a)


def owned_products(spark: SparkSession, folder: str) -> DataFrame:
    m, a, c, lo = _t(spark, folder, "members", "accounts", "checking", "loans")
    return ledger.owned_products(m, a, c, lo)


def account_activity(spark: SparkSession, folder: str) -> DataFrame:
    c, lo, t = _t(spark, folder, "checking", "loans", "transactions")
    return ledger.account_activity(c, lo, t)


def money_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    lo, t = _t(spark, folder, "loans", "transactions")
    return reports.money_arithmetic(lo, t)


def format_currency(spark: SparkSession, folder: str) -> DataFrame:
    b = account_balances(spark, folder)
    return b.select("product", "account_guid", "opening", "current_balance",
                    currency(F.col("current_balance")).alias("text"))


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    r = overdrawn_checking(spark, folder)
    return r.select("first_name", "last_name", "current_balance",
                    report_line(F.col("first_name"), F.col("last_name"),
                                currency(F.col("current_balance"))).alias("line"))


def report_order(spark: SparkSession, folder: str) -> DataFrame:
    m, a, c, t = _t(spark, folder, "members", "accounts", "checking", "transactions")
    return reports.report_order(m, a, c, t)


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    t, c, lo = _t(spark, folder, "transactions", "checking", "loans")
    return reports.orphan_transactions(t, c, lo)


def ownerless_accounts(spark: SparkSession, folder: str) -> DataFrame:
    c, lo, a, m = _t(spark, folder, "checking", "loans", "accounts", "members")
    return reports.ownerless_accounts(c, lo, a, m)


def repeated_keys(spark: SparkSession, folder: str) -> DataFrame:
    m, a, c, lo = _t(spark, folder, "members", "accounts", "checking", "loans")
    return reports.repeated_keys({"members": (m, "member_guid"), "accounts": (a, "account_guid"),
                                  "checking": (c, "account_guid"), "loans": (lo, "account_guid")})


def conflicting_openings(spark: SparkSession, folder: str) -> DataFrame:
    c, lo = _t(spark, folder, "checking", "loans")
    return reports.conflicting_openings(c, lo)


def product_overlap(spark: SparkSession, folder: str) -> DataFrame:
    c, lo = _t(spark, folder, "checking", "loans")
    return reports.product_overlap(c, lo)


def match_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Withdrawals and the deposits of the same amount that follow elsewhere within three days."""
    return transfers.match_transfers(read_table(spark, folder, "checking"), read_table(spark, folder, "transactions"))


def key_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the ledger that refer to key columns."""
    return relations.key_relations(read_ledger(spark, folder))


def clustered_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the transactions clustered by account and date; one row per file with its ranges."""
    path = run_folder(spark, "clustered_transactions")
    clustering.write_clustered(read_table(spark, folder, "transactions"), path, "account_guid", "post_date")
    return clustering.file_ranges(spark, path, "account_guid", "post_date").toDF(
        "file", "rows", "first_account", "last_account", "first_date", "last_date")


# -- SQL, export and external databases ----------------------------------------------------------
LEDGER_SUMMARY_SQL = """
WITH net AS (
  SELECT account_guid, SUM(transaction_amount) AS net
  FROM transactions WHERE account_guid IS NOT NULL GROUP BY account_guid),
products AS (
  SELECT 'checking' AS product, account_guid, starting_balance AS opening FROM checking
  UNION ALL
  SELECT 'loan' AS product, account_guid, starting_debt AS opening FROM loans),
balances AS (
  SELECT p.product, p.account_guid, p.opening,
         CAST(p.opening + COUNT(*) OVER (PARTITION BY p.product, p.account_guid, p.opening)
              * COALESCE(n.net, 0) AS DECIMAL(38,2)) AS current_balance
  FROM products p LEFT JOIN net n ON p.account_guid = n.account_guid)
SELECT product, COUNT(DISTINCT account_guid) AS accounts,
       CAST(SUM(CASE WHEN current_balance < 0 THEN current_balance END) AS DECIMAL(38,2))
         AS below_zero,
       CAST(SUM(CASE WHEN current_balance > 0 THEN current_balance END) AS DECIMAL(38,2))
         AS above_zero
FROM (SELECT DISTINCT * FROM balances) GROUP BY product
"""


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly statements of every checking and loan account."""
    return history.account_statements(*[read_table(spark, folder, t)
                                        for t in ("checking", "loans", "transactions")])


def overdraft_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Every period in which a checking account stayed below zero."""
    return history.overdraft_periods(read_table(spark, folder, "checking"),
                                     read_table(spark, folder, "transactions"))


def run_sql(spark: SparkSession, tables: dict[str, DataFrame], sql: str,
            args: dict | None = None) -> DataFrame:
    """Run SQL text supplied at run time over the given tables, registered under their names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql, args=args)


def sql_over_loaded(spark: SparkSession, folder: str) -> DataFrame:
    """A per-product balance summary written as SQL with common table expressions."""
    names = ("members", "accounts", "checking", "loans", "transactions", "custom_fields")
    return run_sql(spark, {n: read_table(spark, folder, n) for n in names}, LEDGER_SUMMARY_SQL)


def report_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three reports as text files; returns their lines."""
    from .plans import export
    from .session import materialize

    od = overdrawn_checking(spark, folder)
    op = overpaid_loans(spark, folder)
    ta = total_assets(spark, folder)
    lines = (export.report_text(spark, "overdrawn", od, "current_balance")
             .unionByName(export.report_text(spark, "overpaid", op, "overpaid_amount"))
             .unionByName(export.assets_text(spark, ta)))
    lines = materialize(lines, "report_lines")
    export.write_report_files(lines, run_folder(spark, "report_export"))
    return lines


def jdbc_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the transactions to an embedded in-memory Derby database and read them back.

    Derby runs inside this Spark process, so this works only where executors share the
    driver's JVM (local mode); on a cluster pass a real database URL to the same functions.
    Text keeps the dialect's default text type (CLOB on Derby); decimals and dates are fixed.
    """
    import uuid

    from .sources import jdbc

    url = f"jdbc:derby:memory:ledger{uuid.uuid4().hex[:8]};create=true"
    tx = read_table(spark, folder, "transactions").select(
        "account_guid", "transaction_amount", "post_date")
    jdbc.write_jdbc(tx, url, "TRANSACTIONS",
                    column_types=""
                                 "transaction_amount DECIMAL(31,2), post_date DATE")
    lo, hi = jdbc.column_bounds(tx, "post_date")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    back = jdbc.read_jdbc(spark, url, "TRANSACTIONS", "post_date", lo or "1970-01-01",
                          hi or "1970-01-02", parts)
    return back.select(F.col("ACCOUNT_GUID").alias("account_guid"),
                       F.col("TRANSACTION_AMOUNT").cast("decimal(38,2)")
                       .alias("transaction_amount"),
                       F.col("POST_DATE").cast("date").alias("post_date"))
