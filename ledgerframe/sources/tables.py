"""Reading the ledger tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LEDGER_TABLES = ("members", "accounts", "checking", "loans", "transactions", "custom_fields")

# The ledger's six tables and their typed columns.
LEDGER_SCHEMAS = {
    "members": "member_guid string, first_name string, last_name string, dob date",
    "accounts": "account_guid string, member_guid string, creation_date date",
    "checking": "account_guid string, starting_balance decimal(38,2)",
    "loans": "account_guid string, starting_debt decimal(38,2)",
    "transactions": "account_guid string, transaction_amount decimal(38,2), post_date date",
    "custom_fields": ("custom_guid string, custom_date date, custom_text string, "
                      "custom_numeric decimal(38,4)"),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_ledger(spark: SparkSession, folder: str, names=LEDGER_TABLES) -> dict[str, DataFrame]:
    """The named ledger tables of a folder, as lazy DataFrames."""
    return {n: read_table(spark, folder, n) for n in names}
