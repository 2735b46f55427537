"""The three ledger reports and the balance views and findings around them.

All amounts stay ``decimal(38,2)`` end to end; nothing passes through binary floating point.
Report ordering is ``amount, last_name, first_name`` with names ascending by code point and
NULL names last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .ledger import (MONEY, account_balances, account_net, money, owned_balances, product_rows,
                     with_balance)
from .ranking import rank_by


def name_order(amount, descending: bool = False) -> list:
    """Sort expressions of the reports: the amount, then last and first name, NULLs last."""
    first = F.col(amount).desc_nulls_last() if descending else F.col(amount).asc_nulls_last()
    return [first, F.col("last_name").asc_nulls_last(), F.col("first_name").asc_nulls_last()]


def overdrawn_checking(members: DataFrame, accounts: DataFrame, checking: DataFrame,
                       transactions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Owned checking accounts below zero, most overdrawn first (per scope ``by``, if given)."""
    b = owned_balances(members, accounts, checking, "starting_balance", transactions, by)
    return (b.where(F.col("current_balance") < 0)
            .select(*by, "first_name", "last_name", "current_balance")
            .orderBy(*by, *name_order("current_balance")))


def overpaid_loans(members: DataFrame, accounts: DataFrame, loans: DataFrame,
                   transactions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Owned loans repaid beyond their debt, with the excess as a positive amount, largest first."""
    b = owned_balances(members, accounts, loans, "starting_debt", transactions, by)
    return (b.where(F.col("current_balance") < 0)
            .select(*by, "first_name", "last_name", money(-F.col("current_balance")).alias(
                "overpaid_amount"))
            .orderBy(*by, *name_order("overpaid_amount", descending=True)))


def loan_balances(loans: DataFrame, transactions: DataFrame,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Per ``(account_guid, starting_debt)`` group: ``n``, ``net`` and ``current_balance``."""
    groups = (loans.select(*by, "account_guid",
                           money(F.col("starting_debt")).alias("starting_debt"))
              .groupBy(*by, "account_guid", "starting_debt").agg(F.count(F.lit(1)).alias("n")))
    return with_balance(groups, account_net(transactions, by), opening="starting_debt", by=by)


def outstanding_loans(loans: DataFrame, transactions: DataFrame,
                      by: tuple[str, ...] = ()) -> DataFrame:
    """Loan groups that still owe money (balance strictly above zero)."""
    return (loan_balances(loans, transactions, by).where(F.col("current_balance") > 0)
            .select(*by, "account_guid", "starting_debt", "current_balance"))


def total_assets(loans: DataFrame, transactions: DataFrame, by: tuple[str, ...] = (),
                 scopes: DataFrame | None = None) -> DataFrame:
    """The sum of positive loan balances, owners or not; NULL when none is positive.

    Without ``by`` this is exactly one row. With ``by``, ``scopes`` lists the scope values that
    must each get their row, even when they hold no positive balance.
    """
    outstanding = outstanding_loans(loans, transactions, by)
    if not by:
        return outstanding.agg(money(F.sum("current_balance")).alias("total_institution_assets"))
    sums = outstanding.groupBy(*by).agg(
        money(F.sum("current_balance")).alias("total_institution_assets"))
    if scopes is None:
        return sums
    return scopes.select(*by).distinct().join(sums, list(by), "left")


def money_arithmetic(loans: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per loan group: opening debt, ``n`` times its net activity, balance and its negation."""
    b = loan_balances(loans, transactions)
    return b.select("account_guid", "starting_debt",
                    money(F.col("n") * F.col("net")).alias("net"),
                    F.col("current_balance").alias("balance"),
                    money(-F.col("current_balance")).alias("negated"))


def negative_balances(checking: DataFrame, loans: DataFrame, transactions: DataFrame) -> DataFrame:
    """Checking and loan groups whose balance is strictly below zero; no owner needed."""
    return (account_balances(checking, loans, transactions)
            .where(F.col("current_balance") < 0)
            .select("product", "account_guid", "opening", "current_balance"))


def total_balance(checking: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row: the sum of all non-NULL checking balances and how many there are."""
    groups = (checking.select("account_guid", money(F.col("starting_balance")).alias("opening"))
              .groupBy("account_guid", "opening").agg(F.count(F.lit(1)).alias("n")))
    b = with_balance(groups, account_net(transactions))
    return b.agg(money(F.sum("current_balance")).alias("total_balance"),
                 F.count("current_balance").alias("balance_count"))


def report_order(members: DataFrame, accounts: DataFrame, checking: DataFrame,
                 transactions: DataFrame) -> DataFrame:
    """Every owned checking group with a balance, ranked the way the reports sort."""
    b = (owned_balances(members, accounts, checking, "starting_balance", transactions)
         .where(F.col("current_balance").isNotNull())
         .select("first_name", "last_name", "current_balance"))
    return rank_by(b, ["current_balance", "last_name", "first_name"],
                   name_order("current_balance"))


def orphan_transactions(transactions: DataFrame, checking: DataFrame,
                        loans: DataFrame) -> DataFrame:
    """Transactions whose key is in no checking or loan row, summed per key (NULL is one key).

    Transactions are aggregated per key before the anti join, so the join sees one row per key.
    """
    per_key = transactions.groupBy("account_guid").agg(
        F.count(F.lit(1)).alias("rows"), money(F.sum("transaction_amount")).alias("amount_sum"))
    known = product_rows(checking, loans).where(F.col("account_guid").isNotNull()) \
        .select("account_guid").distinct()
    return per_key.join(known, "account_guid", "left_anti")


def ownerless_accounts(checking: DataFrame, loans: DataFrame, accounts: DataFrame,
                       members: DataFrame) -> DataFrame:
    """Product groups that no member owns, with why: ``no_account`` or ``no_member``."""
    groups = product_rows(checking, loans).select("product", "account_guid", "opening").distinct()
    listed = accounts.where(F.col("account_guid").isNotNull()).select("account_guid").distinct() \
        .withColumn("_listed", F.lit(True))
    owned = (accounts.select("account_guid", "member_guid")
             .join(members.select("member_guid").distinct(), "member_guid", "left_semi")
             .select("account_guid").distinct())
    return (groups.join(owned, "account_guid", "left_anti")
            .join(listed, "account_guid", "left")
            .select("product", "account_guid", "opening",
                    F.when(F.col("_listed"), F.lit("no_member")).otherwise(F.lit("no_account"))
                    .alias("reason")))


def repeated_keys(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Guids with more than one row per table, with their count of distinct whole rows.

    ``tables`` maps a table name to ``(DataFrame, guid column)``. Whole rows are compared with
    NULLs equal: rows are first counted per distinct row (a partial aggregate), then per guid.
    """
    parts = []
    for name, (df, guid) in tables.items():
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_row.groupBy(F.col(guid).alias("guid"))
                     .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
                     .where(F.col("rows") > 1)
                     .select(F.lit(name).alias("table_name"), "guid", "rows", "distinct_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def conflicting_openings(checking: DataFrame, loans: DataFrame) -> DataFrame:
    """Accounts listed with two or more different non-NULL openings, per product.

    ``collect_set`` keeps only distinct openings in its buffer and merges partial sets, so a
    group costs memory in proportion to its distinct openings, not its rows.
    """
    return (product_rows(checking, loans)
            .groupBy("product", "account_guid")
            .agg(F.sort_array(F.collect_set("opening")).alias("openings"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("openings") >= 2)
            .select("product", "account_guid", "openings", "rows"))


def product_overlap(checking: DataFrame, loans: DataFrame) -> DataFrame:
    """Non-NULL guids present both as checking and as a loan, with their row counts."""
    c = checking.where(F.col("account_guid").isNotNull()).groupBy("account_guid") \
        .agg(F.count(F.lit(1)).alias("checking_rows"))
    lo = loans.where(F.col("account_guid").isNotNull()).groupBy("account_guid") \
        .agg(F.count(F.lit(1)).alias("loan_rows"))
    return c.join(lo, "account_guid")


__all__ = ["MONEY", "account_balances", "conflicting_openings", "loan_balances",
           "money_arithmetic", "name_order", "negative_balances", "orphan_transactions",
           "outstanding_loans", "overdrawn_checking", "overpaid_loans", "ownerless_accounts",
           "product_overlap", "repeated_keys", "report_order", "total_assets", "total_balance"]
