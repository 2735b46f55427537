"""Joins and balances over the six ledger tables.

Every function takes and returns DataFrames, so the tables can come from Parquet, a loaded drop,
a JDBC source or a stream's micro-batch. Guids match by exact, case-sensitive equality and a NULL
guid matches nothing; that is plain Spark equi-join semantics.

Balances are computed with an exact rewrite of "join, then group, then sum": transactions are
summed per account first (partial aggregation shrinks the largest table, and a very busy account
becomes a single row before any join), the account side is grouped and counted on its own, and
the balance is ``opening + n * net``. Grouping after the join would multiply each transaction by
the number of matching account-side rows, which is exactly ``n * net``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(38,2)"


def money(c: Column) -> Column:
    """Cast to the ledger's money type, exact to the cent."""
    return c.cast(MONEY)


def product_rows(checking: DataFrame, loans: DataFrame) -> DataFrame:
    """Checking and loan rows in one shape: ``product, account_guid, opening``."""
    return (checking.select(F.lit("checking").alias("product"), "account_guid",
                            money(F.col("starting_balance")).alias("opening"))
            .unionByName(loans.select(F.lit("loan").alias("product"), "account_guid",
                                      money(F.col("starting_debt")).alias("opening"))))


def account_net(transactions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Per account: ``net`` (sum of non-NULL amounts, NULL if none) and ``tx_rows``.

    Rows with a NULL key can match nothing and are dropped before the shuffle. ``by`` names
    extra scope columns (such as a drop) that keep separate ledgers apart in every operator.
    """
    return (transactions.where(F.col("account_guid").isNotNull())
            .groupBy(*by, "account_guid")
            .agg(money(F.sum("transaction_amount")).alias("net"), F.count(F.lit(1)).alias("tx_rows")))


def with_balance(groups: DataFrame, net: DataFrame, opening: str = "opening", n: str = "n",
                 out: str = "current_balance", by: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out = opening + n * coalesce(net, 0)`` to account groups.

    ``groups`` holds one row per group with its ``account_guid``, opening figure and ``n``, the
    number of joined rows the group stands for; ``net`` is :func:`account_net`.
    """
    joined = groups.join(net.select(*by, "account_guid", "net"), [*by, "account_guid"], "left")
    return joined.withColumn(
        out, money(F.col(opening) + F.col(n) * F.coalesce(F.col("net"), F.lit(0).cast(MONEY))))


def account_balances(checking: DataFrame, loans: DataFrame, transactions: DataFrame) -> DataFrame:
    """Current balance per ``(product, account_guid, opening)`` group, with its row count."""
    groups = (product_rows(checking, loans)
              .groupBy("product", "account_guid", "opening")
              .agg(F.count(F.lit(1)).alias("rows")))
    return (with_balance(groups, account_net(transactions), n="rows")
            .select("product", "account_guid", "opening", "rows", "current_balance"))


def member_accounts(members: DataFrame, accounts: DataFrame) -> DataFrame:
    """Inner join of members and the accounts they own; repeated rows on either side multiply."""
    return (members.join(accounts.select("member_guid", "account_guid", "creation_date"),
                         "member_guid")
            .select("member_guid", "first_name", "last_name", "dob", "account_guid",
                    "creation_date"))


def owned_products(members: DataFrame, accounts: DataFrame, checking: DataFrame,
                   loans: DataFrame) -> DataFrame:
    """Each member's checking and loan rows with their opening figures."""
    owned = members.select("member_guid", "first_name", "last_name").join(
        accounts.select("member_guid", "account_guid"), "member_guid")
    return (owned.join(product_rows(checking, loans), "account_guid")
            .select("member_guid", "first_name", "last_name", "account_guid", "product",
                    "opening"))


def owned_balances(members: DataFrame, accounts: DataFrame, product: DataFrame, opening: str,
                   transactions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Balances per owner and account, grouped as the member reports group them.

    Groups are ``(member_guid, first_name, last_name, account_guid, opening)`` over the inner
    join members-accounts-product; ``n`` counts the joined rows of a group.
    """
    owned = (members.select(*by, "member_guid", "first_name", "last_name")
             .join(accounts.select(*by, "member_guid", "account_guid"), [*by, "member_guid"])
             .join(product.select(*by, "account_guid", money(F.col(opening)).alias(opening)),
                   [*by, "account_guid"]))
    groups = (owned.groupBy(*by, "member_guid", "first_name", "last_name", "account_guid",
                            opening)
              .agg(F.count(F.lit(1)).alias("n")))
    return with_balance(groups, account_net(transactions, by), opening=opening, by=by)


def account_activity(checking: DataFrame, loans: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every product row with each of its transactions; rows without any keep NULL activity.

    Written as an inner join plus the product rows that have no transaction, rather than one
    left outer join: adaptive execution can split a very busy account on both sides of an
    inner join, but never the non-preserved side of an outer join.
    """
    products = product_rows(checking, loans)
    tx = transactions.select("account_guid", "transaction_amount", "post_date")
    matched = products.join(tx, "account_guid")
    tx_keys = tx.where(F.col("account_guid").isNotNull()).select("account_guid").distinct()
    idle = (products.join(tx_keys, "account_guid", "left_anti")
            .select("product", "account_guid", "opening",
                    F.lit(None).cast(MONEY).alias("transaction_amount"),
                    F.lit(None).cast("date").alias("post_date")))
    return (matched.select("product", "account_guid", "opening", "transaction_amount", "post_date")
            .unionByName(idle))
