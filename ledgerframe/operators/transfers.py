"""Transfers between accounts, found by matching withdrawals with deposits of the same amount.

Pairs on the same day come first, then those one day apart, and so on. At a given distance, the postings
of one amount and one withdrawal day concern no others, so each round settles all such cells side by side.
Postings of an account in a cell are alike and travel as a count: however many postings a busy account
has, it is one entry of a cell.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .ledger import money

CELL = ["amount", "day"]


def pair_up(withdrawals: list[tuple[str, int]], deposits: list[tuple[str, int]]) -> Iterator[tuple[str, str, int]]:
    """Pairs of accounts and their number; both sides are in order of accounts, with a count each.

    Each withdrawal in turn takes the first deposit that is left on another account.
    """
    left, first = [n for _, n in deposits], 0
    for account, need in withdrawals:
        while first < len(left) and not left[first]:
            first += 1
        for i in range(first, len(left)):
            if not need:
                break
            n = min(need, left[i]) if deposits[i][0] != account else 0
            if n:
                yield account, deposits[i][0], n
                need, left[i] = need - n, left[i] - n


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame([(amount, day, *pair) for amount, day, out, back in batch.itertuples(index=False)
                            for pair in pair_up([(w["account"], w["n"]) for w in out],
                                                [(d["account"], d["n"]) for d in back])],
                           columns=[*CELL, "from_account", "to_account", "n"])


def _without(postings: DataFrame, taken: DataFrame) -> DataFrame:
    """Counted postings less those that a round has matched."""
    rest = postings.unionByName(taken.withColumn("n", -F.col("n"))).groupBy(*CELL, "account").agg(F.sum("n").alias("n"))
    return materialize(rest.where("n > 0"), "unmatched")


def match_transfers(checking: DataFrame, transactions: DataFrame, days: int = 3) -> DataFrame:
    """from_account, to_account, amount, withdrawn_on and deposited_on of each transfer.

    A withdrawal and a deposit match if their amounts are equal, their accounts differ and the deposit follows
    within ``days``. Each posting is used once: pairs closest in time go first, then earlier withdrawals, then
    accounts in order. Postings without a date or amount, and those of accounts not in ``checking``, take no
    part. Repeated postings are postings of their own, and so are their transfers.
    """
    amount = F.col("transaction_amount")
    counted = materialize(
        transactions.where((amount != 0) & F.col("post_date").isNotNull())
        .groupBy("account_guid", amount, "post_date").agg(F.count(F.lit(1)).alias("n"))
        .join(checking.select("account_guid"), "account_guid", "left_semi")
        .select((amount < 0).alias("out"), money(F.abs(amount)).alias("amount"), F.col("post_date").alias("day"),
                F.col("account_guid").alias("account"), "n"), "postings")
    out, back = (counted.where("out").drop("out"), counted.where("not out").drop("out"))

    def within_reach(of: DataFrame, first: int) -> DataFrame:
        """Amounts and days that postings on the other side may have, which begin ``first`` days from here."""
        reach = F.sequence(F.date_add("day", first), F.date_add("day", first + days))
        return of.select(*CELL).distinct().select("amount", F.explode(reach).alias("day")).distinct()

    # Most postings have no counterpart of their amount within these days, so the rounds need not carry them.
    out = materialize(out.join(within_reach(back, -days), CELL, "left_semi"), "withdrawals")
    back = materialize(back.join(within_reach(out, 0), CELL, "left_semi"), "deposits")
    found = []
    for gap in range(days + 1):
        side = F.array_sort(F.collect_list(F.struct("account", "n")))
        cells = (out.groupBy(*CELL).agg(side.alias("out"))
                 .join(back.groupBy("amount", F.date_sub("day", gap).alias("day")).agg(side.alias("back")), CELL))
        pairs = materialize(cells.mapInPandas(
            _pairs, "amount decimal(38,2), day date, from_account string, to_account string, n long"), "pairs")
        found.append(pairs.select("from_account", "to_account", "amount", F.col("day").alias("withdrawn_on"),
                                  F.date_add("day", gap).alias("deposited_on"), "n"))
        if gap < days:
            out = _without(out, pairs.select(*CELL, F.col("from_account").alias("account"), "n"))
            back = _without(back, pairs.select("amount", F.date_add("day", gap).alias("day"),
                                               F.col("to_account").alias("account"), "n"))
    transfers = found[0]
    for more in found[1:]:
        transfers = transfers.unionByName(more)
    return transfers.select("*", F.explode(F.sequence(F.lit(1), "n"))).drop("n", "col")
