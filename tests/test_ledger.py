"""Ledger operators on a hand-checkable ledger and against plain join-then-group SQL."""

import os
from decimal import Decimal as D

import duckdb
import pytest

from conftest import bag, rows
from ledgerframe import jobs
from ledgerframe.operators import ledger, reports
from ledgerframe.operators import reference_sql as R

def test_overdrawn_checking_rows_in_order(ledger_tables):
    m, a, c, lo, t = ledger_tables
    got = rows(reports.overdrawn_checking(m, a, c, t))
    assert got == [("Bob", "Kim", D("-50.00")), ("Ann", "Lee", D("-50.00")),
                   ("Ann", "Lee", D("-50.00")), ("Cy", None, D("-50.00")),
                   ("Ann", "Lee", D("-5.00"))]


def test_overpaid_loans(ledger_tables):
    m, a, c, lo, t = ledger_tables
    assert rows(reports.overpaid_loans(m, a, lo, t)) == [("Ann", "Lee", D("200.50"))]


def test_total_assets_counts_ownerless_loans(ledger_tables):
    m, a, c, lo, t = ledger_tables
    assert rows(reports.total_assets(lo, t)) == [(D("465.25"),)]


def test_total_assets_is_null_without_positive_balance(spark, ledger_tables):
    m, a, c, lo, t = ledger_tables
    only = lo.where("account_guid in ('l1', 'l2')")
    assert rows(reports.total_assets(only, t)) == [(None,)]


def test_repeated_account_row_multiplies_transactions(spark, ledger_tables):
    m, a, c, lo, t = ledger_tables
    a2 = a.unionByName(a.where("account_guid = 'c1'"))
    got = [r for r in rows(reports.overdrawn_checking(m, a2, c, t)) if r[2] == D("-200.00")]
    assert got == [("Ann", "Lee", D("-200.00"))]


def test_second_opening_gives_second_row(spark, ledger_tables):
    m, a, c, lo, t = ledger_tables
    c2 = c.unionByName(spark.createDataFrame([("c1", D("20.00"))], c.schema))
    got = sorted(r[2] for r in rows(reports.overdrawn_checking(m, a, c2, t))
                 if r[:2] == ("Ann", "Lee"))
    assert D("-130.00") in got and D("-50.00") in got


def test_account_activity_keeps_idle_accounts(ledger_tables):
    m, a, c, lo, t = ledger_tables
    got = rows(ledger.account_activity(c, lo, t))
    assert ("checking", "c2", D("-5.00"), None, None) in got
    assert not [r for r in got if r[1] == "zz"]
    assert len(got) == 12 + 4  # 12 matched postings, plus c2, c7, l3 and l5 without any


def _duck(folder):
    con = duckdb.connect()
    for t in ("members", "accounts", "checking", "loans", "transactions"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


CASES = ["overdrawn_checking", "overpaid_loans", "total_assets", "account_balances",
         "negative_balances", "outstanding_loans", "total_balance", "member_accounts",
         "owned_products", "account_activity", "money_arithmetic", "format_currency",
         "report_lines", "report_order", "orphan_transactions", "ownerless_accounts",
         "repeated_keys", "conflicting_openings", "product_overlap"]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_join_then_group_sql(spark, data_dir, sf, name):
    folder = os.path.join(data_dir, sf) if sf != "odd" else os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip(f"no {sf} tables")
    got = rows(getattr(jobs, name)(spark, folder))
    expected = _duck(folder).sql(getattr(R, name.upper() + "_SQL")).fetchall()
    assert bag(got) == bag(expected)


def test_report_order_follows_sql_order(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = rows(jobs.overdrawn_checking(spark, folder))
    expected = _duck(folder).sql(R.OVERDRAWN_CHECKING_SQL).fetchall()
    assert got == expected
