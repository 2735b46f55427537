"""Streams end with the batch results, across a restart from the checkpoint."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from conftest import bag, rows
from ledgerframe.operators import ledger, reports
from ledgerframe.streaming import balances as sb


def _stage(df, folder):
    df.coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def halves(ledger_tables):
    t = ledger_tables[4]
    first = t.where(F.col("account_guid").isin("c1", "c3", "l1", "zz"))
    second = t.exceptAll(first)
    return first, second


def test_account_net_survives_restart(spark, tmp_path, ledger_tables, halves):
    t = ledger_tables[4]
    landing, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    for part in halves:
        _stage(part, landing)
        stream = spark.readStream.schema(t.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        sb.start_account_net(stream, out, ck).awaitTermination()
    got = sb.read_account_net(spark, out)
    expected = t.groupBy("account_guid").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("transaction_amount").cast("decimal(38,2)")
        .alias("net"), F.max("post_date").alias("last_post_date"))
    assert bag(rows(got)) == bag(rows(expected))


def test_group_balances_and_figure(spark, tmp_path, ledger_tables, halves):
    m, a, c, lo, t = ledger_tables
    landing = str(tmp_path / "in")
    for part in halves:
        _stage(part, landing)
        stream = spark.readStream.schema(t.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        sb.start_group_balances(stream, sb.owned_groups(m, a, c, "starting_balance"),
                                str(tmp_path / "od"), str(tmp_path / "ck1")).awaitTermination()
        stream = spark.readStream.schema(t.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        sb.start_group_balances(stream, sb.loan_groups(lo), str(tmp_path / "ta"),
                                str(tmp_path / "ck2"),
                                figure_path=str(tmp_path / "fig")).awaitTermination()
    od = sb.read_group_balances(spark, str(tmp_path / "od")).where("current_balance < 0")
    assert bag(rows(od.select("first_name", "last_name", "current_balance"))) == \
        bag(rows(reports.overdrawn_checking(m, a, c, t)))
    assert rows(sb.read_figure(spark, str(tmp_path / "fig"))) == [(D("465.25"),)]


def test_balance_batches_are_idempotent(spark, tmp_path, ledger_tables, halves):
    m, a, c, lo, t = ledger_tables
    path = str(tmp_path / "bal")
    first, second = halves
    assert sb.merge_balance_batch(spark, path, c, lo, first, 0)
    assert not sb.merge_balance_batch(spark, path, c, lo, first, 0)
    assert sb.merge_balance_batch(spark, path, c, lo, second, 1)
    assert bag(rows(sb.read_balances(spark, path))) == \
        bag(rows(ledger.account_balances(c, lo, t)))
