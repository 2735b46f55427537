"""What keeps loads, searches and matches within bounds on large tables."""

import datetime as dt
from decimal import Decimal as D

from ledgerframe.operators import transfers
from ledgerframe.plans import clustering
from ledgerframe.plans.drops import MOST_GROUPS, Drops


def test_many_drops_form_few_groups(spark):
    lines = spark.createDataFrame([(f"inbox/d{i:02d}/MEMBERS.csv", 1, "MEMBER_GUID") for i in range(20)],
                                  "file_path string, line_no bigint, line string")
    groups = [sorted(r[0] for r in g.drop_names().collect()) for g in Drops(lines).materialized(1).groups()]
    assert len(groups) <= MOST_GROUPS
    assert sum(groups, []) == [f"d{i:02d}" for i in range(20)]


def test_file_ranges_sort_no_rows(spark, tmp_path):
    rows = [("é", dt.date(2024, 1, 2)), ("b", None), (None, dt.date(2023, 5, 6)), ("z", dt.date(2024, 1, 1))]
    spark.createDataFrame(rows, "k string, d date").coalesce(1).write.parquet(str(tmp_path / "t"))
    spark.createDataFrame([(None, None)], "k string, d date").coalesce(1).write.mode("append").parquet(str(tmp_path / "t"))
    found = clustering.file_ranges(spark, str(tmp_path / "t"), "k", "d")
    assert sorted((tuple(r)[1:] for r in found.collect()), key=lambda r: r[0]) == [
        (1, None, None, None, None), (4, "b", "é", dt.date(2023, 5, 6), dt.date(2024, 1, 2))]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("MapInArrow")


def test_postings_without_a_counterpart_are_not_carried(spark, monkeypatch):
    day = dt.date(2024, 3, 1)
    # Withdrawals of one amount on a hundred days; only the last ones come before the deposit.
    postings = [("a", D("-10"), day + dt.timedelta(i)) for i in range(100)] + [("b", D("10"), day + dt.timedelta(99))]
    stored, store = [], transfers.materialize

    def noted(df, name):
        stored.append(store(df, name))
        return stored[-1]

    monkeypatch.setattr(transfers, "materialize", noted)
    found = transfers.match_transfers(
        spark.createDataFrame([("a",), ("b",)], "account_guid string"),
        spark.createDataFrame(postings, "account_guid string, transaction_amount decimal(38,2), post_date date")).collect()
    assert [tuple(r) for r in found] == [("a", "b", D("10.00"), day + dt.timedelta(99), day + dt.timedelta(99))]
    assert all(df.count() <= 4 for df in stored[1:])
