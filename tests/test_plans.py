"""Plan shape: built-in expressions only, and transactions summed before any join."""

import os

from ledgerframe import jobs, load_jobs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_use_no_python_udfs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("overdrawn_checking", "overpaid_loans", "total_assets", "report_lines",
                 "format_currency", "report_order"):
        p = plan(getattr(jobs, name)(spark, folder))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


def test_loader_views_use_no_python_udfs(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    for name in ("csv_scan", "load_status", "cast_declared"):
        p = plan(getattr(load_jobs, name)(spark, folder))
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p, name


def test_transactions_are_aggregated_before_the_join(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    df = jobs.overdrawn_checking(spark, folder)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    # The aggregate over transactions (partial sums per account) sits below the join that
    # brings in the account groups.
    agg_line = next(i for i, line in enumerate(text.splitlines())
                    if "Aggregate [account_guid" in line and "sum(" in line)
    join_lines = [i for i, line in enumerate(text.splitlines()) if "Join LeftOuter" in line]
    assert join_lines and agg_line > min(join_lines)


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    p = plan(jobs.total_assets(spark, folder))
    assert "ReadSchema: struct<account_guid:string,transaction_amount:decimal(38,2)>" in p
    assert "PushedFilters: [IsNotNull(account_guid)]" in p
