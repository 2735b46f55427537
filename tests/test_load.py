"""The drop loader on small made-up drops, one case per loader rule."""

import uuid
from datetime import date
from decimal import Decimal as D
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerframe.plans import load as ld
from ledgerframe.plans.drops import Drops

SCHEMA = "file_path string, line_no bigint, line string"

MANIFEST = """TABLE_SCHEMA, TABLE_NAME, ORDINAL_POSITION, COLUMN_NAME, DATA_TYPE
dbo, LOANS, 3, STARTING_DEBT, "NUMERIC(38,2)"
dbo, LOANS, 2, ACCOUNT_GUID, VARCHAR
dbo, MEMBERS, 10, DOB, DATE
dbo, MEMBERS, 2, MEMBER_GUID, VARCHAR
dbo, MEMBERS, 3, FIRST_NAME, VARCHAR
dbo, ACCOUNTS, 0, ACCOUNT_GUID, VARCHAR
dbo, CHECKING, 0, ACCOUNT_GUID, VARCHAR
dbo, CHECKING, 1, STARTING_BALANCE, "NUMERIC(38,2)"
dbo, TRANSACTIONS, 0, ACCOUNT_GUID, VARCHAR
dbo, TRANSACTIONS, 1, TRANSACTION_AMOUNT, "NUMERIC(38,2)"
branch, CUSTOM_FIELDS, 7, CUSTOM_TEXT, VARCHAR
branch, CUSTOM_FIELDS, 4, CUSTOM_GUID, VARCHAR
audit, CUSTOM_FIELDS, 30, CUSTOM_DATE, DATE
audit, CUSTOM_FIELDS, 11, CUSTOM_GUID, VARCHAR
audit, CUSTOM_FIELDS, 20, CUSTOM_NUMERIC, "NUMERIC(38,4)"
dbo, EMPTY_ONE, 0, X, VARCHAR
dbo, NO_FILE, 0, X, VARCHAR"""

# Made-up drop files. MEMBERS: reordered, an extra column, FIRST_NAME absent, header in lower
# case. TRANSACTIONS: a row with a field too many. CHECKING: a value that fails its type.
FILES = {
    "INFORMATION_SCHEMA.csv": MANIFEST,
    "LOANS.csv": '"ACCOUNT_GUID","STARTING_DEBT"\n"l1","1.005"\n"l2","-1.005"\n"l3",""',
    "OLD_LOANS.csv": '"ACCOUNT_GUID","STARTING_DEBT"\n"x","9.00"',
    "LOANS.csv.bak": '"ACCOUNT_GUID","STARTING_DEBT"\n"y","9.00"',
    "members.csv": 'dob, note, member_guid\n2001-02-03,x,m1\nNA,y,m2',
    "ACCOUNTS.csv": 'SOMETHING_ELSE\nv',
    "CHECKING.csv": 'ACCOUNT_GUID,STARTING_BALANCE\nc1,"1,000"\nc2,5',
    "TRANSACTIONS.csv": 'ACCOUNT_GUID,TRANSACTION_AMOUNT\nt1,1.00\nt2,2.00,extra',
    "CUSTOM_FIELDS.csv": ('CUSTOM_GUID,CUSTOM_DATE,CUSTOM_TEXT,CUSTOM_NUMERIC\n'
                          'g1,2024-01-02,"a, b",1.5\ng2,,"line\nbreak",-2'),
    "EMPTY_ONE.csv": None,
    "readme.txt": "not data",
}


def drop_lines(drop, files):
    out = []
    for name, text in files.items():
        path = f"inbox/{drop}/{name}"
        if text is None:
            out.append((path, 1, None))
            continue
        for i, line in enumerate(text.split("\n")):
            out.append((path, i + 1, line))
    return out


@pytest.fixture(scope="module")
def landing(spark):
    lines = drop_lines("2024-01-01_00000", FILES)
    lines += drop_lines("2024-01-02_00001", {"LOANS.csv": '"ACCOUNT_GUID","STARTING_DEBT"\n"z","1"'})
    bad = dict(FILES, **{"INFORMATION_SCHEMA.csv": MANIFEST + "\ndbo, LOANS, 9, account_guid, TEXT"})
    lines += drop_lines("2024-01-03_00002", bad)
    return spark.createDataFrame(lines, SCHEMA)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "warehouse")


def prefix():
    return "t" + uuid.uuid4().hex[:8] + "_"


def report_map(report):
    return {(r.drop, r.namespace, r.table_name): (r.status, r.source_rows, r.target_rows)
            for r in report.collect()}


@pytest.fixture(scope="module")
def loaded(spark, landing, tmp_path_factory):
    """One load shared by the read-only cases: (root, prefix, report)."""
    root, p = str(tmp_path_factory.mktemp("shared") / "warehouse"), prefix()
    return root, p, report_map(ld.load_directory(spark, landing, root, database_prefix=p))


def test_statuses_and_counts(loaded):
    rep = loaded[2]
    d = "2024-01-01_00000"
    assert rep[(d, "dbo", "loans")] == ("ok", 3, 3)
    assert rep[(d, "dbo", "members")] == ("ok", 2, 2)
    assert rep[(d, "dbo", "accounts")] == ("malformed", 1, 0)
    assert rep[(d, "dbo", "checking")] == ("malformed", 2, 0)
    assert rep[(d, "dbo", "transactions")] == ("malformed", 2, 0)
    assert rep[(d, "dbo", "empty_one")] == ("empty", 0, 0)
    assert rep[(d, "dbo", "no_file")] == ("missing", None, 0)
    assert rep[(d, "branch", "custom_fields")] == ("ok", 2, 2)
    assert rep[(d, "audit", "custom_fields")] == ("ok", 2, 2)
    assert rep[("2024-01-02_00001", None, None)] == ("bad_manifest", None, None)
    assert rep[("2024-01-03_00002", None, None)] == ("bad_manifest", None, None)


def test_typed_rows_bound_by_name(spark, loaded):
    root, p, _ = loaded
    loans = sorted(tuple(r) for r in ld.namespace_table(spark, root, "dbo", "loans", p)
                   .select("account_guid", "starting_debt").collect())
    assert loans == [("l1", D("1.01")), ("l2", D("-1.01")), ("l3", None)]
    members = sorted(tuple(r) for r in ld.namespace_table(spark, root, "dbo", "members", p)
                     .select("member_guid", "first_name", "dob", "record_no").collect())
    assert members == [("m1", None, date(2001, 2, 3), 1), ("m2", None, None, 2)]
    branch = ld.namespace_table(spark, root, "branch", "custom_fields", p)
    audit = ld.namespace_table(spark, root, "audit", "custom_fields", p)
    assert audit.columns[:3] == ["custom_guid", "custom_numeric", "custom_date"]
    assert "custom_text" not in audit.columns
    assert sorted(r.custom_text for r in branch.collect()) == ["a, b", "line\nbreak"]
    assert ld.namespace_table(spark, root, "dbo", "no_file", p).count() == 0


def test_matching_and_manifest_views(spark, landing):
    d = Drops(landing)
    m = {(r.namespace, r.table_name): r.file_name for r in
         d.matches.where(F.col("drop") == "2024-01-01_00000").collect()}
    assert m[("dbo", "loans")] == "LOANS.csv"
    assert m[("dbo", "members")] == "members.csv"
    assert m[("dbo", "no_file")] is None
    order = [r.column_name for r in d.columns.where("table_name = 'members'").orderBy("position")
             .collect() if r.drop == "2024-01-01_00000"]
    assert order == ["member_guid", "first_name", "dob"]
    idx = {r.column_name: r.source_index for r in d.bindings.where("table_name = 'members'")
           .collect() if r.drop == "2024-01-01_00000"}
    assert idx == {"member_guid": 3, "first_name": None, "dob": 1}


def test_refuses_existing_tables_without_reset(spark, landing, root):
    p = prefix()
    first = report_map(ld.load_directory(spark, landing, root, database_prefix=p))
    with pytest.raises(ld.LoadRefused):
        ld.load_directory(spark, landing, root, database_prefix=p)
    again = report_map(ld.load_directory(spark, landing, root, reset=True, database_prefix=p))
    assert again == first
    assert ld.namespace_table(spark, root, "dbo", "loans", p).count() == 3


def test_resume_after_partial_drop(spark, landing, root, loaded):
    p = prefix()
    full = loaded[2]
    ld.load_directory(spark, landing, root, database_prefix=p, only_drops=["2024-01-02_00001"])
    d = Drops(landing)
    schemas = ld.table_schemas(d)
    wh = ld.Warehouse(spark, root, p)
    schema = schemas[("dbo", "loans")]
    wh.create("dbo", "loans", schema)
    wh.write("dbo", "loans", d.typed_rows("dbo", "loans", schema))
    resumed = report_map(ld.load_directory(spark, landing, root, database_prefix=p, resume=True))
    assert resumed == full
    assert ld.namespace_table(spark, root, "dbo", "loans", p).count() == 3


def test_many_drops_take_few_tasks_and_one_journal_entry(spark, root):
    files = {"INFORMATION_SCHEMA.csv": MANIFEST, "LOANS.csv": FILES["LOANS.csv"]}
    lines = spark.createDataFrame([r for i in range(40) for r in drop_lines(f"d{i:02}", files)], SCHEMA)
    group, tracker, p = uuid.uuid4().hex, spark.sparkContext.statusTracker(), prefix()
    spark.sparkContext.setJobGroup(group, "load")
    try:
        report = report_map(ld.load_directory(spark, lines, root, database_prefix=p))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [report[f"d{i:02}", "dbo", "loans"] for i in range(40)] == [("ok", 3, 3)] * 40
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(j).stageIds]
    assert stages and max(s.numTasks for s in stages if s) < 40
    assert len(list(Path(root, ld.JOURNAL).glob("*=*"))) == 1
    # A drop that is loaded again has only its new report, and a reset leaves nothing of the old ones.
    one = lines.where("file_path like '%/d07/INFO%'")
    again = report_map(ld.load_directory(spark, one, root, database_prefix=p, replace=True))
    assert len(again) == len(report) and again["d07", "dbo", "loans"] == ("missing", None, 0)
    assert {k for k in report if report[k] != again[k]} == {("d07", "dbo", "loans")}
    fresh = report_map(ld.load_directory(spark, one, root, database_prefix=p, reset=True))
    assert {k[0] for k in fresh} == {"d07"} and fresh["d07", "dbo", "loans"] == ("missing", None, 0)
