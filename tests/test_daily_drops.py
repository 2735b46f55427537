"""Successive drops against plain readings of the given daily files."""

import os
import re
from collections import Counter, defaultdict
from datetime import date

import duckdb
import pytest

import daily_reference as plain
from csv_reference import parse_whole
from drops_reference import MANIFEST, TOKENS, analyse
from ledgerframe.plans import load as ld
from ledgerframe.plans import standing
from ledgerframe.plans.changes import refresh_changes
from ledgerframe.plans.drops import Drops
from ledgerframe.plans.proposal import propose_manifest, write_manifest
from ledgerframe.sources.landing import write_text_file

PREFIX = "daily_"


@pytest.fixture(scope="module")
def lines(data_dir):
    path = os.path.join(data_dir, "sf0.01", "daily_lines.parquet")
    return duckdb.sql(f"SELECT file_path, line_no, line FROM '{path}'").fetchall()


@pytest.fixture(scope="module")
def drops(spark, data_dir):
    return Drops(spark.read.parquet(os.path.join(data_dir, "sf0.01", "daily_lines.parquet"))).settled()


def test_changes_lead_from_each_state_to_the_next(drops, lines):
    got = {(r.drop, r.namespace, r.table_name, tuple(r.fields)): r.copies if r.change == "added" else -r.copies
           for r in refresh_changes(drops).collect()}
    assert got == plain.changes(*analyse(lines))


def test_changes_of_repeated_rows_and_tables_that_end(spark):
    """Made-up drops: copies come and go, a table breaks, a manifest is bad, another table takes over."""
    def drop(name, body, table="T", kind="VARCHAR"):
        manifest = ["TABLE_SCHEMA, TABLE_NAME, ORDINAL_POSITION, COLUMN_NAME, DATA_TYPE", f"n, {table}, 1, A, {kind}"]
        return [(f"inbox/{name}/{file}", i, line) for file, text in ((MANIFEST, manifest), (f"{table}.csv", body))
                for i, line in enumerate(text, 1)]

    rows = (drop("d1", ["A", "x", "x", "y"]) + drop("d2", ["A", "x", "z"]) + drop("d3", ["A", "q"], kind="BLOB")
            + drop("d4", ["A", "x,1"]) + drop("d5", ["A", "x"]) + drop("d6", ["A", "k"], table="U"))
    found = refresh_changes(Drops(spark.createDataFrame(rows, "file_path string, line_no long, line string")).settled())
    assert sorted((r.drop, r.table_name, r.fields[0], r.change, r.copies) for r in found.collect()) == [
        ("d1", "t", "a=x", "added", 2), ("d1", "t", "a=y", "added", 1), ("d2", "t", "a=x", "removed", 1),
        ("d2", "t", "a=y", "removed", 1), ("d2", "t", "a=z", "added", 1), ("d4", "t", "a=x", "removed", 1),
        ("d4", "t", "a=z", "removed", 1), ("d5", "t", "a=x", "added", 1), ("d6", "t", "a=x", "removed", 1),
        ("d6", "u", "a=k", "added", 1)]


def test_reports_on_the_standing_ledger(spark, drops, lines, tmp_path):
    _, rows = analyse(lines)
    tables, schemas, root = [*standing.KEYS, standing.POSTINGS], ld.table_schemas(drops), str(tmp_path)
    standing.merge_drops(spark, root, {t: drops.typed_rows("dbo", t, schemas["dbo", t]) for t in tables})
    found = standing.ledger_reports(standing.standing_tables(spark, root))
    assert Counter(map(tuple, found.collect())) == plain.standing_reports(*(rows["dbo", t] for t in tables))


def test_standing_ledger_does_not_depend_on_the_order_of_drops(spark, tmp_path):
    """Made-up drops: a later NULL hides a name, a guid comes twice in one drop, a row has none, postings repeat."""
    members = {"d1": [("m", 1, "Ann"), ("n", 2, "Bo"), (None, 3, "Cy")], "d2": [("m", 1, "Anna"), ("m", 2, None)],
               "d3": [("n", 1, "Bob"), ("n", 2, "Rob")]}
    postings = {"d1": ["a", "a", None], "d2": [], "d3": ["a"]}

    def merged(name, order):
        root = str(tmp_path / name)
        for some in order:
            loaded = {t: spark.createDataFrame([], f"{key} string, record_no long, drop string")
                      for t, key in standing.KEYS.items()}
            loaded["members"] = spark.createDataFrame(
                [(*m, d) for d in some for m in members[d]], "member_guid string, record_no long, first_name string, drop string")
            loaded["transactions"] = spark.createDataFrame(
                [(a, i, d) for d in some for i, a in enumerate(postings[d], 1)], "account_guid string, record_no long, drop string")
            standing.merge_drops(spark, root, loaded)
        tables = standing.standing_tables(spark, root)
        return (sorted(map(tuple, tables["members"].select("member_guid", "first_name", "drop", "record_no").collect())),
                sorted((r.drop, r.record_no, r.account_guid) for r in tables["transactions"].collect()))

    expected = ([("m", None, "d2", 2), ("n", "Rob", "d3", 2)],
                [("d1", 1, "a"), ("d1", 2, "a"), ("d1", 3, None), ("d3", 1, "a")])
    assert merged("at once", [["d1", "d2", "d3"]]) == merged("backwards", [["d3"], ["d2", "d1"], ["d3", "d1"]]) == expected


def plain_types(lines):
    files, values = defaultdict(list), defaultdict(list)
    for path, _, line in sorted(lines, key=lambda r: r[:2]):
        files[path].append(line)
    for path, some in files.items():
        name, (records, unfinished) = path.rsplit("/", 1)[1], parse_whole(some)
        if name == MANIFEST or unfinished or not records:
            continue
        header = [h.strip().upper() for h in records[0][2]]
        for column in header:
            values[name[:-4].upper(), column] += []
        for _, _, fields in records[1:]:
            if len(fields) == len(header):
                for column, value in zip(header, fields):
                    values[name[:-4].upper(), column] += [value] if value and value not in TOKENS else []
    out = {}
    for key, some in values.items():
        def is_date(v):
            try:
                return bool(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) and date.fromisoformat(v))
            except ValueError:
                return False
        numbers = [re.fullmatch(r"[+-]?(0|[1-9][0-9]*)(?:\.([0-9]+))?", v) for v in some]
        out[key] = "VARCHAR"
        if some and all(map(is_date, some)):
            out[key] = "DATE"
        elif some and all(numbers):
            scale = max(len(m[2] or "") for m in numbers)
            if max(len(m[1]) for m in numbers) <= 38 - scale:
                out[key] = f"NUMERIC(38,{scale})"
    return out


def test_proposed_types(drops, lines):
    got = {(r.table_name, r.column_name): r.data_type for r in propose_manifest(drops).collect()}
    assert got == plain_types(lines)


def test_proposed_manifest_loads_every_record(spark, tmp_path):
    """A made-up delivery with codes, wide numbers, odd names and an empty file."""
    files = {"A.csv": ['Code, "Big, one" ,day,n,none', "007,12345678901234567890123456789012345678,2024-02-29,-1.50,",
                       "12,1,NA,+3.125,NULL", '"say \\"x\\"",0,,0.5,'],
             "a.CSV": ["n,late", "7,2024-02-30"], "Wide.csv": ["v", "1" * 38, "0.1"], "Empty.csv": ["x,y"]}
    inbox, seen = str(tmp_path / "inbox"), []
    for drop, names in (("d1", ["A.csv", "Wide.csv", "Empty.csv"]), ("d2", ["a.CSV"])):
        for name in names:
            write_text_file(spark, f"{inbox}/{drop}/{name}", files[name])
            seen += [(f"inbox/{drop}/{name}", i, line) for i, line in enumerate(files[name], 1)]
    write_text_file(spark, f"{inbox}/d1/zero.csv", [])
    proposal = propose_manifest(Drops(spark.createDataFrame(seen, "file_path string, line_no long, line string")))
    types = {(r.table_name, r.column_name): r.data_type for r in proposal.collect()}
    assert types == plain_types(seen) == {
        ("A", "CODE"): "VARCHAR", ("A", "BIG, ONE"): "NUMERIC(38,0)", ("A", "DAY"): "DATE", ("A", "N"): "NUMERIC(38,3)",
        ("A", "NONE"): "VARCHAR", ("A", "LATE"): "VARCHAR", ("WIDE", "V"): "VARCHAR", ("EMPTY", "X"): "VARCHAR",
        ("EMPTY", "Y"): "VARCHAR"}
    zero = spark.createDataFrame([("dbo", "ZERO", 1, "Z", "VARCHAR")], proposal.schema)
    write_manifest(proposal.unionByName(zero), f"{inbox}/d1")
    report = ld.load_folder(spark, inbox, str(tmp_path / "tables"), database_prefix=PREFIX + "p_")
    assert {(r.drop, r.table_name): (r.status, r.source_rows, r.target_rows) for r in report.collect()} == {
        ("d1", "a"): ("ok", 3, 3), ("d1", "wide"): ("ok", 2, 2), ("d1", "empty"): ("empty", 0, 0),
        ("d1", "zero"): ("empty", 0, 0), ("d2", None): ("bad_manifest", None, None)}
