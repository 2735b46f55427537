"""Drops that arrive over time, come again or disagree with each other. All drops are made up."""

import uuid
from decimal import Decimal as D

import pytest

from ledgerframe.plans import load as ld
from ledgerframe.plans.drops import Drops
from ledgerframe.sources.landing import csv_records, folder_lines
from ledgerframe.streaming import drops as sd

HEAD = "TABLE_SCHEMA, TABLE_NAME, ORDINAL_POSITION, COLUMN_NAME, DATA_TYPE"
SCHEMA = "file_path string, line_no bigint, line string"


def manifest(*columns, table="PEOPLE"):
    return "\n".join([HEAD] + [f'crm, {table}, {i}, {c}, "{t}"' for i, (c, t) in enumerate(columns)])


FIRST = {"INFORMATION_SCHEMA.csv": manifest(("ID", "VARCHAR"), ("FIRST", "VARCHAR"), ("LAST", "VARCHAR")),
         "PEOPLE.csv": "ID,FIRST,LAST\n1,Ada,Byron"}
# The same columns in another order, and one more.
SECOND = {"INFORMATION_SCHEMA.csv": manifest(("LAST", "VARCHAR"), ("AGE", "NUMERIC(5,1)"), ("ID", "VARCHAR"),
                                             ("FIRST", "VARCHAR")),
          "PEOPLE.csv": "LAST,AGE,ID,FIRST\nNoether,53,2,Emmy"}
BROKEN = dict(FIRST, **{"PEOPLE.csv": "ID,FIRST,LAST\n1,Ada"})


@pytest.fixture
def place(tmp_path):
    return str(tmp_path / "tables"), "o" + uuid.uuid4().hex[:8] + "_"


def lines(spark, **drops):
    return spark.createDataFrame([(f"inbox/{drop}/{name}", i, line) for drop, files in drops.items()
                                  for name, text in files.items()
                                  for i, line in enumerate(text.split("\n"), 1)], SCHEMA)


def people(spark, place, *columns):
    table = ld.namespace_table(spark, place[0], "crm", "people", place[1])
    return sorted(tuple(r) for r in table.select("drop", *columns).collect())


def statuses(report):
    return {(r.drop, r.table_name): (r.status, r.target_rows) for r in report.collect()}


def test_later_drop_binds_by_name_and_adds_columns(spark, place):
    ld.load_directory(spark, lines(spark, a=FIRST), place[0], database_prefix=place[1])
    both = lines(spark, a=FIRST, b=SECOND)
    report = ld.load_directory(spark, both, place[0], resume=True, database_prefix=place[1])
    assert statuses(report) == {("a", "people"): ("ok", 1), ("b", "people"): ("ok", 1)}
    assert people(spark, place, "id", "first", "last", "age") == [
        ("a", "1", "Ada", "Byron", None), ("b", "2", "Emmy", "Noether", D("53.0"))]


def test_reset_of_some_drops_keeps_the_others(spark, place):
    both = lines(spark, a=FIRST, b=SECOND)
    ld.load_directory(spark, both, place[0], database_prefix=place[1])
    ld.load_directory(spark, both, place[0], reset=True, only_drops=["a"], database_prefix=place[1])
    assert people(spark, place, "id") == [("a", "1"), ("b", "2")]


def test_reset_empties_tables_that_are_no_longer_declared(spark, place):
    other = {"INFORMATION_SCHEMA.csv": manifest(("ID", "VARCHAR"), table="PETS"), "PETS.csv": "ID\n7"}
    ld.load_directory(spark, lines(spark, a=FIRST), place[0], database_prefix=place[1])
    report = ld.load_directory(spark, lines(spark, a=other), place[0], reset=True, database_prefix=place[1])
    assert statuses(report) == {("a", "pets"): ("ok", 1)}
    assert not ld.Warehouse(spark, *place).registered("crm", "people")


def test_a_drop_that_is_malformed_when_it_comes_again_loses_its_rows(spark, place):
    ld.load_directory(spark, lines(spark, a=FIRST, b=SECOND), place[0], database_prefix=place[1])
    report = ld.load_directory(spark, lines(spark, a=BROKEN), place[0], replace=True, database_prefix=place[1])
    assert statuses(report) == {("a", "people"): ("malformed", 0), ("b", "people"): ("ok", 1)}
    assert people(spark, place, "id") == [("b", "2")]


def test_one_drop_never_stops_the_others(spark, place):
    wide = {"INFORMATION_SCHEMA.csv": manifest(("ID", "DATE"), ("AGE", "NUMERIC(6,3)")),
            "PEOPLE.csv": "ID,AGE\n2024-02-29,1.5"}
    odd = {"INFORMATION_SCHEMA.csv": manifest(("A B", "VARCHAR"), table="MY-TABLE"), "MY-TABLE.csv": "A B\nx"}
    report = ld.load_directory(spark, lines(spark, a=SECOND, b=wide, c=odd), place[0], database_prefix=place[1])
    assert statuses(report) == {("a", "people"): ("ok", 1), ("b", "people"): ("ok", 1),
                                ("c", "my-table"): ("ok", 1)}
    assert people(spark, place, "id", "age") == [("a", "2", D("53.000")), ("b", "2024-02-29", D("1.500"))]
    assert ld.namespace_table(spark, place[0], "crm", "my-table", place[1]).first()["a b"] == "x"


def test_stopped_load_resumes_after_the_last_group(spark, place, monkeypatch):
    three, load, seen = lines(spark, a=FIRST, b=SECOND, c=FIRST), ld._load_group, []

    def stops(wh, drops, schemas):
        seen.append(sorted(r[0] for r in drops.drop_names().collect()))
        if len(seen) == 2:
            raise RuntimeError("stopped")
        return load(wh, drops, schemas)

    monkeypatch.setattr(ld, "_load_group", stops)
    with pytest.raises(RuntimeError):
        ld.load_directory(spark, three, place[0], group_size=1, database_prefix=place[1])
    report = ld.load_directory(spark, three, place[0], resume=True, database_prefix=place[1])
    assert seen == [["a"], ["b"], ["b", "c"]]
    assert {k[0] for k in statuses(report)} == {"a", "b", "c"}
    assert people(spark, place, "id") == [("a", "1"), ("b", "2"), ("c", "1")]


def test_text_after_a_quote_and_unfinished_records(spark):
    text = {"A.csv": '"12" 34,"a""b"\nx,"open\nmore, text\nend', "B.csv": "whole"}
    got = {(r.file_path[-5:], r.record_no): (r.fields, r.open_line_no)
           for r in csv_records(lines(spark, d=text), chunk_lines=2).collect()}
    assert got == {("A.csv", 1): (["12 34", 'a"b"'], None), ("A.csv", 2): (None, 2),
                   ("B.csv", 1): (["whole"], None)}


def test_folder_of_files_with_either_line_end(spark, place, tmp_path):
    for end in ("\n", "\r\n"):
        inbox = tmp_path / f"inbox{len(end)}"
        for drop, files in {"a": FIRST, "b": dict(SECOND, **{"PEOPLE.csv": 'LAST,ID\n"two\nlines",3'})}.items():
            (inbox / drop).mkdir(parents=True)
            for name, text in files.items():
                (inbox / drop / name).write_bytes((text.replace("\n", end) + end).encode())
        report = ld.load_directory(spark, folder_lines(spark, str(inbox)), place[0], reset=True, crlf=True,
                                   database_prefix=place[1])
        assert statuses(report) == {("a", "people"): ("ok", 1), ("b", "people"): ("ok", 1)}
        assert people(spark, place, "id", "last") == [("a", "1", "Byron"), ("b", "3", f"two{end}lines")]
    found = ld.run_sql(spark, "WITH p AS (SELECT * FROM crm.PEOPLE) SELECT count(*) FROM p", place[1])
    assert found.first()[0] == 2


def test_sql_names_tables_and_nothing_else(spark, place):
    ld.load_directory(spark, lines(spark, a=FIRST, b=SECOND), place[0], database_prefix=place[1])
    text = """WITH p AS (SELECT 'see crm.people' AS note, crm.People.id, people.last FROM `crm`.PEOPLE) -- crm.people
              SELECT crm.note, crm.id AS key, (SELECT count(crm.people.id) FROM crm . people) AS n, q.*
              FROM p crm JOIN (SELECT crm.people.* FROM crm.people) q ON q.id = crm.id
              WHERE EXISTS (SELECT 1 FROM CRM.people o WHERE o.id = crm.id AND o.first = 'Ada')"""
    found = ld.run_sql(spark, text, place[1]).select("note", "key", "n", "first").collect()
    assert [tuple(r) for r in found] == [("see crm.people", "1", 2, "Ada")]


def test_streamed_drop_is_loaded_once_when_all_its_files_are_there(spark, place, tmp_path, monkeypatch):
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    load, loads, seen = ld.load_directory, [], []
    monkeypatch.setattr(ld, "load_directory", lambda *a, **k: loads.append(1) or load(*a, **k))
    notes = [("a", 2)]
    head, body = ({name: FIRST[name]} for name in FIRST)
    for arrival in ({"a": head, "b": FIRST}, {"a": body}, {"c": head}):
        lines(spark, **arrival).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMA).parquet(landing)
        sd.start_drop_load(stream, lambda: spark.createDataFrame(notes, "drop string, files int"), place[0], checkpoint,
                           place[1]).awaitTermination()
        seen.append((len(loads), sorted(statuses(sd.load_report(spark, *place)))))
        if len(seen) == 2:
            notes += [("b", 2), ("c", 2)]
    assert seen == [(0, []), (1, [("a", "people")]), (2, [("a", "people"), ("b", "people")])]
    assert people(spark, place, "first") == [("a", "Ada"), ("b", "Ada")]


def test_groups_read_only_their_own_records(spark):
    """However many groups there are, each record is stored once and read by one group."""
    five = lines(spark, a=FIRST, b=SECOND, c=FIRST, d=BROKEN, e=FIRST)
    drops = Drops(five).settled(group_size=2)
    groups = list(drops.groups())
    assert [sorted(r[0] for r in g.drop_names().collect()) for g in groups] == [["a", "b"], ["c", "d"], ["e"]]
    assert sum(g.records.count() for g in groups) == drops.records.count() == 31
    for number, group in enumerate(groups):
        rows = group.typed_rows("crm", "people", [("id", "STRING")])
        plan = rows._jdf.queryExecution().executedPlan().toString()
        scans = [line for line in plan.splitlines() if "PartitionFilters" in line and "_group" in line]
        assert scans and all(f"= {number})" in line for line in scans)
        assert "Window" not in plan and "landing" not in plan
