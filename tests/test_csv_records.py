"""CSV records from landing lines against a character-by-character reference reader."""

import os
from collections import defaultdict

import duckdb
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from csv_reference import parse_file
from ledgerframe.functions.csv_fields import quote_field, split_fields
from ledgerframe.sources.landing import csv_records, landing_files
from pyspark.sql import functions as F

SCHEMA = "file_path string, line_no bigint, line string"


def expected_records(lines):
    files = defaultdict(list)
    for path, _, line in sorted(lines, key=lambda r: (r[0], r[1])):
        files[path].append(line)
    out = []
    for path, ls in files.items():
        out.extend((path, n, text, fields) for n, text, fields in parse_file(ls))
    return sorted(out)


def got_records(spark, lines, chunk):
    df = csv_records(spark.createDataFrame(lines, SCHEMA), chunk_lines=chunk)
    return sorted((r.file_path, r.record_no, r.text, list(r.fields)) for r in df.collect())


def test_quotes_escapes_and_line_breaks(spark):
    # Made-up file: a quoted comma, quoted line breaks spread over lines, escapes, a blank
    # line, a leading space after a comma and an empty first field.
    lines = [("inbox/d/A.csv", 1, '"ID","TEXT"'),
             ("inbox/d/A.csv", 2, '1,"a, b"'),
             ("inbox/d/A.csv", 3, '2,"line one'),
             ("inbox/d/A.csv", 4, 'line \\"two\\"'),
             ("inbox/d/A.csv", 5, 'end \\\\ ok"'),
             ("inbox/d/A.csv", 6, None),
             ("inbox/d/A.csv", 7, ',  padded ,"x"'),
             ("inbox/d/Z.csv", 1, None)]
    for chunk in (1, 2, 3, 1 << 20):
        got = got_records(spark, lines, chunk)
        assert got == expected_records(lines)
    got = got_records(spark, lines, 2)
    assert got[2][3] == ["2", 'line one\nline "two"\nend \\ ok']
    assert got[3][3] == ["", "padded ", "x"]
    assert not [r for r in got if r[0].endswith("Z.csv")]


text_chars = st.sampled_from(list('ab ,"\\\n') + ["é", "字", "\r"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.text(text_chars, max_size=6), min_size=1, max_size=4),
                min_size=1, max_size=8), st.integers(1, 4))
def test_quoted_round_trip(spark, table, chunk):
    """Quoting every field and joining gives lines that parse back to the same fields."""
    def q(s):
        return '"' + s.replace("\\", "\\\\").replace('"', '\\"') + '"'
    text = "".join(",".join(q(f) for f in rec) + "\n" for rec in table)
    lines = [("inbox/d/T.csv", i + 1, line) for i, line in enumerate(text[:-1].split("\n"))]
    got = got_records(spark, lines, chunk)
    assert [g[3] for g in got] == table
    assert got == expected_records(lines)


def test_quote_field_inverts_split(spark):
    values = ['plain', 'a,b', 'say "hi"', 'back\\slash', 'two\nlines', '  spaced  ', '']
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(split_fields(quote_field(F.col("v"))).alias("f")).collect()
    assert [r.f for r in out] == [[v] for v in values]


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01", "odd"])
def test_landing_tables_parse_like_reference(spark, data_dir, sf):
    path = os.path.join(data_dir, sf, "landing_lines.parquet")
    lines = duckdb.sql(f"SELECT file_path, line_no, line FROM '{path}'").fetchall()
    df = spark.read.parquet(path)
    for chunk in (7, 1 << 20):
        got = sorted((r.file_path, r.record_no, r.text, list(r.fields))
                     for r in csv_records(df, chunk).collect())
        assert got == expected_records(lines)


def test_file_sizes(spark):
    lines = [("inbox/d1/A.csv", 1, "ab"), ("inbox/d1/A.csv", 2, "é"), ("inbox/d1/E.csv", 1, None)]
    got = {r.file_name: (r.drop, r.bytes) for r in
           landing_files(spark.createDataFrame(lines, SCHEMA)).collect()}
    assert got == {"A.csv": ("d1", 3 + 3), "E.csv": ("d1", 0)}
