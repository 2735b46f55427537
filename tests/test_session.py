"""Stored views and the quote state of single lines."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerframe.functions.csv_fields import line_end_states
from ledgerframe.session import checkpoint_root, materialize
from pyspark.sql import functions as F


def end_state(line, inside):
    """Quote state after ``line`` read from ``inside`` (1) or outside (0), char by char."""
    i = 0
    while i < len(line):
        c = line[i]
        if inside and c == "\\":
            i += 1
        elif c == '"':
            inside = 1 - inside
        i += 1
    return inside


line_chars = st.sampled_from(list('ab ,"\\') + ["é"])


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(line_chars, max_size=10), min_size=1, max_size=30))
def test_line_end_states_match_a_plain_reader(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    out, inn = line_end_states(F.col("line"))
    got = {r.i: (r.o, r.n) for r in df.select("i", out.alias("o"), inn.alias("n")).collect()}
    assert got == {i: (end_state(s, 0), end_state(s, 1)) for i, s in enumerate(lines)}


def test_null_line_keeps_outside_and_inside(spark):
    df = spark.createDataFrame([(None,)], "line string")
    out, inn = line_end_states(F.col("line"))
    assert tuple(df.select(out, inn).first()) == (0, 1)


def test_materialize_keeps_rows_and_reads_from_the_checkpoint_folder(spark):
    df = spark.createDataFrame([(1, "a", [1, 2]), (1, "a", [1, 2]), (2, None, None)],
                               "k int, s string, xs array<int>")
    stored = materialize(df.where(F.col("k") > 0), "test_view")
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, df.collect()),
                                                                   key=str)
    assert stored.schema.simpleString() == df.schema.simpleString()
    files = stored.inputFiles()
    root = checkpoint_root(spark).split(":", 1)[-1].lstrip("/")
    assert files and all(root in f and "/ledgerframe/test_view-" in f for f in files)


def test_materialize_of_no_rows(spark):
    df = spark.createDataFrame([], "k int, s string")
    stored = materialize(df, "empty_view")
    assert stored.count() == 0 and stored.columns == ["k", "s"]
