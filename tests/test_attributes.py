"""Current attributes however drops arrive, come again or lose rows. All rows are made up."""

import random

import daily_reference as plain
import pytest

from ledgerframe.streaming import attributes as at
from ledgerframe.streaming.drops import arrivals

HEAD = "TABLE_SCHEMA, TABLE_NAME, ORDINAL_POSITION, COLUMN_NAME, DATA_TYPE"


@pytest.mark.parametrize("seed", [1, 2])
def test_any_order_of_arrival_gives_the_same_rows(spark, tmp_path, seed):
    rng, root, held = random.Random(seed), str(tmp_path), {}
    for step in range(5):
        batch = {f"d{rng.randrange(6)}" for _ in range(2)}
        for drop in batch:
            # A drop that has come before may have lost rows, or all of them.
            held[drop] = [("n", drop, i, rng.choice("abcdef")) for i in range(rng.choice([0, 1, 4]))]
        new = spark.createDataFrame([(*r, None, f"{step}", None) for d in batch for r in held[d]], at.SCHEMA)
        names = spark.createDataFrame([(d,) for d in batch], "drop string")
        for _ in range(1 + step % 2):  # a merge that runs again changes nothing
            at.merge_attributes(spark, root, names, new)
        got = sorted((r.custom_guid, r.drop, r.record_no) for r in at.current_attributes(spark, root).collect())
        rows = [(d, i, {"custom_guid": g}) for some in held.values() for _, d, i, g in some]
        assert got == sorted(plain.current(rows, "custom_guid"))


def test_a_file_that_arrives_in_pieces_and_turns_out_bad(spark, tmp_path):
    landing, root, checkpoint = (str(tmp_path / n) for n in ("landing", "tables", "checkpoint"))
    manifest = [HEAD, "n, CUSTOM_FIELDS, 1, CUSTOM_GUID, VARCHAR", 'n, CUSTOM_FIELDS, 2, CUSTOM_NUMERIC, "NUMERIC(9,1)"']

    def arrive(drop, name, first, *texts):
        rows = [(f"inbox/{drop}/{name}", first + i, text) for i, text in enumerate(texts)]
        spark.createDataFrame(rows, "file_path string, line_no long, line string").write.mode("append").parquet(landing)

    def now():
        stream = spark.readStream.schema("file_path string, line_no long, line string").parquet(landing)
        at.start_current_attributes(stream, root, checkpoint).awaitTermination()
        return sorted((r.custom_guid, r.drop, str(r.custom_numeric)) for r in at.current_attributes(spark, root).collect())

    for drop in ("a", "b"):
        arrive(drop, "INFORMATION_SCHEMA.csv", 1, *manifest)
    arrive("b", "CUSTOM_FIELDS.csv", 1, "CUSTOM_GUID,CUSTOM_NUMERIC", "x,2", "x,3")
    assert now() == [("x", "b", "2.0000"), ("x", "b", "3.0000")]
    arrive("a", "CUSTOM_FIELDS.csv", 1, "CUSTOM_GUID,CUSTOM_NUMERIC", "x,1", "y,1", ",5")
    assert now() == [("x", "b", "2.0000"), ("x", "b", "3.0000"), ("y", "a", "1.0000")]
    arrive("b", "CUSTOM_FIELDS.csv", 4, "x,many")
    assert now() == [("x", "a", "1.0000"), ("y", "a", "1.0000")]


def test_the_lines_of_a_small_drop_are_kept_in_one_file(spark, tmp_path):
    lines = [(f"inbox/d{i % 10}/CUSTOM_FIELDS.csv", i, "x") for i in range(200)]
    batch = spark.createDataFrame(lines, "file_path string, line_no long, line string").repartition(6)
    kept = arrivals(batch, 0, str(tmp_path / "kept"))
    assert sorted(map(tuple, kept.collect())) == sorted(lines)
    assert len(list((tmp_path / "kept").rglob("*.parquet"))) == 10
