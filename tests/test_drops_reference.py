"""The loader's report and rows on the given landing tables, against the plain reading."""

import os

import duckdb
import pytest

from drops_reference import analyse
from ledgerframe.plans import load as ld


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1", "odd"])
def test_load_matches_reference(spark, data_dir, sf, tmp_path):
    path = os.path.join(data_dir, sf, "landing_lines.parquet")
    lines = duckdb.sql(f"SELECT file_path, line_no, line FROM '{path}'").fetchall()
    expected_report, expected_rows = analyse(lines)
    root, prefix = str(tmp_path / "w"), f"ref_{sf.replace('.', '_')}_"
    report = ld.load_directory(spark, spark.read.parquet(path), root, database_prefix=prefix)
    got = {(r.drop, r.namespace, r.table_name): (r.status, r.source_rows, r.target_rows)
           for r in report.collect()}
    assert got == expected_report
    for (ns, table), want in expected_rows.items():
        df = ld.namespace_table(spark, root, ns, table, prefix)
        cols = [c for c in df.columns if c not in ("drop", "record_no")]
        have = sorted((r["drop"], r["record_no"], tuple(r[c] for c in cols)) for r in df.collect())
        assert have == sorted((d, n, tuple(o[c] for c in cols)) for d, n, o in want)
