"""Landing files, stored one row per line, turned into files and CSV records.

The input has ``file_path, line_no, line``: a file is its lines in ``line_no`` order, each ending
in LF, and a file with a single NULL line is a zero-byte file. ``file_path`` is
``inbox/<drop>/<file name>``.

Splitting lines into CSV records needs the quote state at the start of every line, which
depends on all earlier lines of the file. That is a prefix computation, done here without
sending any file to a single task:

1. Each line is a function from the quote state before it to the state after it (one of
   identity, flip, always-outside, always-inside), read off with two regular expressions.
2. Lines are cut into fixed-size chunks of ``line_no``. Within a chunk, a window computes the
   composition of the functions before each line, for both possible chunk start states, and
   the number of record starts under each.
3. One row per chunk then carries the chunk's composed function and record counts; a window
   over the chunks of a file (a table ``chunk_lines`` times smaller than the lines) gives each
   chunk's true start state and the number of records before it.
4. Lines pick the branch of their chunk's start state. Single-line records are complete; only
   lines of multi-line records are grouped, one group per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize
from ..functions.csv_fields import line_end_states, split_fields

MANIFEST_NAME = "INFORMATION_SCHEMA.csv"
DEFAULT_CHUNK_LINES = 1 << 20


def file_parts(path: Column) -> tuple[Column, Column]:
    """(drop, file name) of an ``inbox/<drop>/<file name>`` path."""
    return (F.regexp_extract(path, r"^inbox/([^/]+)/", 1),
            F.regexp_extract(path, r"([^/]*)$", 1))


def landing_files(lines: DataFrame) -> DataFrame:
    """One row per file: ``file_path, drop, file_name, bytes, lines, zero_byte``."""
    per_file = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("line").alias("_non_null"),
        F.sum(F.coalesce(F.octet_length("line"), F.lit(0)) + F.lit(1)).alias("_bytes"))
    drop, name = file_parts(F.col("file_path"))
    zero = (F.col("lines") == 1) & (F.col("_non_null") == 0)
    return per_file.select("file_path", drop.alias("drop"), name.alias("file_name"),
                           F.when(zero, F.lit(0)).otherwise(F.col("_bytes")).cast("bigint")
                           .alias("bytes"),
                           "lines", zero.alias("zero_byte"))


def _prefix_state(df: DataFrame, part: list[str], order: str, flip: str, const: str, value: str,
                  start: Column | None, prefix: str) -> DataFrame:
    """Add ``{prefix}0``/``{prefix}1`` (or ``{prefix}`` given ``start``): the state before each row.

    ``flip``/``const``/``value`` describe each row's function. The composition of the rows
    before row i is: the value of the last constant row, flipped once per flip row after it;
    or, without any constant row, the start state flipped once per flip row.
    """
    w_incl = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    w_excl = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    df = df.withColumn("_cf", F.sum(F.col(flip).cast("int")).over(w_incl))
    df = df.withColumn("_lc", F.last(F.when(F.col(const), F.struct(
        F.col("_cf").alias("cf"), F.col(value).alias("v"))), ignorenulls=True).over(w_excl))
    flips_before = F.col("_cf") - F.col(flip).cast("int")
    after_const = (F.col("_lc.v") + (flips_before - F.col("_lc.cf"))) % 2

    def state(s):
        return F.when(F.col("_lc").isNotNull(), after_const).otherwise((s + flips_before) % 2)

    if start is None:
        df = df.withColumn(f"{prefix}0", state(F.lit(0))).withColumn(f"{prefix}1",
                                                                     state(F.lit(1)))
    else:
        df = df.withColumn(prefix, state(start))
    return df.drop("_cf", "_lc")


def csv_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, crlf: bool = False,
                mark_quoted_empty: bool = False, store: bool = False) -> DataFrame:
    """One row per CSV record of every file: ``file_path, record_no, text, fields, open_line_no``.

    ``record_no`` counts records from 1 (the header, if any) in file order; blank lines outside
    quotes are not records; a zero-byte file has none. ``text`` is the record as it appears in
    the file (without its final LF) and ``fields`` its parsed field texts.

    A file that ends inside quotes has an unfinished last record. It gives one row with the line
    where it starts as ``open_line_no`` and without text and fields; its text, which may be most of
    the file, is never put together. ``open_line_no`` is NULL for all other records.

    With ``crlf``, a CR before the LF that ends a record is part of the line end. With ``store``, the lines
    are stored once they are in order, since several parts of the plan read them.
    """
    from_out, from_in = line_end_states(F.col("line"))
    base = lines.select(
        "file_path", "line_no", "line",
        F.floor((F.col("line_no") - 1) / chunk_lines).cast("bigint").alias("chunk"),
        from_out.alias("_f0"), from_in.alias("_f1"))
    base = base.select("*", ((F.col("_f0") == 1) & (F.col("_f1") == 0)).alias("_flip"),
                       (F.col("_f0") == F.col("_f1")).alias("_const"))
    blank = F.coalesce(F.col("line"), F.lit("")).isin("", *(["\r"] if crlf else []))

    # Within each chunk: the state before each line for both chunk start states.
    within = _prefix_state(base, ["file_path", "chunk"], "line_no", "_flip", "_const", "_f0",
                           None, "_s")
    w_run = Window.partitionBy("file_path", "chunk").orderBy("line_no").rowsBetween(
        Window.unboundedPreceding, 0)
    for s in (0, 1):
        within = within.withColumn(f"_start{s}", (F.col(f"_s{s}") == 0) & ~blank)
        within = within.withColumn(f"_n{s}", F.sum(F.col(f"_start{s}").cast("bigint")).over(w_run))
        within = within.withColumn(f"_after{s}", F.when(F.col(f"_s{s}") == 0, F.col("_f0"))
                                   .otherwise(F.col("_f1")))

    if store:
        within = materialize(within.drop("_f0", "_f1", "_flip", "_const"), "lines")

    # One row per chunk: its composed function and its record starts under each start state.
    last = F.max_by(F.struct("_after0", "_after1", "_n0", "_n1"), F.col("line_no"))
    chunks = within.groupBy("file_path", "chunk").agg(last.alias("_e")).select(
        "file_path", "chunk", F.col("_e._after0").alias("_g0"), F.col("_e._after1").alias("_g1"),
        F.col("_e._n0").alias("_c0"), F.col("_e._n1").alias("_c1"))
    chunks = chunks.select("*", ((F.col("_g0") == 1) & (F.col("_g1") == 0)).alias("_gflip"),
                           (F.col("_g0") == F.col("_g1")).alias("_gconst"))
    chunks = _prefix_state(chunks, ["file_path"], "chunk", "_gflip", "_gconst", "_g0",
                           F.lit(0), "_chunk_state")
    starts_here = F.when(F.col("_chunk_state") == 0, F.col("_c0")).otherwise(F.col("_c1"))
    w_chunks = Window.partitionBy("file_path").orderBy("chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy("file_path")
    ends = F.when(F.col("_chunk_state") == 0, F.col("_g0")).otherwise(F.col("_g1"))
    # Number of the record that the file leaves unfinished, if it does.
    unfinished = F.when(F.max_by(ends, "chunk").over(whole_file) == 1, F.sum(starts_here).over(whole_file))
    chunks = (chunks.withColumn("_offset", F.coalesce(F.sum(starts_here).over(w_chunks), F.lit(0)))
              .withColumn("_unfinished", unfinished)
              .select("file_path", "chunk", "_chunk_state", "_offset", "_unfinished"))
    if store:
        # Spark then knows how few they are, and does not move the lines to meet them.
        chunks = materialize(chunks, "chunks")

    on = within.join(chunks, ["file_path", "chunk"])
    pick = (lambda name: F.when(F.col("_chunk_state") == 0, F.col(f"{name}0"))
            .otherwise(F.col(f"{name}1")))
    lined = on.select("file_path", "line_no", "line", pick("_s").alias("before"),
                      pick("_start").alias("is_start"), pick("_after").alias("after"),
                      (F.col("_offset") + pick("_n")).alias("record_no"), "_unfinished")
    lined = lined.where(F.col("is_start") | (F.col("before") == 1))
    is_open = F.col("record_no").eqNullSafe(F.col("_unfinished"))
    records = _assemble(lined.where(~is_open | F.col("is_start")).withColumn("is_open", is_open))
    if crlf:
        records = records.withColumn("text", F.regexp_replace("text", r"\r\z", ""))
    return records.select("file_path", "record_no", "text",
                          split_fields(F.col("text"), mark_quoted_empty).alias("fields"), "open_line_no")


def _assemble(lined: DataFrame) -> DataFrame:
    """Records from their lines: single-line records as they are, others grouped per record.

    An open record has its first line only, and gives that line's number in place of a text.
    """
    single = F.col("is_open") | (F.col("is_start") & (F.col("after") == 0))
    one = lined.where(single).select("file_path", "record_no", F.when(~F.col("is_open"), F.col("line")).alias("text"),
                                     F.when(F.col("is_open"), F.col("line_no")).alias("open_line_no"))
    many = (lined.where(~single)
            .groupBy("file_path", "record_no")
            .agg(F.sort_array(F.collect_list(F.struct(
                "line_no", F.coalesce(F.col("line"), F.lit("")).alias("line")))).alias("_parts"))
            .select("file_path", "record_no",
                    F.array_join(F.transform("_parts", lambda p: p["line"]), "\n").alias("text"),
                    F.lit(None).cast("bigint").alias("open_line_no")))
    return one.unionByName(many)


def folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The files of ``<folder>/<drop>/`` as landing lines, read in parallel.

    A file may be read in several splits. ``line_no`` is the split's first byte plus the line's
    place in the split, which orders the lines without one task seeing the whole file; the numbers
    have gaps. Line ends are LF, so a CR before it stays for :func:`csv_records` to judge. A zero-byte
    file has one line, which is NULL.
    """
    def landing_path(path: str) -> Column:
        # A file's name arrives as part of a URL, where a plus sign stands for itself.
        return F.regexp_replace(F.url_decode(F.regexp_replace(path, r"\+", "%2B")), r"^.*/([^/]+/[^/]+)$",
                                "inbox/$1").alias("file_path")

    split = ["file_path", "_start"]
    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(folder)
           .select(landing_path("_metadata.file_path"), F.col("_metadata.file_block_start").alias("_start"),
                   F.monotonically_increasing_id().alias("_id"), F.col("value").alias("line")))
    # Folders often hold very many small files, so each is opened only once.
    raw = materialize(raw, "files")
    first = raw.groupBy(*split).agg(F.min("_id").alias("_first"))
    # Spark passes over files without content, so the file system is asked for them.
    empty = spark.createDataFrame([(f"inbox/{name}", 1, None) for name in _empty_files(spark, folder)],
                                  "file_path string, line_no bigint, line string")
    return raw.join(first, split).select(
        "file_path", (F.col("_start") + F.col("_id") - F.col("_first") + 1).alias("line_no"), "line").unionByName(empty)


def _empty_files(spark: SparkSession, folder: str) -> list[str]:
    """``<drop>/<file name>`` of the zero-byte files."""
    files = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/*/*")
    found = files.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(files)
    return ["/".join(f.getPath().toString().split("/")[-2:]) for f in found if f.getLen() == 0 and f.isFile()]


def write_text_file(spark: SparkSession, path: str, lines: list[str]) -> None:
    """Write a small text file in any file system that Spark reaches; it must not exist yet."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, False)
    try:
        out.write(bytearray("".join(f"{line}\n" for line in lines).encode()))
    finally:
        out.close()
