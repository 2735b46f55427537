"""Exact copies of texts, found through recipes of content-defined chunks.

A text is cut where its own content says so, behind punctuation, so an edit moves only the cuts near it
and the same passage gives the same chunks in every text. Each different chunk is stored once under a
mark, and a text becomes the list of its marks: its recipe. No mark may stand for two chunks, which is
verified on the chunks themselves, so equal recipes mean equal texts. Whole texts never move between
machines: different chunks move once, and after that only recipes, which are far smaller. Everything is
built of SQL functions.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerframe.session import materialize

BLANK = r"[\x20\x09-\x0D]+"
# A chunk ends at the first punctuation mark from its 256th character on, or else after 4096.
CHUNK = r"(?s:.{255}\P{P}{0,3840}+\p{P}?|.{1,254})"
# Bytes of a mark. At this length two chunks share one only if somebody made them to.
MARK = 16


def without_blanks(text: Column) -> Column:
    """The text that copies have in common; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), BLANK, "")


def chunks(text: Column) -> Column:
    """The text in pieces, in order; none for an empty text."""
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def mark(chunk: Column, attempt: int, size: int = MARK) -> Column:
    """What a chunk is called; every attempt calls all chunks differently."""
    return F.substring(F.unhex(F.md5(F.concat(F.lit(f"{attempt}:"), chunk))), 1, size)


def chunk_store(texts: DataFrame, size: int = MARK) -> tuple[int, DataFrame]:
    """All different chunks of ``texts`` (a column text) with their marks, and the attempt that named them.

    If a mark turns out to stand for two chunks, all chunks are named anew.
    """
    pieces = texts.select(F.explode(chunks(F.col("text"))).alias("chunk"))
    for attempt in count():
        store = pieces.select(mark(F.col("chunk"), attempt, size).alias("mark"), "chunk").distinct()
        if (store.groupBy("mark").count().agg(F.max("count")).first()[0] or 0) <= 1:
            return attempt, store


def exact_copies(docs: DataFrame, size: int = MARK) -> DataFrame:
    """doc_id, keep_id, group_size, kept, text_sha256 and recipe of every row of ``docs`` (doc_id, text).

    Texts are copies if they are equal without their blanks and line breaks. Of each group the longest
    original text stays (most code points), among these the smallest doc_id, a missing one last;
    ``keep_id`` is the doc_id of the row that stays. A missing text counts as empty, and all empty texts
    are copies of each other. Rows that share a doc_id stay or go together. An empty table gives no rows;
    other columns are not read. ``size`` is the length of a mark in bytes.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.length(F.coalesce("text", F.lit(""))).alias("length"),
                        without_blanks(F.col("text")).alias("text"))
    attempt, _ = chunk_store(texts, size)
    recipes = materialize(texts.select(
        "doc_id", "length", F.sha2("text", 256).alias("text_sha256"),
        F.transform(chunks(F.col("text")), lambda c: mark(c, attempt, size)).alias("recipe")), "recipes")
    best = F.min(F.struct(-F.col("length"), F.col("doc_id").isNull(), "doc_id"))
    groups = (recipes.groupBy("recipe").agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
              .where("group_size > 1"))
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("best.doc_id"))
    return (recipes.join(groups, "recipe", "left")
            .select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                    F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256", "recipe"))
