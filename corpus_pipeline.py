"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept, stored as Parquet, and all but the last return the columns
of documents, whatever other columns these have. A document without a text counts as empty: it stays, and
is packed as its end alone. No documents give no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.decontaminate import leaks
from ledgerframe.llm.near_duplicates import near_duplicates
from ledgerframe.llm.packing import pack
from ledgerframe.llm.queries import TOXIC, learned_toxicity, tokenizer_path
from ledgerframe.llm.secret_scan import redacted, scan
from ledgerframe.session import materialize, run_folder
from ledgerframe.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity models do not reject. Those without a text stay."""
    return docs.where(learned_toxicity(docs, read_table(spark, folder, "labels")) < TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    kept = near_duplicates(docs).where("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item, not even an edited one."""
    found = leaks(docs, read_table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mask in place of each secret and their lengths brought up to date."""
    # The scan adds columns, which must not meet those of the documents.
    found = scan(docs.select("text", F.struct(*docs.columns).alias("row")), run_folder(spark, "secret-ledger"))
    masked = found.withColumn("text", redacted("text", "findings"))
    changed = {"text": F.col("text"), "n_chars": F.when(F.size("findings") > 0, F.length("text"))
               .otherwise(F.col("row")["n_chars"]).cast(docs.schema["n_chars"].dataType)
               if "n_chars" in docs.columns else None}
    return masked.select(*[(changed[c] if c in changed else F.col("row")[c]).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of equal length, one row per piece of a document."""
    return pack(docs, tokenizer_path("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each stage's result is stored first."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
