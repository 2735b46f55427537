"""Token ids in ORC files, sorted by document.

Each file holds a range of doc_id in ascending order. ORC stores the ids with integer run-length
encoding and keeps row indexes and Bloom filters on doc_id, so a reader can take stripes in
parallel and skip those that cannot hold a document it looks for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ledgerframe.llm.token_ids import encoder
from ledgerframe.session import materialize

ORC_OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}
SCHEMA = "doc_id long, n_tokens long, ids array<int>"


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> None:
    """Encode every whole text of ``docs`` and write its ids, then ``end_id``, below ``folder``.

    ``tokenizer`` is the path of a tokenizers file that all machines have. A missing text counts as
    empty, an empty table gives files without rows, and columns other than doc_id and text are not
    read. The texts are shuffled once, by range, since they are smaller than their ids.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_texts = encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                some = batch.slice(lo, 500)
                ids = [x + end for x in encode_texts(some.column(1).to_pylist())]
                size = np.array([len(x) // 4 for x in ids], np.int64)
                ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), pa.array(size), pa.ListArray.from_arrays(pa.array(ends), flat)],
                    names=["doc_id", "n_tokens", "ids"])

    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
     .repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, SCHEMA).write.options(**ORC_OPTIONS).orc(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_tokens and ids of every stored document."""
    return spark.read.schema(SCHEMA).orc(folder)


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """Checksum of the ids as little-endian unsigned 32-bit integers."""
    return ids.map(lambda x: zlib.crc32(np.asarray(x, "<i4").tobytes())).astype("int64")


def token_file_index(stored: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of stored documents; ``start`` counts the ids of all
    documents before."""
    digest = materialize(stored.select("doc_id", "n_tokens", ids_crc32("ids").alias("ids_crc32"),
                                       F.col("_metadata.file_path").alias("_file")), "token-index")
    # One row per file; the files hold ranges of doc_id, so their first ids put them in order.
    files = digest.groupBy("_file").agg(F.min("doc_id").alias("_first"),
                                        F.sum("n_tokens").alias("_size"))
    offsets = files.select("_file", _before("_size", Window.orderBy("_first")).alias("_offset"))
    within = _before("n_tokens", Window.partitionBy("_file").orderBy("doc_id"))
    return (digest.withColumn("_within", within).join(offsets, "_file")
            .select("doc_id", (F.col("_offset") + F.col("_within")).alias("start"), "n_tokens",
                    "ids_crc32"))


def _before(size: str, order: WindowSpec) -> Column:
    """Sum of ``size`` over the rows before each row."""
    rows = order.rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(size).over(rows), F.lit(0))
