"""One function (spark, folder of Parquet tables) per job on texts and vectors."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.llm.centroid_clusters import cluster
from ledgerframe.llm.decontaminate import leaks
from ledgerframe.llm.exact_copies import exact_copies
from ledgerframe.llm.language_id import fit_languages, language_of
from ledgerframe.llm.near_duplicates import near_duplicates
from ledgerframe.llm.packing import pack
from ledgerframe.llm.secret_scan import scan, span_list
from ledgerframe.llm.suffix_tree import score_texts
from ledgerframe.llm.token_counts import token_count
from ledgerframe.llm.token_files import read_token_files, token_file_index, write_token_files
from ledgerframe.llm.toxicity import fit_toxicity, toxicity_of
from ledgerframe.llm.vector_search import nearest
from ledgerframe.session import materialize, run_folder
from ledgerframe.sources.tables import read_table


# Score from which on a text counts as toxic.
TOXIC = 0.7


def _fold(parts: int) -> Column:
    """The part that a document belongs to, from its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def learned_toxicity(docs: DataFrame, labels: DataFrame) -> Column:
    """Toxicity of the column text, learned from the documents outside the held-out third."""
    return toxicity_of(fit_toxicity(docs.where(_fold(3) != 1), labels))("text")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, and whether it counts as toxic."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return (docs.withColumn("score", learned_toxicity(docs, read_table(spark, folder, "labels")))
            .select("doc_id", (_fold(3) == 1).alias("held_out"), "score",
                    (F.col("score") >= TOXIC).cast("int").alias("predicted")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from those outside the held-out third."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(_fold(3) != 1))
    return (docs.select("doc_id", (_fold(3) == 1).alias("held_out"),
                        language_of(model)("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                    "found.accepted"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as ORC files and describe what the files hold."""
    target = run_folder(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), tokenizer_path("byte_bpe_50k.json"), target)
    return token_file_index(read_token_files(spark, target))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a window of 512 tokens."""
    text = F.coalesce("text", F.lit(""))
    return (read_table(spark, folder, "documents")
            .select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"),
                    token_count(tokenizer_path("byte_bpe_50k.json"))("text").alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 512))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens; one row per piece with a checksum."""
    pieces = pack(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their 5-word shingles, and whom to keep."""
    return near_duplicates(read_table(spark, folder, "documents"))


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document, scanned once per content with a new ledger."""
    found = scan(read_table(spark, folder, "documents"), run_folder(spark, "secret-ledger"))
    base = F.filter("findings", lambda s: s["kind"].isin("assign", "access", "hex"))

    def number(kind: str) -> Column:
        return F.size(F.filter("findings", lambda s: s["kind"] == kind)).cast("long")

    return found.select("doc_id", number("assign").alias("n_assign"),
                        number("access").alias("n_access"), number("hex").alias("n_hex"),
                        F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("findings")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain, exactly or edited."""
    return leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learned from six of seven parts of the documents."""
    docs = read_table(spark, folder, "documents").withColumn("learn", _fold(7) != 2)
    return (score_texts(docs, "learn").withColumn("held_out", _fold(7) == 2)
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for blanks, and the longest of each, which stays."""
    return exact_copies(read_table(spark, folder, "documents")).drop("recipe")


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors in 16 clusters, with the summed distances of their cluster and of all."""
    centroids, found = cluster(read_table(spark, folder, "embeddings"))
    found = materialize(found, "clusters")
    sizes = {r[0]: r[1] for r in found.groupBy("cluster").agg(F.sum("distance")).collect()}
    # One row per centroid, 16 at most.
    known = spark.createDataFrame(
        [(i, sizes.get(i, 0), sum(sizes.values()), ",".join(map(str, c.tolist()))) for i, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid string")
    return (found.join(F.broadcast(known), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                    F.sha2("centroid", 256).alias("centroid_sha256")))
