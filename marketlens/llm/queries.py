"""The operations of this package applied to the tables of a folder.

Each function takes the session and a folder with ``documents``, ``labels``
and ``embeddings`` as Parquet, and returns one row per document, piece or
neighbour, with digests in place of long values.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import bpe, language, neighbours, packing, quality, sharding, simhash, substrings, token_files, toxicity, vector_codes
from marketlens.sources.store import new_run_location, reliable_checkpoint

SHARDS = 40
REJECT_TOXIC = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _held_out() -> Column:
    """Every fourth document by a checksum of its id is kept out of training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out quarter."""
    docs = _table(spark, root, "documents")
    index = toxicity.fit_examples(docs, _table(spark, root, "labels").where(~_held_out()))
    scored = docs.select("doc_id", _held_out().alias("held_out"), toxicity.toxicity(F.col("text"), index).alias("t"))
    return scored.select(
        "doc_id", "held_out", "t.score", (F.col("t.score") >= REJECT_TOXIC).cast("int").alias("predicted"), "t.evidence"
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicate_groups(_table(spark, root, "documents"), shingle=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, base rules and verdict of every document."""
    measured = reliable_checkpoint(quality.measure(_table(spark, root, "documents")).select("doc_id", *quality.COUNTS))
    return quality.judge(measured, quality.proven_limits(measured, _table(spark, root, "labels")))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned outside the held-out quarter."""
    docs = _table(spark, root, "documents")
    network = language.fit_network(docs.where(~_held_out()))
    named = docs.select("doc_id", _held_out().alias("held_out"), language.language(F.col("text"), network).alias("l"))
    return named.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(_table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """Writes the corpus as token-id files and returns what stands in them for every document."""
    path = new_run_location(spark, "token_files")
    token_files.write_token_files(_table(spark, root, "documents"), path, _tokenizer(), end_id=2)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def unique_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier document has."""
    cut = substrings.remove_repeated_passages(_table(spark, root, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more."""
    placed = sharding.shard_documents(_table(spark, root, "documents").select("doc_id", "text"), SHARDS)
    text = F.coalesce("text", F.lit(""))
    return sharding.place_in_tree(placed, SHARDS + 1, "grown_shard").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        "grown_shard",
    )


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document by byte-pair merges, and the text they decode to, as digests."""
    coded = bpe.encode_and_decode(_table(spark, root, "documents"), _tokenizer())
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """The pieces of all documents in sequences of 1,024 ids."""
    packed = packing.pack_documents(_table(spark, root, "documents"), _tokenizer(), end_id=0)
    return packed.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Four-byte codes of all vectors, their errors, and the summed error of each label."""
    vectors = _table(spark, root, "embeddings")
    books = vector_codes.learn_codebooks(vectors)
    coded = reliable_checkpoint(vector_codes.encode_vectors(vectors, books).select("vec_id", "label", "code", "error"))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebooks_digest(books)).alias("codebooks_sha256")
    )
