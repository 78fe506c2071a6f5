"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns what it keeps;
``run`` writes every stage's result as Parquet and reads it for the next. All
but the last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import packing, quality, simhash, substrings, toxicity
from marketlens.sources.store import reliable_checkpoint

REJECT_TOXIC = 0.3
# the workers of the last stage outlive it, so they keep less than a job that only packs
REMEMBER_PIECES = 300_000


def _labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/labels.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose toxicity stays below the limit."""
    index = toxicity.fit_examples(docs, _labels(spark, root))
    return docs.withColumn("_toxicity", toxicity.toxicity(F.col("text"), index)).where(
        F.col("_toxicity.score") < REJECT_TOXIC
    ).select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    measured = quality.measure(docs.select("doc_id", F.col("text"), F.struct(*docs.columns).alias("_row")))
    limits = reliable_checkpoint(quality.proven_limits(quality.measure(docs.select("doc_id", "text")), _labels(spark, root)))
    return quality.judge(measured, limits).where("kept").select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the least id, or any if none has an id. Repeats of that very row go too."""
    groups = simhash.near_duplicate_groups(docs, shingle=4, max_bits=4)
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("k")
    first = groups.groupBy("root").agg(least).select("k.doc_id", "k.text_hash")
    kept = docs.withColumn("_hash", F.xxhash64("text")).alias("d").join(
        first.alias("f"),
        F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")) & (F.col("d._hash") == F.col("f.text_hash")),
        "left_semi",
    )
    return kept.dropDuplicates(["doc_id", "_hash"]).select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that earlier ones have, white space elsewhere unchanged; those left without a word go."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("_row"))
    cut = substrings.remove_repeated_passages(rows, keep_space=True)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    left = cut.where("n_removed = 0 or n_removed < n_words").select("_row.*", text.alias("_text"))
    changed = left.withColumn("text", F.col("_text"))
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Pieces of documents in sequences of 1,024 token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack_documents(docs, tokenizer, end_id=0, remember=REMEMBER_PIECES)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir))
    return docs
