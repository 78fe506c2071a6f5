"""Token-id files: one array of ids, with Elias-Fano coded document starts.

``write_token_files`` encodes documents in ascending ``doc_id`` order and
writes them as segments. A segment is one row of a Parquet table: the ids of
consecutive documents in one little-endian array (16 bits an id where the
vocabulary allows it, else 32), the document ids, and the starts of the
documents in the array. Spark's writer commits the files, so a lost executor
leaves no half-written segment and any file system of the cluster will do.

A null text counts as empty, so its document holds only the end id. Documents
with equal ids stay neighbours in any order; a null id comes first. An empty
table gives files without segments. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.elias_fano import EliasFano
from marketlens.llm.pieces import PieceEncoder, library_encoder

SEGMENT_IDS = 1_000_000

SEGMENTS = (
    "part int, segment int, ids_before long, n_ids long, id_bytes int, doc_ids array<bigint>, ids binary, "
    "count int, low_bits int, low binary, high binary, samples binary"
)


@cache
def encoder(path: str) -> PieceEncoder:
    """One encoder per worker and tokenizer file."""
    return library_encoder(path)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, segment_ids: int = SEGMENT_IDS) -> None:
    """Encodes ``docs`` (doc_id, text) with the tokenizer file, ends each document with ``end_id``, writes to ``path``."""

    def segments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        end = np.array([end_id], "<u4").tobytes()
        doc_ids, arrays, size, number, before = [], [], 0, 0, 0

        def segment() -> pd.DataFrame:
            lengths = np.array([len(a) // 4 for a in arrays])
            ids = np.frombuffer(b"".join(arrays), "<u4")
            width = 2 if ids.max() < 1 << 16 else 4
            starts = EliasFano.of(np.cumsum(lengths) - lengths)
            row = (part, number, before, len(ids), width, doc_ids, ids.astype(f"<u{width}").tobytes())
            row += (starts.count, starts.low_bits, starts.low, starts.high, starts.samples)
            return pd.DataFrame([row], columns=[c.split()[0] for c in SEGMENTS.split(", ")])

        for frame in frames:
            for doc_id, ids in zip(frame["doc_id"], encoder(tokenizer).encode(frame["text"])):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                arrays.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= segment_ids:
                    yield segment()
                    number, before = number + 1, before + size
                    doc_ids, arrays, size = [], [], 0
        if arrays:
            yield segment()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(segments, SEGMENTS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents of token-id files: doc_id, start (ids of all documents before it), n_tokens, ids (32-bit, binary)."""
    table = spark.read.schema(SEGMENTS).parquet(path)
    parts = table.groupBy("part").agg(F.sum("n_ids").alias("n"))
    # one row for each written partition
    before = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("parts_before"))

    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for s in frame.itertuples(index=False):
                ids = np.frombuffer(s.ids, f"<u{s.id_bytes}").astype("<u4")
                starts = EliasFano(s.count, s.low_bits, s.low, s.high, s.samples).values()
                ends = np.append(starts[1:], len(ids))
                yield pd.DataFrame(
                    {
                        "doc_id": pd.array([None if pd.isna(i) else int(i) for i in s.doc_ids], dtype="Int64"),
                        "start": starts + s.ids_before + s.parts_before,
                        "n_tokens": ends - starts,
                        "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)],
                    }
                )

    return table.join(F.broadcast(before), "part").mapInPandas(
        documents, "doc_id long, start long, n_tokens long, ids binary"
    )
