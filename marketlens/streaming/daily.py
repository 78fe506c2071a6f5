"""Structured Streaming maintenance of the daily marts.

The raw tables are read as file streams. Each stream is tagged with its
table name and the streams are unioned into one query, so a micro-batch
holds whatever orders, lines, reviews or payments arrived together. Every
micro-batch goes through ``foreachBatch`` to ``DailyMartMaintainer.apply``
under its batch id: Spark's checkpoint records progress, and the
maintainer's batch log makes a replayed micro-batch after a restart a no-op,
so rows are never lost or counted twice however late they arrive.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators import facts as fx
from marketlens.sources.schemas import SCHEMAS
from marketlens.streaming.incremental import MARTS, DailyMartMaintainer

TABLE_TAG = "_table"


def raw_stream(spark: SparkSession, table: str, path: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of one raw table in Parquet, with the declared schema.

    New files may land in ``path`` itself or in partition-style folders below
    it (``path/arrival=0001/``).
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(path)


def tagged_union(streams: Mapping[str, DataFrame]) -> DataFrame:
    """One stream of all tables, each row tagged with its table name."""
    out = None
    for table, df in streams.items():
        tagged = df.withColumn(TABLE_TAG, F.lit(table))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def split_batch(batch: DataFrame, tables) -> dict[str, DataFrame]:
    """The rows of each table in a tagged micro-batch."""
    return {
        t: batch.where(F.col(TABLE_TAG) == t).select(*[f.name for f in SCHEMAS[t].fields]) for t in tables
    }


def start_daily_mart_stream(
    spark: SparkSession,
    mart: str,
    streams: Mapping[str, DataFrame],
    store: str,
    checkpoint: str,
    static: Mapping[str, DataFrame] | None = None,
    window: tuple[str, str] = fx.DEFAULT_WINDOW,
    available_now: bool = False,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming query that keeps ``mart`` current under ``store``.

    ``streams`` maps raw table names to streaming DataFrames (see
    ``raw_stream``); ``static`` holds the dimension tables a mart needs (the
    products and translations of ``category_daily``). ``available_now``
    processes what has arrived and stops, which suits scheduled runs.
    """
    needed, _ = MARTS[mart]
    missing = [t for t in needed if t not in streams]
    if missing:
        raise ValueError(f"{mart} needs streams of {', '.join(missing)}")
    maintainer = DailyMartMaintainer(spark, mart, store, static=static, window=window)
    union = tagged_union({t: streams[t] for t in needed})
    # Micro-batch ids restart for a new checkpoint, so they are namespaced by
    # it: a replay under the same checkpoint is recognised, another stream's
    # batches are not mistaken for it.
    namespace = hashlib.sha1(checkpoint.encode("utf-8")).hexdigest()[:10]

    def merge(batch: DataFrame, batch_id: int) -> None:
        maintainer.apply(f"{namespace}-{batch_id:09d}", split_batch(batch, needed))

    writer = union.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_mart(spark: SparkSession, mart: str, store: str) -> DataFrame:
    """The mart as maintained so far under ``store``."""
    return DailyMartMaintainer(spark, mart, store).current()
