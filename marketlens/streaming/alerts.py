"""One alert for every order that passes its estimated delivery date without having arrived.

Orders stream in, late and repeated. The clock is the latest purchase received
so far. Orders whose estimate is still ahead wait in a small table; each batch
reads those, its own rows, and of earlier alerts only the months whose estimates
it touches. Everything a batch writes lies in folders of its own, so a batch that
is repeated after a failure replaces its first attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

ALERT = "order_id string, customer_id string, order_status string, order_estimated_delivery_date timestamp_ntz"
COLUMNS = [c.split()[0] for c in ALERT.split(", ")]
ON_ITS_WAY = ("created", "approved", "invoiced", "processing", "shipped")


def overdue_orders(orders: DataFrame) -> DataFrame:
    """Orders that arrived after their estimate, or have not arrived, whatever the time is."""
    arrived, estimate = F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
    open_ = F.col("order_status").isin(*ON_ITS_WAY)
    late = F.when(arrived.isNull(), open_).otherwise((open_ | (F.col("order_status") == "delivered")) & (arrived > estimate))
    return orders.where(late).select(*COLUMNS)


class OverdueAlerts:
    """Alerts, waiting orders and the clock under ``store``, kept by consecutive batches from 0."""

    def __init__(self, spark: SparkSession, store: str) -> None:
        self.spark, self.store = spark, store

    def _alerts_before(self, batch_id: int) -> DataFrame:
        schema = f"{ALERT}, month string, batch int"
        if not batch_id:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.store}/alerts").where(F.col("batch") < batch_id)

    def apply(self, batch_id: int, orders: DataFrame) -> None:
        """Takes one batch of order rows and stores the alerts that are due by now."""
        latest = orders.agg(F.max("order_purchase_timestamp").alias("now"))
        waiting = overdue_orders(orders)
        if batch_id:
            latest = latest.union(self.spark.read.schema("now timestamp_ntz").parquet(f"{self.store}/clock/batch={batch_id - 1}"))
            waiting = waiting.union(self.spark.read.schema(ALERT).parquet(f"{self.store}/waiting/batch={batch_id - 1}"))
        latest.agg(F.max("now").alias("now")).write.mode("overwrite").parquet(f"{self.store}/clock/batch={batch_id}")
        now = self.spark.read.schema("now timestamp_ntz").parquet(f"{self.store}/clock/batch={batch_id}").first()["now"]
        waiting = waiting.dropDuplicates(["order_id"])
        is_due = F.coalesce(F.col("order_estimated_delivery_date") < F.lit(now).cast("timestamp_ntz"), F.lit(False))
        waiting.where(~is_due).write.mode("overwrite").parquet(f"{self.store}/waiting/batch={batch_id}")
        due = waiting.where(is_due).withColumn("month", F.date_format("order_estimated_delivery_date", "yyyy-MM"))
        given = self._alerts_before(batch_id).select("month", "order_id")
        fresh = due.join(given, ["month", "order_id"], "left_anti").select(*COLUMNS, "month")
        fresh.write.mode("overwrite").partitionBy("month").parquet(f"{self.store}/alerts/batch={batch_id}")

    def alerts(self) -> DataFrame:
        """All alerts given so far."""
        return self.spark.read.schema(f"{ALERT}, month string, batch int").parquet(f"{self.store}/alerts").select(*COLUMNS)


def start_overdue_alerts(orders: DataFrame, store: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Starts giving alerts for a stream of order rows.

    ``store`` and ``checkpoint`` belong together: a restart with both goes on
    where the stream stopped and repeats no alert.
    """
    keeper = OverdueAlerts(orders.sparkSession, store)
    writer = orders.writeStream.foreachBatch(lambda batch, batch_id: keeper.apply(batch_id, batch)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
