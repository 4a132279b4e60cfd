"""Streaming ingest: quality split and the idempotent star load per micro-batch.

There is no watermark: events of any age are loaded, and the fact table itself
is the record of keys already seen, so deduplication spans all history.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from parcelmart.plans.star import MANY_ROWS, Warehouse
from parcelmart.plans.transform import process
from parcelmart.schemas import RAW_COLUMNS
from parcelmart.sources.zones import read_zone
from parcelmart.streaming.source import batch_events, landed_lines_stream


class IngestBatch:
    """``foreachBatch`` handler: quarantine invalid rows, load valid ones."""

    def __init__(self, warehouse: Warehouse, quarantine_root: str, records_carry_origin: bool = False):
        self.warehouse = warehouse
        self.quarantine_root = quarantine_root.rstrip("/")
        self.records_carry_origin = records_carry_origin

    def quarantine_folder(self, batch_id: int) -> str:
        return f"{self.quarantine_root}/batch_id={batch_id}"

    def __call__(self, batch_lines: DataFrame, batch_id: int) -> None:
        events = batch_events(batch_lines, self.records_carry_origin).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            processed, quarantined = process(events, stored=events.count() >= MANY_ROWS)
            # Replaying a batch rewrites its own quarantine folder.
            quarantined.select(*RAW_COLUMNS, "quarantine_reason").write.mode("overwrite").parquet(
                self.quarantine_folder(batch_id)
            )
            self.warehouse.load(processed)
        finally:
            events.unpersist()


def start_ingest(
    spark: SparkSession,
    landing_root: str,
    warehouse: Warehouse,
    quarantine_root: str,
    checkpoint: str,
    files_per_batch: int = 1,
    handler=None,
) -> StreamingQuery:
    """Consume every landed file available now, then stop (``availableNow``)."""
    lines = landed_lines_stream(spark, landing_root, files_per_batch)
    sink = handler or IngestBatch(warehouse, quarantine_root)
    return (
        lines.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_quarantine(spark: SparkSession, quarantine_root: str) -> DataFrame:
    return spark.read.parquet(quarantine_root).drop("batch_id")


__all__ = ["IngestBatch", "start_ingest", "read_quarantine", "read_zone"]
