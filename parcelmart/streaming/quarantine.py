"""Streaming quality split: invalid rows of each micro-batch to a quarantine sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.operators.quality import quarantined_rows
from parcelmart.schemas import RAW_COLUMNS
from parcelmart.session import path_exists
from parcelmart.streaming.source import batch_events


class QuarantineBatch:
    """``foreachBatch`` handler writing a batch's invalid rows to its own folder."""

    def __init__(self, root: str, records_carry_origin: bool = False):
        self.root = root.rstrip("/")
        self.records_carry_origin = records_carry_origin

    def __call__(self, batch_lines: DataFrame, batch_id: int) -> None:
        bad = quarantined_rows(batch_events(batch_lines, self.records_carry_origin)).select(*RAW_COLUMNS, "quarantine_reason")
        bad.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    if not path_exists(spark, root):
        raise FileNotFoundError(root)
    return spark.read.parquet(root).drop("batch_id")
