"""End-to-end batch plans over the input tables.

``scan_events`` holds landed raw rows with their arrival columns; the
warehouse's stored dimensions start from ``warehouse_hubs`` and
``warehouse_partners``.  ``loaded_star`` runs the transform and the load over
every landing day and returns the resulting star; within one session a star
built from the same input files is reused, since the star is immutable once
built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parcelmart.plans.star import Star, Warehouse
from parcelmart.plans.transform import processed_rows
from parcelmart.session import ensure_utc, hadoop_fs, new_work_dir
from parcelmart.sources.tables import read_table

_BUILT: dict[tuple, str] = {}


def raw_events(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "scan_events")


def processed(spark: SparkSession, input_dir: str) -> DataFrame:
    """Processed rows of every landing day (pure plan, nothing written)."""
    return processed_rows(raw_events(spark, input_dir))


def processed_to_load(spark: SparkSession, input_dir: str) -> DataFrame:
    """The same rows for a load of all days at once, which finds repeats in a pass of its own."""
    return processed_rows(raw_events(spark, input_dir), stored=True)


def new_warehouse(spark: SparkSession, input_dir: str, label: str = "star") -> Warehouse:
    """An empty-fact warehouse seeded with the stored hub and partner dimensions."""
    return Warehouse.create(
        spark,
        new_work_dir(spark, label),
        read_table(spark, input_dir, "warehouse_hubs"),
        read_table(spark, input_dir, "warehouse_partners"),
    )


def _input_stamp(spark: SparkSession, input_dir: str) -> tuple:
    """Names, sizes and times of the files a star is built from."""
    files = []
    for table in ("scan_events", "warehouse_hubs", "warehouse_partners"):
        fs, path = hadoop_fs(spark, f"{input_dir.rstrip('/')}/{table}.parquet")
        files += [(str(f.getPath()), f.getLen(), f.getModificationTime()) for f in fs.listStatus(path)]
    return tuple(sorted(files))


def loaded_warehouse(spark: SparkSession, input_dir: str) -> Warehouse:
    """The warehouse after loading every landing day of ``input_dir``."""
    ensure_utc(spark)
    key = (spark.sparkContext.applicationId, input_dir.rstrip("/"), _input_stamp(spark, input_dir))
    root = _BUILT.get(key)
    if root is not None:
        wh = Warehouse(spark, root)
        if wh.exists():
            return wh
    wh = new_warehouse(spark, input_dir)
    wh.load(processed_to_load(spark, input_dir))
    _BUILT[key] = wh.root
    return wh


def loaded_star(spark: SparkSession, input_dir: str) -> Star:
    return loaded_warehouse(spark, input_dir).star()
