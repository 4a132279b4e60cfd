"""Session settings the jobs rely on, and the shared work folder.

Jobs write intermediate tables under the folder named by ``spark.checkpoint.dir``
(a location every executor can reach).  Only when that setting is absent and
Spark runs in local mode is a private folder created and registered.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# A join side is broadcast only while the optimizer's size bound for it is at most this.
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def build_session(master: str = "local[*]", app: str = "parcelmart", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs expect (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC; event times are UTC wall-clock values."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up privately only in local mode."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="parcelmart-")
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def small_table(spark: SparkSession, rows: list[tuple], schema: T.StructType | str) -> DataFrame:
    """A DataFrame of a few rows that the planner holds itself; rows given to Spark as a list pass through Python workers first."""
    schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    columns = zip(*rows) if rows else ([] for _ in schema)
    arrow = to_arrow_schema(schema)
    return spark.createDataFrame(pa.table([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow), schema)


def maybe_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``df`` written once, and broadcast if what was written is at most ``max_bytes``.

    The planner only bounds an aggregate's size by that of its input.  Written to
    the shared work folder, its true size is known.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "small")
    df.write.parquet(path)
    written = spark.read.schema(df.schema).parquet(path)
    return F.broadcast(written) if _size(spark, path) <= max_bytes else written


def written_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame | None:
    """``df`` written once, or None if what was written is more than ``max_bytes``."""
    spark = df.sparkSession
    path = new_work_dir(spark, "small")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path) if _size(spark, path) <= max_bytes else None


def _size(spark: SparkSession, path: str) -> int:
    fs, folder = hadoop_fs(spark, path)
    return fs.getContentSummary(folder).getLength()


def hadoop_fs(spark: SparkSession, path: str):
    """Hadoop FileSystem and Path for ``path`` (works for any scheme Spark can read)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a work folder that the caller made and no longer reads."""
    fs, folder = hadoop_fs(spark, path)
    fs.delete(folder, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def observed(obs) -> dict | None:
    """Metrics of an ``Observation`` after its action, or None when none were reported."""
    try:
        row = obs.get
    except Exception:
        return None
    return dict(row) if row is not None else None
