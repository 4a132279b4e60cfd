"""Helpers shared by the corpus operators: written intermediate tables and functions over whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelmart.session import new_work_dir

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<float>": pa.list_(pa.float32()),
}


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Costly columns are then computed once, lost executors cost only a re-read,
    and Spark plans later joins from the table's true size.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_text(function: Callable[[bytes], tuple], **fields: str) -> Callable[[Column], Column]:
    """A column function giving a struct of ``fields`` for each whole text.

    ``function`` takes the text's UTF-8 bytes (a null text: none) and returns one
    value per field.
    """

    def run(texts: pa.Array) -> pa.Array:
        rows = [function(text.as_py() or b"") for text in texts]
        columns = zip(*rows) if rows else [[] for _ in fields]
        arrays = [pa.array(values, ARROW_TYPES[kind]) for values, kind in zip(columns, fields.values())]
        return pa.StructArray.from_arrays(arrays, list(fields))

    udf = F.arrow_udf(run, ", ".join(f"{name} {kind}" for name, kind in fields.items()))
    return lambda text: udf(text.cast("binary"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables that never split a run of equal ``key`` values; the input is sorted by ``key``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        start = int((keys != keys[-1]).nonzero()[0][-1]) + 1 if (keys != keys[-1]).any() else 0
        ends_held = held and held[-1].column(key)[-1].as_py() != keys[-1]
        if start or ends_held:
            yield pa.Table.from_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)
