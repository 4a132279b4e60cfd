"""Packing tokenised documents into training sequences by vector best-fit."""

from __future__ import annotations

import base64
import math
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.tables import stored

MAX_TOKENS = 1024
END_ID = 2
END_OF_TEXT = "<|endoftext|>"

# The vocabulary's rule for splitting a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

TEXTS_AT_ONCE = 500


@cache
def encoding(ranks_file: str) -> tiktoken.Encoding:
    """Byte-level BPE from a file of tokens in order of their merging."""
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def text_ids(text: str, ranks_file: str) -> np.ndarray:
    """Token ids of a whole text; the end-of-text marker in it is one token."""
    return encoding(ranks_file).encode_to_numpy(text, allowed_special="all").astype("<u4")


def cut_pieces(ids: bytes, max_tokens: int) -> list[tuple[int, int]]:
    """Start and length of each piece; all but the first are full."""
    total = len(ids) // 4
    first = total % max_tokens or max_tokens
    return [(0, min(first, total)), *((start, max_tokens) for start in range(first, total, max_tokens))]


def document_pieces(docs: DataFrame, ranks_file: str, max_tokens: int = MAX_TOKENS, with_ids: bool = False) -> DataFrame:
    """Token ids and closing id of each whole text (``doc_id``, ``text``), in pieces of at most ``max_tokens``.

    One row per piece with ``doc_id``, ``piece``, ``start``, ``length`` and
    ``ids_crc32``, and with ``ids`` if asked for (32-bit little-endian). An empty
    text or a null is its closing id alone.
    """
    end = np.array([END_ID], "<u4").tobytes()
    fields = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    fields |= {"ids": pa.binary()} if with_ids else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in texts.columns)):
                ids = text_ids(text or "", ranks_file).tobytes() + end
                for piece, (start, length) in enumerate(cut_pieces(ids, max_tokens)):
                    part = ids[4 * start : 4 * (start + length)]
                    rows.append((doc_id, piece, start, length, zlib.crc32(part), part))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), fields.values())]
            yield pa.RecordBatch.from_arrays(columns, list(fields))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def best_fit(sizes: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The bin of each item, where ``sizes`` has a row per item and a column per capacity.

    Items come largest first. Each goes where it fits under every capacity and
    leaves the smallest weighted residual norm, or else into a new bin.
    """
    bins = np.empty(len(sizes), np.int64)
    residual, used = np.empty((len(capacity), len(sizes))), 0
    factors = (np.sqrt(weights) / capacity)[:, None]
    for item in np.argsort(-sizes[:, 0], kind="stable"):
        size = sizes[item][:, None]
        left = residual[:, :used] - size
        fits = np.flatnonzero(left.min(0, initial=0) >= 0)
        if len(fits):
            at = fits[(np.square(left[:, fits] * factors)).sum(0).argmin()]
        else:
            at, used = used, used + 1
            residual[:, at] = capacity
        residual[:, at] -= sizes[item]
        bins[item] = at
    return bins


def pack_pieces(
    pieces: DataFrame,
    max_tokens: int = MAX_TOKENS,
    max_documents: int | None = None,
    max_attention: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001),
    group_size: int = 4096,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (``length`` and other columns).

    A sequence holds at most ``max_tokens`` tokens, ``max_documents`` pieces and
    ``max_attention`` attention cost, the sum of squared lengths; the last two do
    not bind unless given. ``weights`` say how much each of the three counts when
    choosing the fullest sequence. Pieces are dealt at random into groups of about
    ``group_size`` that are not full, and each group is packed on its own, which
    costs about one sequence per group.
    """
    capacity = np.array([max_tokens, max_documents or max_tokens, max_attention or max_tokens**2], float)
    columns = pieces.columns

    def run(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        sizes = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], 1)
        full = np.flatnonzero(lengths == max_tokens)
        partial = np.flatnonzero(lengths != max_tokens)
        bins = np.empty(len(lengths), np.int64)
        bins[partial] = best_fit(sizes[partial], capacity, np.array(weights))
        bins[full] = len(partial) + np.arange(len(full))
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        first = np.r_[True, np.diff(bins[order]) != 0]
        offsets = np.empty(len(lengths), np.int64)
        offsets[order] = before - before[first][np.cumsum(first) - 1]
        number = group["packing_group"][0].as_py() << 32
        return group.select(columns).append_column("sequence_id", pa.array(number + bins)).append_column("offset", pa.array(offsets))

    groups = math.ceil(pieces.filter(F.col("length") < max_tokens).count() / group_size) or 1
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("packing_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("packing_group").applyInArrow(run, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """Pieces of all documents (``doc_id``, ``text``), packed into sequences of at most 1,024 tokens."""
    ranks_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_pieces(stored(document_pieces(docs, ranks_file, with_ids=with_ids), "pieces"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))
