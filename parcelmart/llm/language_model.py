"""A word-pair language model with deleted interpolation, and its score for every document.

Documents are cut into blocks of about two million tokens. A block sends each of
its distinct words and word pairs once, with its own count, to the shard that adds
them up, and gets the totals back. So the model is never held in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.tables import stored

END = np.uint64(xxhash.xxh64_intdigest(b"\n"))  # no word holds white space
BLOCK_TOKENS = 2_000_000
SHARD_KEYS = 2_000_000

BLOCK = "block long, doc_ids array<long>, held_out array<boolean>, lengths array<long>, vocabulary binary, words binary"
SENT = "shard int, block long, keys binary, counts binary"
TOTALS = "block long, shard int, totals binary, types long, tokens long"
CELLS = "cell long, n long"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"

# Held-out counts are gathered by context bucket and by the two estimates in steps of a quarter octave.
STEPS, LOWEST = 4, 255
LEVELS = 2.0 ** (-np.arange(LOWEST + 1) / STEPS)
LEVELS[LOWEST] = 0.0


def squeeze(numbers: np.ndarray) -> bytes:
    """Numbers compressed byte by byte of equal weight, as most of their high bytes are zero."""
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 3)


def expand(data: bytes, kind: type) -> np.ndarray:
    """The numbers that ``squeeze`` was given."""
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return raw.reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def token_hashes(text: bytes) -> np.ndarray:
    """Hashes of the lower-cased words and of the end that closes every text."""
    words = text.lower().split()
    hashes = np.empty(len(words) + 1, np.uint64)
    hashes[:-1] = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    hashes[-1] = END
    return hashes


def _cut_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    number, size = TaskContext.get().partitionId() << 32, 0

    def block() -> pa.RecordBatch:
        ids, held_out, hashes = zip(*held)
        vocabulary, words, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        common_first = np.argsort(-counts, kind="stable")
        rank = np.empty(len(counts), np.int32)
        rank[common_first] = np.arange(len(counts))
        row = [number, ids, held_out, [len(h) for h in hashes], vocabulary[common_first].tobytes(), squeeze(rank[words])]
        kinds = [pa.int64(), pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary(), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], [f.split()[0] for f in BLOCK.split(", ")])

    for batch in batches:
        for doc_id, held_out, text in zip(*(column.to_pylist() for column in batch.columns)):
            held.append((doc_id, held_out, token_hashes(text or b"")))
            size += len(held[-1][2])
            if size >= BLOCK_TOKENS:
                yield block()
                held, number, size = [], number + 1, 0
    if held:
        yield block()


class Block:
    """The tokens of one block, with positions in its sorted distinct words and word pairs."""

    def __init__(self, row: dict, shard_bits: int):
        self.doc_ids, self.held_out, self.lengths = row["doc_ids"], np.array(row["held_out"]), np.array(row["lengths"])
        self.vocabulary, place = np.unique(np.frombuffer(row["vocabulary"], np.uint64), return_inverse=True)
        self.words = place[expand(row["words"], np.int32)]
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.before = np.roll(self.words, 1)  # each text begins after another's end
        mixed = (self.vocabulary[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.vocabulary[self.words]) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
        # A pair is known by its shard and 32 more bits; within a shard, about 1 in 2,000 meets another.
        self.pair_keys, self.pairs = np.unique(mixed >> np.uint64(32 - shard_bits), return_inverse=True)

    def training(self) -> np.ndarray:
        return np.repeat(~self.held_out, self.lengths)


def _send_counts(shard_bits: int):
    shards = 1 << shard_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            block = Block(row, shard_bits)
            training, rows = block.training(), []
            kinds = (
                (0, block.vocabulary, block.words, 64 - shard_bits, np.uint64),
                (shards, block.pair_keys, block.pairs, 32, np.uint32),
            )
            for first, keys, places, shift, kind in kinds:
                counts = np.bincount(places[training], minlength=len(keys))
                edges = np.searchsorted(keys >> np.uint64(shift), np.arange(shards + 1, dtype=np.uint64))
                for shard, (a, b) in enumerate(zip(edges, edges[1:])):
                    if a < b:
                        rows.append((first + shard, row["block"], keys[a:b].astype(kind).tobytes(), squeeze(counts[a:b])))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int32(), pa.int64(), pa.binary(), pa.binary()))],
                ["shard", "block", "keys", "counts"],
            )

    return run


def _add_counts(shard_bits: int):
    def run(shard: pa.Table) -> pa.Table:
        number = shard["shard"][0].as_py()
        kind = np.uint64 if number < 1 << shard_bits else np.uint32
        keys = [np.frombuffer(k, kind) for k in shard["keys"].to_pylist()]
        counts = np.concatenate([expand(c, np.int64) for c in shard["counts"].to_pylist()])
        _, places = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(places, counts).astype(np.int64)
        back = np.split(totals[places], np.cumsum([len(k) for k in keys])[:-1])
        only_first = np.arange(len(keys)) == 0
        return pa.table(
            {
                "block": shard["block"],
                "shard": shard["shard"],
                "totals": pa.array(map(squeeze, back), pa.binary()),
                "types": only_first * np.count_nonzero(totals),
                "tokens": only_first * totals.sum(),
            }
        )

    return run


def _with_totals(blocks: pa.Table, totals: pa.Table, shard_bits: int):
    """The block, and for each of its tokens the counts of the word, of its context and of the pair."""
    block = Block(blocks.to_pylist()[0], shard_bits)
    totals = totals.sort_by("shard")
    counts = np.concatenate([expand(t, np.int64) for t in totals["totals"].to_pylist()])
    of_words, of_pairs = counts[: len(block.vocabulary)], counts[len(block.vocabulary) :]
    return block, of_words[block.words], of_words[block.before], of_pairs[block.pairs]


def _bucket(context: np.ndarray) -> np.ndarray:
    """Contexts are bucketed by the binary order of their count; unseen and single ones share the first."""
    return np.log2(np.maximum(context, 1)).astype(np.int64)


def _held_out_counts(shard_bits: int, n: int):
    """Training tokens by context bucket and by what the other tokens say about them."""

    def level(part: np.ndarray, whole: np.ndarray | int) -> np.ndarray:
        with np.errstate(divide="ignore", invalid="ignore"):
            steps = -STEPS * np.log2(part / np.maximum(whole, 1))
        return np.where(part > 0, np.clip(np.round(steps), 0, LOWEST - 1), LOWEST).astype(np.int64)

    def run(blocks: pa.Table, totals: pa.Table) -> pa.Table:
        block, word, context, pair = _with_totals(blocks, totals, shard_bits)
        at = block.training()
        word, context, pair = word[at], context[at], pair[at]
        cells = (_bucket(context) << 16) | (level(pair - 1, context - 1) << 8) | level(word - 1, n - 1)
        cell, count = np.unique(cells, return_counts=True)
        return pa.table({"cell": cell, "n": count})

    return run


def mixture_weights(cells: np.ndarray, counts: np.ndarray, uniform: float, rounds: int = 100) -> np.ndarray:
    """For each context bucket, the weights of pair, word and uniform estimates that make held-out tokens likeliest.

    One token more for each estimate keeps every weight above zero.
    """
    weights = np.full((64, 3), 1 / 3)
    bucket = cells >> 16
    estimates = np.stack([LEVELS[(cells >> 8) & 255], LEVELS[cells & 255], np.full(len(cells), uniform)], 1)
    total = np.bincount(bucket, counts, 64)
    for _ in range(rounds):
        shares = weights[bucket] * estimates
        shares *= (counts / shares.sum(1))[:, None]
        sums = np.stack([np.bincount(bucket, shares[:, i], 64) for i in range(3)], 1)
        weights = (sums + 1) / (total[:, None] + 3)
    return weights


def _score_documents(shard_bits: int, n: int, v: int, weights: np.ndarray):
    def run(blocks: pa.Table, totals: pa.Table) -> pa.Table:
        block, word, context, pair = _with_totals(blocks, totals, shard_bits)
        mix = weights[_bucket(context)]
        chance = mix[:, 0] * pair / np.maximum(context, 1) + mix[:, 1] * word / max(n, 1) + mix[:, 2] / (v + 1)
        base = np.log10((word + 0.5) / (n + 0.5 * (v + 1)))

        def per_doc(x: np.ndarray) -> np.ndarray:
            return np.add.reduceat(x, block.begins)

        columns = [block.doc_ids, block.held_out, block.lengths, per_doc((word > 0).astype(np.int64)), per_doc(base), per_doc(np.log10(chance))]
        kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], [f.split()[0] for f in SCORES.split(", ")])

    return run


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Language-model scores of every document (``doc_id``, ``text``), learnt from those not held out.

    The probability of a token mixes the shares of the pair among its context's
    pairs, of the word among all words, and of one word among all. The weights of
    the three depend on how often the context was seen. Expectation-maximisation
    learns them from counts in which each training token is held out of the
    totals in turn. ``base_score`` is a smoothed single-word model's score.

    Empty texts and nulls consist of their end alone. Rows without an id are
    scored and trained on as well. If all rows are held out, all words are unknown.
    """
    docs = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("binary").alias("text"))
    blocks = stored(docs.mapInArrow(_cut_blocks, BLOCK), "blocks")
    tokens = blocks.agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x))).first()[0] or 1
    bits = min(32, max(2, math.ceil(math.log2(tokens / SHARD_KEYS + 1))))

    sent = blocks.mapInArrow(_send_counts(bits), SENT)
    totals = stored(sent.groupBy("shard").applyInArrow(_add_counts(bits), TOTALS), "totals")
    v, n = totals.filter(F.col("shard") < 1 << bits).agg(F.sum("types"), F.sum("tokens")).first()
    v, n = v or 0, n or 0

    joined = blocks.groupBy("block").cogroup(totals.select("block", "shard", "totals").groupBy("block"))
    cells = joined.applyInArrow(_held_out_counts(bits, n), CELLS).groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    weights = mixture_weights(cells["cell"].to_numpy(), cells["n"].to_numpy(), 1 / (v + 1))
    return joined.applyInArrow(_score_documents(bits, n, v, weights), SCORES).withColumn("train_tokens", F.lit(n).cast("long"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; every fifth one by checksum is held out of training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
