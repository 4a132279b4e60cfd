"""Web archives with a two-level capture index.

Each page is a gzip member of its own in a WARC file. The index lists captures by
reversed host and path in compressed blocks. A sparse directory has the first key
of each block, so that one capture takes a binary search and two range reads.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import ExitStack
from itertools import groupby
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelmart.llm.tables import ARROW_TYPES, stored
from parcelmart.session import new_work_dir

MIN_REVISIT_BYTES = 100
BLOCK_LINES = 3000
NO_ID = -(2**63)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CAPTURE = "url_key string, page_id long, file string, start long, length long"
DIRECTORY = "shard string, url_key string, page_id long, start long, length long"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(field.split() for field in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, ARROW_TYPES[k]) for c, k in zip(columns, kinds)], list(names))


def url_key(url: str | None) -> str:
    """A URL with its host reversed, so that a domain's captures sort together; a null has an empty key."""
    if url is None:
        return ""
    try:
        parts = urlsplit(url.strip())
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return quote(url, safe="/:?&=%")
    labels = host.removeprefix("www.").split(".")
    query = f"?{parts.query}" if parts.query else ""
    return quote(",".join(reversed(labels)) + (f":{port}" if port else "") + ")" + (parts.path or "/") + query, safe="/:?&=%,)")


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, str(page_id))}>"


def warc_record(page: dict, captured_at: str) -> bytes:
    """One response or revisit record; a revisit has the response's headers but no payload."""
    payload, revisit = page["payload"] or b"", page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"]),
        "WARC-Date": captured_at,
        "WARC-Target-URI": None if page["url"] is None else quote(page["url"], safe="/:?&=%#@!$'()*+,;[]~"),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(page["refers_to"]),
            "Refers-To-Page-ID": page["refers_to"],
        }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def read_record(member: bytes) -> tuple:
    """The columns of ``RECORD`` from one compressed record; a payload that does not match its digest is an error."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    number = {name: int(headers[name]) if name in headers else None for name in ("Page-ID", "Refers-To-Page-ID")}
    digest, kind = headers["WARC-Payload-Digest"].removeprefix("sha256:"), headers["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged payload in record {headers['WARC-Record-ID']}")
    size = int(http.rpartition(b"Content-Length: ")[2])
    return number["Page-ID"], size, digest, kind, number["Refers-To-Page-ID"], headers.get("WARC-Target-URI"), payload


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one WARC file per task into ``folder`` and return where each capture is.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of pages with equal payloads of
    at least 100 bytes, the one with the smallest id is a response and the others
    revisit it. ``folder`` must be one that all executors can write. A task that is
    run again writes a new file; the result names only files of finished tasks.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.cast("binary").alias("payload"), F.sha2(payload, 256).alias("digest"))
    long_enough = F.octet_length("payload") >= MIN_REVISIT_BYTES
    repeated = pages.filter(long_enough).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    repeated = stored(repeated.filter("n > 1").drop("n"), "repeated-payloads")
    refers_to = F.when(F.coalesce(F.col("page_id") != F.col("first"), F.lit(True)), F.col("first"))
    pages = pages.join(repeated, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        name, start = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.warc.gz", 0
        with ExitStack() as stack:
            out = None
            for batch in batches:
                captures = []
                for page in batch.to_pylist():
                    if out is None:
                        files.create_dir(root)
                        out = stack.enter_context(files.open_output_stream(f"{root}/{name}", compression=None))
                    member = gzip.compress(warc_record(page, captured_at), 6, mtime=0)
                    out.write(member)
                    captures.append((url_key(page["url"]), page["page_id"], name, start, len(member)))
                    start += len(member)
                yield _batch(captures, CAPTURE)

    return stored(pages.mapInArrow(run, CAPTURE), "captures")


def write_index(captures: DataFrame, folder: str) -> DataFrame:
    """Write the captures in key order as compressed blocks into ``folder`` and return the block directory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        name, start, lines = f"index-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.z", 0, []
        with ExitStack() as stack:
            out = None

            def block() -> pa.RecordBatch:
                data = zlib.compress("\n".join(" ".join(map(str, line)) for line in lines).encode())
                out.write(data)
                return _batch([(name, *lines[0][:2], start, len(data))], DIRECTORY)

            for row in (row for batch in batches for row in batch.to_pylist()):
                if out is None:
                    out = stack.enter_context(files.open_output_stream(f"{root}/{name}", compression=None))
                lines.append(tuple(row.values()))
                if len(lines) == BLOCK_LINES:
                    entry = block()
                    start, lines = start + entry["length"][0].as_py(), []
                    yield entry
            if lines:
                yield block()

    ordered = captures.withColumn("page_id", F.coalesce("page_id", F.lit(NO_ID)))
    ordered = ordered.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return stored(ordered.mapInArrow(run, DIRECTORY), "directory")


def find_captures(wanted: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """All captures with the given ``url_key`` and ``page_id``, looked up through the index.

    The driver sees only the first key of each index file. Every file's directory
    and the keys to look up in it then meet in one task.
    """
    first = F.min(F.struct("url_key", "page_id", "shard")).alias("first")
    shards = sorted(tuple(row["first"]) for row in directory.groupBy("shard").agg(first).select("first").collect())

    def shard_of(keys: pa.Array, ids: pa.Array) -> pa.Array:
        at = [bisect_right(shards, (key, page, "~")) - 1 for key, page in zip(keys.to_pylist(), ids.to_pylist())]
        return pa.array([shards[i][2] if i >= 0 else None for i in at], pa.string())

    def run(wanted: pa.Table, directory: pa.Table) -> pa.Table:
        entries = sorted((e["url_key"], e["page_id"], e["start"], e["length"], e["shard"]) for e in directory.to_pylist())
        blocks: dict[int, set] = {}
        for row in wanted.to_pylist():
            key = row["url_key"], row["page_id"]
            # Equal keys may begin in an earlier block and go on through several.
            last = bisect_right(entries, (*key, 2**63)) - 1
            while last >= 0:
                blocks.setdefault(last, set()).add(key)
                if entries[last][:2] < key:
                    break
                last -= 1
        found = []
        if entries:
            files, root = FileSystem.from_uri(folder)
            with files.open_input_file(f"{root}/{entries[0][4]}") as index:
                for number, keys in sorted(blocks.items()):
                    _, _, start, length, _ = entries[number]
                    for line in zlib.decompress(index.read_at(length, start)).decode().split("\n"):
                        key, page, file, begin, size = line.split(" ")
                        if (key, int(page)) in keys:
                            found.append((key, int(page), file, int(begin), int(size)))
        return pa.Table.from_batches([_batch(found, CAPTURE)])

    wanted = wanted.select("url_key", F.coalesce("page_id", F.lit(NO_ID)).alias("page_id")).distinct()
    wanted = wanted.withColumn("shard", F.arrow_udf(shard_of, "string")("url_key", "page_id"))
    return wanted.groupBy("shard").cogroup(directory.groupBy("shard")).applyInArrow(run, CAPTURE)


def read_captures(captures: DataFrame, folder: str) -> DataFrame:
    """The records at the given places, read by ranges in file order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = FileSystem.from_uri(folder)
        for batch in batches:
            rows, captures = [], batch.to_pylist()
            for name, places in groupby(captures, lambda capture: capture["file"]):
                with files.open_input_file(f"{root}/{name}") as archive:
                    rows += [read_record(archive.read_at(place["length"], place["start"])) for place in places]
            yield _batch(rows, RECORD)

    ordered = captures.repartition("file", F.floor(F.col("start") / (1 << 26))).sortWithinPartitions("file", "start")
    return ordered.mapInArrow(run, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, find each through the capture index, and describe what its record holds."""
    archive = new_work_dir(spark, "archive")
    captures = write_archive(spark.read.parquet(f"{folder}/pages.parquet"), archive)
    found = find_captures(captures, write_index(captures, archive), archive)
    return read_captures(found, archive).drop("url", "payload")
