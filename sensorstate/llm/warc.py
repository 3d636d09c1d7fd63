"""WARC archives compressed with Zstandard, one frame for each record and a shared dictionary.

An archive starts with a skippable frame that holds the dictionary; a reader loads it and
decodes the records frame by frame.  Spark's text writer stores the frames: its line separator
is an empty skippable frame, which decoders pass over, and its commit protocol makes archives
survive lost executors.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstate.llm.shared import joined_by_size, saved_table

DICTIONARY_FRAME = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 64 << 10
# Payloads that the dictionary is trained on, and the most that it sees of one.
SAMPLE, SAMPLE_CHARS = 500, 16_384
DATE = "1970-01-01T00:00:00Z"
END = b"\r\n\r\n"


def _record(key: str, url: str | None, payload: bytes, refers_to: str | None, digest: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the HTTP headers alone."""
    block = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d" % len(payload)) + END
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <urn:page:{key}>",
            f"WARC-Date: {DATE}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    else:
        block += payload
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8", "surrogatepass") + END + block + END


def _dictionary(payloads: DataFrame) -> bytes:
    """A dictionary trained on a bounded sample of payloads; empty if there are too few to learn from."""
    sample = payloads.where("payload != ''").withColumn("h", F.xxhash64("key"))
    # Numbers alone settle who is in the sample, so that partitions don't each send their own.
    last = sample.select("h").orderBy("h").limit(SAMPLE).agg(F.max("h")).first()[0]
    rows = (sample.where(F.col("h") <= last).select("h", "key", F.substring("payload", 1, SAMPLE_CHARS).alias("p"))
            .orderBy("h", "key", "p").limit(SAMPLE).collect())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r.p.encode() for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0,
                   key: str = "page_id", url: str = "url", payload: str = "html") -> None:
    """Write one archive for each partition of ``pages`` into the new folder ``path``.

    Of records with equal payloads of at least ``least_revisit_bytes``, the one with the
    smallest key holds the payload and the others refer to it.  A null payload is an empty one.
    """
    own = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
                       F.coalesce(payload, F.lit("")).alias("payload")).withColumn("digest", F.sha1("payload"))
    equal = saved_table(own.where(F.octet_length("payload") >= least_revisit_bytes).groupBy("digest")
                        .agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    sent = pages.sparkSession.sparkContext.broadcast(_dictionary(own))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = sent.value
        pack = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
        if shared:
            yield pd.DataFrame({"frame": [struct.pack("<II", DICTIONARY_FRAME, len(shared)) + shared]})
        for batch in batches:
            frames = []
            for name, link, text, digest, first in batch.itertuples(index=False):
                code = base64.b32encode(bytes.fromhex(digest)).decode()
                frames.append(pack.compress(_record(name or "", link, text.encode("utf-8", "surrogatepass"), first, code)))
            yield pd.DataFrame({"frame": frames})

    refers = F.when(F.col("first") < F.col("key"), F.col("first").cast("string")).alias("refers_to")
    records = joined_by_size(own, equal, "digest", "left").select(
        F.col("key").cast("string").alias("key"), "url", "payload", "digest", refers)
    (records.mapInPandas(run, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", EMPTY_FRAME).text(path))


def frames(archive: bytes) -> Iterator[bytes]:
    """The content of each data frame, decoded with the dictionary of the leading skippable frame."""
    view, at, unpack = memoryview(archive), 0, zstandard.ZstdDecompressor()
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic >> 4 == 0x184D2A5:
            if magic == DICTIONARY_FRAME and at == 0:
                raw = bytes(view[8:8 + size])
                if raw[:4] == b"\x28\xb5\x2f\xfd":
                    raw = zstandard.ZstdDecompressor().decompress(raw)
                unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
            at += 8 + size
            continue
        frame, parts = unpack.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends inside a frame")
            part = view[at:at + (1 << 16)]
            parts.append(frame.decompress(part))
            at += len(part) - len(frame.unused_data)
        yield b"".join(parts)


def parsed(record: bytes) -> dict:
    """Headers, payload and the first fault of a record: ``version``, ``length``, ``http`` or ``digest``."""
    head, _, rest = record.partition(END)
    lines = head.decode("utf-8", "surrogatepass").split("\r\n")
    names = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    length = names.get("content-length", "")
    size = int(length) if length.isdecimal() else -1
    http, _, payload = rest[:max(size, 0)].partition(END)
    told = re.search(rb"(?im)^content-length: *(\d+)\r?$", http)
    digest = names.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = names.get("warc-type") == "revisit"
    fault = None
    if not lines[0].startswith("WARC/1."):
        fault = "version"
    elif size < 0 or rest[size:] != END:
        fault = "length"
    elif not told or not revisit and int(told[1]) != len(payload):
        fault = "http"
    elif not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        fault = "digest"
    name = lambda field: names[field].removeprefix("<urn:page:").removesuffix(">") or None if field in names else None
    return {"record_id": name("warc-record-id"), "url": names.get("warc-target-uri"), "record_type": names.get("warc-type"),
            "refers_to": name("warc-refers-to"), "payload_digest": digest, "payload_bytes": int(told[1]) if told else None,
            "payload": None if revisit else payload, "fault": fault}


SCHEMA = ("record_id string, url string, record_type string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary, fault string")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the archives in a folder; ``fault`` is null for valid ones.

    ``payload_bytes`` is the full payload's length, of revisits too.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for record in frames(archive):
                    rows.append(parsed(record))
                    size += len(record)
                    if size > 1 << 22:
                        yield pd.DataFrame(rows)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInPandas(run, SCHEMA)
