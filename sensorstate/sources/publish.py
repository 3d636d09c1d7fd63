"""A latest table as records of a topic: keyed, with framed Avro values.

Other readers of the broker can decode the records, and a sensor type can be added on them.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorstate.functions.avro import SchemaError, parse_schema
from sensorstate.functions.names import find_column, qcol
from sensorstate.sources.append import append_once, log_partition, number_in_place_order
from sensorstate.sources.topics import RECORD_COLUMNS

_EPOCH = datetime(1970, 1, 1)


def _whole(n: int) -> bytes:
    """An int or long: small numbers of either sign take few bytes, seven bits in each."""
    n = n * 2 if n >= 0 else -n * 2 - 1
    out = bytearray()
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n])


def _sized(raw: bytes) -> bytes:
    return _whole(len(raw)) + raw


def value_writer(node: dict) -> Callable[[object], bytes]:
    """What turns a value into its Avro bytes, for the types that sensors' fields have."""
    kind, logical = node["type"], node.get("logical", "")
    if kind == "union":
        branches = [(b["type"] == "null", _whole(i), value_writer(b)) for i, b in enumerate(node["branches"])]
        return lambda v: next(at + write(v) for null, at, write in branches if null == (v is None))
    if kind == "long" and logical.endswith(("timestamp-millis", "timestamp-micros")):
        unit = timedelta(milliseconds=1) if logical.endswith("millis") else timedelta(microseconds=1)
        return lambda v: _whole((v - _EPOCH) // unit)
    if kind == "array":
        item = value_writer(node["items"])
        return lambda v: (_whole(len(v)) + b"".join(map(item, v)) if v else b"") + _whole(0)
    if kind == "record":
        fields = [(f["name"], value_writer(f["node"])) for f in node["fields"]]
        return lambda v: b"".join(write(v.get(name)) for name, write in fields)
    plain = {"null": lambda v: b"", "boolean": lambda v: bytes([v]), "int": _whole, "long": _whole,
             "float": struct.Struct("<f").pack, "double": struct.Struct("<d").pack,
             "string": lambda v: _sized(v.encode("utf-8")), "bytes": _sized}
    if kind not in plain or logical:
        raise SchemaError(f"values of type {logical or kind} can't be published")
    return plain[kind]


def framed_rows(table: DataFrame, schema_id: int, schema_json: str, key: str = "sensorID") -> DataFrame:
    """``(key, value)`` of each row: the key as UTF-8, and the row as a framed Avro value of the schema."""
    node = parse_schema(schema_json)
    fields = [find_column(table.schema, f["name"]) for f in node["fields"]]
    names = [f["name"] for f in node["fields"]]
    head = b"\x00" + schema_id.to_bytes(4, "big")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = value_writer(node)
        for batch in batches:
            keys, *columns = (c.to_pylist() for c in batch.columns)
            values = [head + write(dict(zip(names, row, strict=True))) for row in zip(*columns, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array([k.encode("utf-8") for k in keys], pa.binary()), pa.array(values, pa.binary())],
                                             ["key", "value"])

    chosen = [qcol(find_column(table.schema, key)).alias("__key"), *[qcol(c).alias(f"__f{i}") for i, c in enumerate(fields)]]
    return table.select(*chosen).mapInArrow(run, "key binary, value binary")


def publish(table: DataFrame, path: str, topic: str, schema_id: int, schema_json: str, key: str = "sensorID",
            partitions: int = 4, name: str | None = None) -> None:
    """Write a table's rows as the records of a new topic, each key in one partition with gapless offsets."""
    rows = framed_rows(table, schema_id, schema_json, key).withColumn("partition", log_partition(F.col("key"), partitions))
    numbered, _ = number_in_place_order(rows, ["key"], "partition")
    records = numbered.select(F.lit(topic).alias("topic"), "partition", F.col("__rank").cast("long").alias("offset"),
                              F.localtimestamp().alias("timestamp"), "key", "value")
    append_once(records.select(*RECORD_COLUMNS), path, name)
