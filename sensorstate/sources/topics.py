"""Raw broker records: framed Avro values decoded into typed readings.

A value is framed as one magic byte 0x00, a 4-byte big-endian schema id, then the
Avro binary body written with that schema.  Framing is checked with built-in
Spark functions; only the body goes through a small Arrow-batched Python decoder,
which resolves each body from its writer schema to the subject's latest schema.
Every record gets a ``reason``: NULL when it decodes, else why it does not, so
nothing is dropped silently.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorstate.functions.avro import BodyError, compile_row_reader, parse_schema, record_struct
from sensorstate.sources.registry import SchemaRegistry

# Order in which a value's problems are reported.
REASONS = ("null_value", "bad_magic", "unknown_schema", "bad_body")

RECORD_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")

# Ordering of a raw record in its topic: later is newer.
TOPIC_PLACE = ("timestamp", "partition", "offset")

_OK = "__decoded"

_READERS: dict[str, dict] = {}


def _compiled(writer_schemas: Mapping[int, str], reader_json: str):
    token = json.dumps([sorted(writer_schemas.items()), reader_json])
    hit = _READERS.get(token)
    if hit is None:
        reader = parse_schema(reader_json)
        hit = {int(i): compile_row_reader(parse_schema(s), reader) for i, s in writer_schemas.items()}
        _READERS[token] = hit
    return hit


def body_decoder(writer_schemas: Mapping[int, str], reader_json: str) -> tuple:
    """A pandas UDF ``(schema_id, body) -> struct`` and its field names.

    The struct holds a ``__decoded`` flag (NULL for NULL input, False when the
    body does not decode exactly) and every field of the reader schema.
    """
    fields = record_struct(reader_json)
    out_type = T.StructType([T.StructField(_OK, T.BooleanType()), *fields.fields])
    names = [f.name for f in fields.fields]
    writers = {int(k): v for k, v in writer_schemas.items()}

    @F.pandas_udf(out_type)
    def decode(schema_id: pd.Series, body: pd.Series) -> pd.DataFrame:
        readers = _compiled(writers, reader_json)
        width = len(names)
        empty = [None] * width
        ok = []
        rows = []
        for sid, raw in zip(schema_id, body):
            if raw is None or pd.isna(sid):
                ok.append(None)
                rows.append(empty)
                continue
            reader = readers.get(int(sid))
            try:
                if reader is None:
                    raise BodyError("no writer schema for this id")
                rows.append(reader(bytes(raw)))
                ok.append(True)
            except (BodyError, ValueError, OverflowError):
                rows.append(empty)
                ok.append(False)
        frame = {_OK: pd.Series(ok, dtype=object)}
        for i, n in enumerate(names):
            frame[n] = pd.Series([r[i] for r in rows], dtype=object)
        return pd.DataFrame(frame)

    # A filter on what it returns would else be pushed below it and decode every body twice.
    return decode.asNondeterministic(), names


def framing(value: Column, registered_ids) -> tuple[Column, Column, Column]:
    """(schema id, framing problem or NULL, body) from a framed value."""
    ids = sorted({int(i) for i in registered_ids})
    long_enough = F.length(value) >= 5
    magic_ok = F.substring(value, 1, 1) == F.unhex(F.lit("00"))
    schema_id = F.when(long_enough, F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("long"))
    problem = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(~long_enough | ~magic_ok, F.lit("bad_magic"))
        .when(~schema_id.isin(ids) if ids else F.lit(True), F.lit("unknown_schema"))
    )
    body = F.when(problem.isNull(), F.substring(value, F.lit(6), F.length(value) - 5))
    return schema_id, problem, body


def written_with(value: Column, schema_ids) -> Column:
    """Whether a value's frame names one of these schemas."""
    return F.coalesce(framing(value, schema_ids)[1].isNull(), F.lit(False))


def decode_records(
    records: DataFrame,
    writer_schemas: Mapping[int, str],
    reader_json: str,
) -> DataFrame:
    """Every record with ``schema_id``, ``reason`` and the reader schema's fields.

    ``records`` has the raw record columns (value as binary).  Works on batch
    and streaming DataFrames alike.
    """
    decode, names = body_decoder(writer_schemas, reader_json)
    schema_id, problem, body = framing(F.col("value"), writer_schemas.keys())
    staged = records.select(
        *[F.col(c) for c in records.columns],
        schema_id.alias("__schema_id"),
        problem.alias("__problem"),
        body.alias("__body"),
    )
    decoded = staged.withColumn("__d", decode(F.col("__schema_id"), F.col("__body")))
    reason = F.coalesce(
        F.col("__problem"), F.when(~F.col(f"__d.{_OK}"), F.lit("bad_body"))
    )
    return decoded.select(
        *[F.col(c) for c in records.columns],
        F.col("__schema_id").try_cast("int").alias("schema_id"),
        reason.alias("reason"),
        *[F.col("__d").getField(n).alias(n) for n in names],
    )


def decode_topic(
    records: DataFrame,
    registry: SchemaRegistry,
    topic: str,
    subject: str | None = None,
) -> DataFrame:
    """Decode the records of one topic under its subject's latest schema."""
    subject = subject or f"{topic}-value"
    writers = registry.writer_schemas(subject)
    latest = registry.latest(subject)
    if latest is None:
        raise LookupError(f"subject {subject!r} has no registered schema")
    mine = records.where(F.col("topic") == F.lit(topic))
    return decode_records(mine, writers, latest.schema_json)


def valid_readings(decoded: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """The decoded records: record place, schema id and fields, copies included."""
    keep = [c for c in decoded.columns if c not in ("reason", "value", "key", "topic")]
    if fields is not None:
        keep = ["partition", "offset", "timestamp", "schema_id", *fields]
    return decoded.where(F.col("reason").isNull()).select(*keep)


def quarantined(decoded: DataFrame) -> DataFrame:
    """Records whose value does not decode, with the reason and the raw bytes."""
    return decoded.where(F.col("reason").isNotNull()).select(*RECORD_COLUMNS, "reason")


def read_kafka(spark: SparkSession, topic: str, bootstrap_servers: str, streaming: bool = True, **options) -> DataFrame:
    """Raw records of a Kafka topic from the earliest offset (needs the Kafka connector).

    Gives the same columns as a dumped record table, so the decoding above applies.
    """
    reader = spark.readStream if streaming else spark.read
    df = (reader.format("kafka")
          .option("kafka.bootstrap.servers", bootstrap_servers)
          .option("subscribe", topic)
          .option("startingOffsets", "earliest")
          .options(**options)
          .load())
    return df.select(*RECORD_COLUMNS)
