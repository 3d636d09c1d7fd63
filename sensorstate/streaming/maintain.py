"""Continuous maintenance of a latest table from a stream of readings.

A streaming aggregate keeps one state entry per key (no window and no expiry: a
sensor's latest values are kept until its type is removed).  Each micro-batch
emits the rows of the keys it touched (``update`` mode), and ``foreachBatch``
writes them as that batch's change folder.  The checkpoint records which input
was consumed and the state, so after a stop the query resumes with no loss; a
batch that is run again after a crash overwrites its own folder.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorstate import fs
from sensorstate.operators.latest import latest_by_offset
from sensorstate.sources.topics import RECORD_COLUMNS, decode_records, written_with
from sensorstate.streaming.table import ChangeTable


def start_query(writer, trigger: dict | None, query_name: str | None, checkpoint: str,
                state_partitions: int | None = None, spark=None) -> StreamingQuery:
    """Start a query with a checkpoint; ``availableNow`` unless another trigger is given.

    ``state_partitions`` sets how many partitions a new query's state (and its
    shuffle) gets; a query restarted from its checkpoint keeps the count it was
    first started with.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if not state_partitions:
        return writer.start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        # The query keeps a copy of the session settings it starts with.
        return writer.start()
    finally:
        spark.conf.set(key, before)


def maintain(
    readings: DataFrame,
    table: ChangeTable,
    checkpoint: str,
    key: str = "sensorID",
    order_by: Sequence[str] = ("_offset",),
    payload: Sequence[str] | None = None,
    ignore_nulls: bool = True,
    trigger: dict | None = None,
    query_name: str | None = None,
    compact_every: int | None = None,
    state_partitions: int | None = None,
    after_batch: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Start the query that keeps ``table`` equal to ``latest_by_offset(readings)``.

    ``readings`` is a streaming DataFrame.  ``trigger`` takes the keyword of
    ``DataStreamWriter.trigger``, e.g. ``{"processingTime": "10 seconds"}``;
    the default drains what is there (``availableNow``) and stops.  With
    ``compact_every=N`` the table is compacted after every N-th batch, which
    bounds how many change folders a read has to merge, and folders two
    compactions old are then removed.  ``state_partitions``
    sizes the per-sensor state of a new query (see ``start_query``).
    ``after_batch`` is called with the number of each batch once it is stored, and
    compacted if that was due; after a failure it can be called again for one batch.
    """
    latest = latest_by_offset(readings, key, order_by, ignore_nulls=ignore_nulls, payload=payload,
                              with_places=table.has_places)

    def write_batch(changes: DataFrame, batch_id: int) -> None:
        table.write_changes(changes, batch_id)
        if compact_every and (batch_id + 1) % compact_every == 0:
            table.compact()
            table.vacuum()
        if after_batch:
            after_batch(batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(write_batch)
    return start_query(writer, trigger, query_name, checkpoint, state_partitions, readings.sparkSession)


# In the quarantine folder: the batch from which on each schema id was known.
KNOWN_SCHEMAS = "_known_schemas.json"


def known_schemas(spark: SparkSession, quarantine: str) -> dict[int, int]:
    """Schema ids that a type's batches knew, each with the first of those batches."""
    path = f"{quarantine}/{KNOWN_SCHEMAS}"
    found = json.loads(fs.read_text(spark, path)) if fs.exists(spark, path) else {}
    return {int(schema_id): batch for schema_id, batch in found.items()}


def maintain_with_quarantine(
    records: DataFrame,
    writer_schemas: Callable[[], Mapping[int, str]],
    reader_json: str,
    table: ChangeTable,
    quarantine: str,
    checkpoint: str,
    key: str,
    order_by: Sequence[str],
    payload: Sequence[str],
    trigger: dict | None = None,
    query_name: str | None = None,
    compact_every: int | None = None,
) -> StreamingQuery:
    """One query for raw records: decode them, quarantine the bad ones, upsert the good ones.

    ``records`` is a streaming DataFrame of raw records.  Each micro-batch asks
    ``writer_schemas`` for the schemas registered by then and is decoded once:
    its undecodable records are written, with their bytes, to
    ``<quarantine>/batch_id=N``, and the newest values of its good records are
    merged into ``table``, which keeps the place of every value, so a late
    record never replaces a newer value and a replayed batch overwrites itself.
    Records set aside for an unknown schema are decoded again in the first batch
    that knows it.  The table itself is the state, so the query keeps no state store.
    """
    if not table.has_places:
        raise ValueError("the table must keep places (latest_by_offset(..., with_places=True))")
    spark = records.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        schemas, known = writer_schemas(), known_schemas(spark, quarantine)
        # A batch that is run again after a failure takes up the same schemas again.
        new = [i for i in schemas if known.get(i, batch_id) >= batch_id]
        raw = batch.select(*RECORD_COLUMNS)
        if new and known:
            aside = spark.read.parquet(quarantine).where(
                (F.col("batch_id") < batch_id) & (F.col("reason") == "unknown_schema") & written_with(F.col("value"), new))
            raw = raw.unionByName(aside.select(*RECORD_COLUMNS))
        decoded = decode_records(raw, schemas, reader_json).persist()
        try:
            (decoded.where(F.col("reason").isNotNull()).select(*RECORD_COLUMNS, "reason")
             .write.mode("overwrite").parquet(f"{quarantine}/batch_id={int(batch_id)}"))
            good = decoded.where(F.col("reason").isNull())
            table.merge(latest_by_offset(good, key, order_by, payload=payload, with_places=True), batch_id)
            if new:
                known |= dict.fromkeys(new, batch_id)
                fs.write_text(spark, f"{quarantine}/{KNOWN_SCHEMAS}", json.dumps(known))
            if compact_every and (batch_id + 1) % compact_every == 0:
                table.compact()
                table.vacuum()
        finally:
            decoded.unpersist()

    writer = records.writeStream.foreachBatch(write_batch)
    return start_query(writer, trigger, query_name, checkpoint)
