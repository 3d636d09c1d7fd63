"""Append readings to a partitioned file log.

The log has a fixed number of partitions.  A reading goes to partition
``pmod(xxhash64(key), partitions)``, so every reading of a sensor shares one
partition whatever the write, and offsets number the records of each partition
0, 1, 2, ... in place order, continuing from the partition's high-water mark.
The log is written partitioned by ``_partition`` and streams like any other log.

Numbering does not put a log partition in one task.  Records are range-partitioned
by ``(_partition, place)``, so each task holds a contiguous run of places (a hot
log partition spreads over many tasks); each task numbers its run locally, and
a small table of run lengths per (task, log partition) gives every run its
starting offset.

An append takes effect once and whole.  Its files are written to a hidden folder,
which then gets its final name ``append=<number>-<name>`` in one step; the next free
offset of each partition lies in that folder, so an append does not scan the log.
Whatever stops an append before that step leaves nothing a reader could see, and an
append that is tried again under the same name after it changes nothing.

The first append also stores the number of partitions in ``_partitions.json``.
Later appends must ask for the same number, or sensors would change partition.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorstate import fs
from sensorstate.functions.avro import RESERVED_NAMES
from sensorstate.functions.names import find_column, qcol
from sensorstate.session import ensure_checkpoint_dir


def log_partition(key_col, partitions: int):
    """The log partition of a key: stable across writes and processes."""
    return F.pmod(F.xxhash64(key_col), F.lit(partitions)).cast("int")


APPEND_PREFIX = "append="
# In an append's folder: what the writer noted, such as the next free offsets.
NOTES = "_notes.json"
PARTITIONS = "_partitions.json"


def committed_appends(spark, log_path: str) -> list[str]:
    """Folder names of the appends that took effect, in order."""
    return sorted(n for n in fs.list_dirs(spark, log_path) if n.startswith(APPEND_PREFIX))


def append_once(
    rows: DataFrame,
    log_path: str,
    name: str | None = None,
    partition_by: Sequence[str] = (),
    notes: dict | None = None,
    audit: Callable[[DataFrame], None] | None = None,
) -> bool:
    """Append ``rows`` to the table at ``log_path`` as a whole; returns whether they were appended now.

    An append whose ``name`` has already taken effect is left out, so a writer that does not
    know whether its last try succeeded can repeat it.  ``audit`` gets the rows as they were
    stored; if it raises, readers never see them.  One writer at a time is assumed.
    """
    spark = rows.sparkSession
    tag = hashlib.sha1((name or uuid.uuid4().hex).encode("utf-8")).hexdigest()
    done = committed_appends(spark, log_path)
    if any(n.endswith(f"-{tag}") for n in done):
        return False
    number = int(done[-1][len(APPEND_PREFIX):].split("-")[0]) + 1 if done else 0
    hidden = f"{log_path}/_writing/{uuid.uuid4().hex}"
    fs.mkdirs(spark, hidden)
    try:
        rows.write.mode("append").partitionBy(*partition_by).parquet(hidden)
        if audit:
            audit(spark.read.schema(rows.schema).parquet(hidden))
        fs.write_text(spark, f"{hidden}/{NOTES}", json.dumps({"name": name, **(notes or {})}))
        fs.rename(spark, hidden, f"{log_path}/{APPEND_PREFIX}{number:012d}-{tag}")
    except BaseException:
        if fs.exists(spark, hidden):
            fs.delete_owned(spark, hidden)
        raise
    return True


def read_appended(spark, log_path: str) -> DataFrame:
    """All rows whose append took effect."""
    return spark.read.parquet(log_path).drop(APPEND_PREFIX[:-1])


def high_water_marks(spark, log_path: str) -> dict[int, int]:
    """Next free offset per partition, as the last append noted it."""
    done = committed_appends(spark, log_path)
    if not done:
        return {}
    notes = json.loads(fs.read_text(spark, f"{log_path}/{done[-1]}/{NOTES}"))
    return {int(k): int(v) for k, v in notes["next_offsets"].items()}


def _keep_partition_count(spark, log_path: str, partitions: int) -> None:
    path = f"{log_path}/{PARTITIONS}"
    if not fs.exists(spark, path):
        fs.write_text(spark, path, json.dumps(partitions))
    elif (stored := json.loads(fs.read_text(spark, path))) != partitions:
        raise ValueError(f"log {log_path} has {stored} partitions, not {partitions}")


def append_readings(
    readings: DataFrame,
    log_path: str,
    key: str = "sensorID",
    order_by: Sequence[str] = ("timestamp", "partition", "offset"),
    partitions: int = 4,
    payload: Sequence[str] | None = None,
    name: str | None = None,
) -> bool:
    """Append ``readings`` to the log at ``log_path``; returns whether they were appended now.

    ``order_by`` gives the order in which records are numbered within a
    partition (the records' source place).  Payload columns named ``_partition``,
    ``_offset`` or ``batch_id`` are rejected.  An append with a ``name`` takes effect
    once, however often it is tried.  One writer per log is assumed, as for any log
    that numbers its own offsets.
    """
    spark = readings.sparkSession
    key_name = find_column(readings.schema, key)
    if payload is None:
        payload = [c for c in readings.columns if c != key_name and c not in order_by]
    reserved = {r.lower() for r in RESERVED_NAMES}
    bad = [c for c in [key_name, *payload] if c.lower() in reserved]
    if bad:
        raise ValueError(f"payload columns use reserved names: {bad}")
    if partitions < 1:
        raise ValueError("a log needs at least one partition")
    if any(n.startswith("_partition=") for n in fs.list_dirs(spark, log_path)):
        raise ValueError(f"log {log_path} keeps its records outside of appends; append them to a new log first")
    _keep_partition_count(spark, log_path, partitions)
    staged = readings.select(
        log_partition(qcol(key_name), partitions).alias("_partition"),
        *[qcol(c).alias(f"__o{i}") for i, c in enumerate(order_by)],
        qcol(key_name),
        *[qcol(c) for c in payload],
    )
    numbered, counts = number_in_place_order(staged, [f"__o{i}" for i in range(len(order_by))])
    marks = high_water_marks(spark, log_path)
    start = spark.createDataFrame([(p, n) for p, n in marks.items()], "_partition int, _next bigint")
    out = (numbered.join(start, "_partition", "left")
           .select("_partition",
                   (F.coalesce(F.col("_next"), F.lit(0)) + F.col("__rank")).cast("long").alias("_offset"),
                   qcol(key_name), *[qcol(c) for c in payload]))
    after = dict(marks)
    for p, n in counts.items():
        after[p] = after.get(p, 0) + n
    return append_once(out, log_path, name, ["_partition"], {"next_offsets": after})


def number_in_place_order(
    staged: DataFrame, order: Sequence[str], partition: str = "_partition"
) -> tuple[DataFrame, dict[int, int]]:
    """Add ``__rank``: 0, 1, 2, ... within each log partition, in ``order``; also count rows per partition.

    The range-partitioned, sorted rows are checkpointed once so that the task
    ids and row ids used by the two passes below are fixed, even if executors
    are lost and tasks re-run.
    """
    ensure_checkpoint_dir(staged.sparkSession)
    indexed = (staged.repartitionByRange(F.col(partition), *[F.col(c) for c in order])
               .sortWithinPartitions(F.col(partition), *[F.col(c) for c in order])
               .withColumn("__task", F.spark_partition_id())
               .withColumn("__row", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    before = Window.partitionBy(partition).orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
    runs = (indexed.groupBy("__task", partition)
            .agg(F.min("__row").alias("__first"), F.count(F.lit(1)).alias("__n"))
            .withColumn("__start", F.coalesce(F.sum("__n").over(before), F.lit(0))))
    # One row per log partition.
    counts = {int(r[partition]): int(r["n"]) for r in
              runs.groupBy(partition).agg(F.sum("__n").alias("n")).collect()}
    numbered = (indexed.join(runs, ["__task", partition])
                .withColumn("__rank", F.col("__start") + F.col("__row") - F.col("__first"))
                .drop("__task", "__row", "__first", "__n", "__start"))
    return numbered, counts


def read_appended_log(spark, log_path: str) -> DataFrame:
    """The log as a table: partition, offset, then the record's columns."""
    df = read_appended(spark, log_path)
    rest = [c for c in df.columns if c not in ("_partition", "_offset")]
    return df.select(F.col("_partition").cast("int"), "_offset", *[qcol(c) for c in rest])
