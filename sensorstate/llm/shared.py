"""Helpers that several text operators share."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstate.session import ensure_checkpoint_dir, new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost no rework."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


# Whole texts that Spark sends to a Python worker at a time.
TEXTS_AT_ONCE = 1_000


def texts_in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, after a session that sends more rows at a time is set to ``TEXTS_AT_ONCE``.

    Spark's default of 10,000 rows suits numbers.  As many whole texts take tens of MB in the
    executor and again in each of its Python workers.
    """
    key, conf = "spark.sql.execution.arrow.maxRecordsPerBatch", texts.sparkSession.conf
    if not 0 < int(conf.get(key)) <= TEXTS_AT_ONCE:
        conf.set(key, str(TEXTS_AT_ONCE))
    return texts


def tidy(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` for ``mapInPandas`` or ``mapInArrow``; at a task's end, freed memory goes back to the system.

    Spark hands a Python worker from stage to stage.  What earlier tasks have freed but the
    process still holds would count against the executor's memory in all later ones.
    """
    def tidied(batches: Iterator) -> Iterator:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):  # glibc alone has it
            trim(0)

    return tidied


def slices(sizes: Iterable[int], most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ``(start, stop)`` ranges whose sizes add up to about ``most`` at a time."""
    start, total, stop = 0, 0, 0
    for stop, size in enumerate(sizes, 1):
        total += size
        if total >= most:
            yield start, stop
            start, total = stop, 0
    if start < stop:
        yield start, stop


# Stored bytes of a table that may be sent to every executor; unpacked it takes a few times as much.
BROADCAST_BYTES = 32 << 20


def saved_table(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table in the shared checkpoint folder and read back."""
    path = new_work_dir(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined_by_size(rows: DataFrame, saved_side: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join a wide table with a stored narrow one: a broadcast if few bytes are stored, else a shuffle."""
    # For stored files, Spark's estimate before running a plan is the size of the files.
    stored = int(str(saved_side._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return rows.join(F.broadcast(saved_side) if stored <= BROADCAST_BYTES else saved_side, on, how)
