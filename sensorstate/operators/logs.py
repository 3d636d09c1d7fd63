"""Log housekeeping: redelivered copies, partition health, sensor index, look-alike ids.

Brokers deliver some records twice; copies share a log position and are equal.
Every job here first reduces to one row per position with an aggregate whose
key includes the offset, so the shuffle is even however hot a sensor is, and
then aggregates further with partial aggregation before each shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorstate.functions.names import qcol
from sensorstate.operators.latest import LOG_PLACE, order_value, resolve_columns


def dedupe_log(log: DataFrame, position: Sequence[str] = ("_partition", "_offset")) -> DataFrame:
    """One row per log position; copies at a position are identical, so any one is kept."""
    return log.dropDuplicates(list(position))


def write_log(log: DataFrame, path: str, partition_col: str = "_partition") -> None:
    """Write a log folder partitioned by its log partition."""
    log.write.mode("overwrite").partitionBy(partition_col).parquet(path)


def partition_health(
    log: DataFrame,
    log_name,
    partition: str = "_partition",
    offset: str = "_offset",
    time: str = "appended_at",
) -> DataFrame:
    """Per log partition: rows, distinct records, redeliveries, offset range and gaps, time range.

    ``log_name`` is a literal name or a column (e.g. the topic of a record table).
    """
    name = F.lit(log_name) if isinstance(log_name, str) else log_name
    per_position = (log.select(name.alias("log"), qcol(partition).alias("partition"),
                               qcol(offset).alias("offset"), qcol(time).alias("t"))
                    .groupBy("log", "partition", "offset")
                    .agg(F.count(F.lit(1)).alias("copies"), F.min("t").alias("t0"), F.max("t").alias("t1")))
    return (per_position.groupBy("log", "partition")
            .agg(F.sum("copies").alias("rows"),
                 F.count(F.lit(1)).alias("records"),
                 F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"),
                 F.min("t0").alias("first_time"),
                 F.max("t1").alias("last_time"))
            .select("log", F.col("partition").cast("int").alias("partition"),
                    F.col("rows").cast("long").alias("rows"),
                    F.col("records").cast("long").alias("records"),
                    (F.col("rows") - F.col("records")).cast("long").alias("redelivered"),
                    "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).cast("long")
                    .alias("missing_offsets"),
                    "first_time", "last_time"))


def sensor_index(
    log: DataFrame,
    sensor_type,
    key: str,
    partition: str = "_partition",
    offset: str = "_offset",
    time: str = "appended_at",
) -> DataFrame:
    """Per non-NULL sensor: distinct log positions, first and last append time."""
    kind = F.lit(sensor_type) if isinstance(sensor_type, str) else sensor_type
    per_position = (log.where(qcol(key).isNotNull())
                    .select(kind.alias("sensor_type"), qcol(key).alias("sensor_id"),
                            qcol(partition).alias("p"), qcol(offset).alias("o"), qcol(time).alias("t"))
                    .groupBy("sensor_type", "sensor_id", "p", "o")
                    .agg(F.min("t").alias("t")))
    return (per_position.groupBy("sensor_type", "sensor_id")
            .agg(F.count(F.lit(1)).cast("long").alias("records"),
                 F.min("t").alias("first_seen"),
                 F.max("t").alias("last_seen")))


def normal_id(col):
    """Id with surrounding white space removed, then lower-cased letter by letter.

    ``lower`` maps a dotted capital I to two characters and a capital sigma by its place in
    the word, so these two are mapped first.
    """
    return F.lower(F.translate(F.regexp_replace(col, r"(?U)^\s+|\s+$", ""), "İΣ", "iσ"))


def near_duplicate_ids(
    log: DataFrame, key: str = "sensorID", position: Sequence[str] = ("_partition", "_offset")
) -> DataFrame:
    """Ids that differ from another id only by letter case or surrounding white space.

    The tables treat such ids as different sensors; this report lets an operator
    see them.  Works on the set of distinct ids (one row per sensor), so the
    grouping by normal form is small whatever the log size.
    """
    ids = (log.where(qcol(key).isNotNull())
           .select(qcol(key).alias("sensor_id"), *[qcol(c) for c in position])
           .dropDuplicates(["sensor_id", *position])
           .groupBy("sensor_id").agg(F.count(F.lit(1)).cast("long").alias("records"))
           .withColumn("normal_id", normal_id(F.col("sensor_id"))))
    shared = (ids.groupBy("normal_id").agg(F.count(F.lit(1)).alias("variants"))
              .where(F.col("variants") > 1).select("normal_id"))
    return ids.join(shared, "normal_id", "left_semi").select("normal_id", "sensor_id", "records")


def trimmed_log(log: DataFrame, key: str = "sensorID", partition: str = "_partition", offset: str = "_offset",
                order_by: Sequence[str] = LOG_PLACE) -> DataFrame:
    """The records that the latest table rests on: for each sensor and column, the newest with a value.

    A sensor without any value keeps its newest record.  The log is joined by
    position, so a sensor that sends much puts no more work on one task than others.
    """
    key_name, cols = resolve_columns(log.schema, key, order_by)
    position = F.struct(order_value(order_by).alias("place"), qcol(partition).alias("p"), qcol(offset).alias("o"))
    newest = (log.where(qcol(key_name).isNotNull()).groupBy(qcol(key_name))
              .agg(F.max(position).alias("__any"), F.array(*[F.max(F.when(qcol(c).isNotNull(), position)) for c in cols]).alias("__all")))
    kept = F.array_compact("__all")
    needed = (newest.select(F.explode(F.when(F.size(kept) > 0, kept).otherwise(F.array("__any"))).alias("x"))
              .select(F.col("x.p").alias(partition), F.col("x.o").alias(offset)).distinct())
    return dedupe_log(log.join(needed, [partition, offset], "left_semi"), (partition, offset)).select(*[qcol(c) for c in log.columns])


def split_sensors(readings: DataFrame, key: str = "sensorID", partition: str = "partition", offset: str = "offset",
                  time: str = "timestamp") -> DataFrame:
    """Sensors whose records lie in several log partitions: records and time range in each of them."""
    parts = (readings.where(qcol(key).isNotNull()).groupBy(qcol(key), qcol(partition), qcol(offset))
             .agg(F.min(qcol(time)).alias("t0"), F.max(qcol(time)).alias("t1"))
             .groupBy(qcol(key), qcol(partition))
             .agg(F.count(F.lit(1)).alias("records"), F.min("t0").alias("first_seen"), F.max("t1").alias("last_seen")))
    return (parts.withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy(qcol(key))))
            .where(F.col("__n") > 1).drop("__n"))
