"""The fleet's logs and how each sensor type reads them.

A data folder holds one table per log: decoded connector dumps named
``<topic>.parquet`` (drone_locations, cold_chain), raw broker records in
``topic_records.parquet``, the registry in ``schema_subjects.parquet``, the
type requests in ``type_commands.parquet`` and lookups in
``lookup_requests.parquet``.  Functions here turn that layout into sources and
DataFrames; every job takes the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorstate.operators.latest import LOG_PLACE, latest_by_offset
from sensorstate.plans.manager import LogSource, TopicSource
from sensorstate.sources.registry import SchemaRegistry
from sensorstate.sources.topics import TOPIC_PLACE, decode_topic, valid_readings

# Topics dumped as decoded logs, and topics delivered as raw framed records.
LOG_TOPICS = ("drone_locations", "cold_chain")
RAW_TOPICS = ("air-quality", "soil-probes")

# Sensor type of each topic in the fleet.
FLEET_TYPES = {
    "drone_locations": "drone_locations",
    "cold_chain": "cold_chain",
    "air-quality": "air_quality",
    "soil-probes": "soil_probes",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def registry(spark: SparkSession, data_dir: str) -> SchemaRegistry:
    return SchemaRegistry.load(spark, table_path(data_dir, "schema_subjects"))


def source_for_topic(data_dir: str, topic: str, decode_partitions: int | None = None) -> LogSource | TopicSource:
    """Where a topic's readings are: its own decoded log, else the raw record table.

    The raw record table holds every topic in one dump, so its micro-batches
    can be spread over ``decode_partitions`` tasks before decoding.
    """
    if topic in LOG_TOPICS:
        return LogSource(table_path(data_dir, topic), topic=topic)
    return TopicSource(table_path(data_dir, "topic_records"), topic=topic, decode_partitions=decode_partitions)


def fleet_sources(data_dir: str, decode_partitions: int | None = None) -> dict[str, LogSource | TopicSource]:
    """Sensor type -> source for the four types of the fleet."""
    return {name: source_for_topic(data_dir, topic, decode_partitions) for topic, name in FLEET_TYPES.items()}


def readings(spark: SparkSession, data_dir: str, topic: str) -> tuple[DataFrame, tuple[str, ...]]:
    """Batch readings of a topic and the columns that give their place."""
    if topic in LOG_TOPICS:
        return read_table(spark, data_dir, topic), LOG_PLACE
    records = read_table(spark, data_dir, "topic_records")
    decoded = decode_topic(records, registry(spark, data_dir), topic)
    return valid_readings(decoded).drop("schema_id"), TOPIC_PLACE


def latest_table(spark: SparkSession, data_dir: str, topic: str, ignore_nulls: bool = True) -> DataFrame:
    """The latest table of a topic computed in batch from its whole log."""
    df, place = readings(spark, data_dir, topic)
    exclude = {"_partition", "_offset", "partition", "offset", *place}
    payload = [c for c in df.columns if c.lower() != "sensorid" and c not in exclude]
    return latest_by_offset(df, "sensorID", place, ignore_nulls=ignore_nulls, payload=payload)

