"""Batch jobs over a fleet data folder.

Each job takes ``(spark, data_dir)`` and returns a DataFrame; parameters such
as moments in time have defaults and can be passed by keyword.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorstate.operators.episodes import filled_forward, runs
from sensorstate.operators.latest import LOG_PLACE, latest_by_offset, project_readings
from sensorstate.operators.logs import (
    dedupe_log,
    near_duplicate_ids,
    partition_health,
    sensor_index,
    split_sensors,
    trimmed_log,
    write_log,
)
from sensorstate.operators.nearest import nearest
from sensorstate.operators.timeline import changed_since, daily_changes, latest_as_of, latest_at_requests, state_history
from sensorstate.plans.commands import active_types, answer_lookups, plan_type_commands
from sensorstate.plans.fleet import (
    FLEET_TYPES,
    LOG_TOPICS,
    RAW_TOPICS,
    latest_table,
    read_table,
    readings,
    registry,
)
from sensorstate.session import ensure_checkpoint_dir, new_work_dir
from sensorstate.sources.append import append_readings, read_appended_log
from sensorstate.sources.registry import describe_type_columns as registry_columns
from sensorstate.sources.registry import SchemaRegistry, validate_schemas
from sensorstate.sources.topics import decode_records, decode_topic, valid_readings
from sensorstate.streaming.table import ChangeTable

DRONE_COLUMNS = ["sensorID", "latitude", "longitude", "altitude", "battery_pct", "sent_at"]


def _drones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drone_locations")


# ---------------------------------------------------------------- latest tables


def latest_drone_ignore_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drone, the newest non-NULL value of every payload column in log order."""
    return latest_by_offset(_drones(spark, data_dir), "sensorID", LOG_PLACE)


def latest_drone_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drone, its single newest reading exactly as sent, NULLs included."""
    return latest_by_offset(_drones(spark, data_dir), "sensorID", LOG_PLACE, ignore_nulls=False)


def latest_cold_chain_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per container, the newest non-NULL value per column, merging partial updates."""
    return latest_by_offset(read_table(spark, data_dir, "cold_chain"), "sensorID", LOG_PLACE)


def latest_drone_as_of(spark: SparkSession, data_dir: str, as_of: str = "2026-03-15 00:00:00") -> DataFrame:
    """The drone latest table as it stood at ``as_of``, rebuilt from the log alone."""
    return latest_as_of(_drones(spark, data_dir), as_of)


def changed_sensors_since(spark: SparkSession, data_dir: str, since: str = "2026-03-25 00:00:00") -> DataFrame:
    """Drones with a record appended at or after ``since``, with their current rows."""
    return changed_since(_drones(spark, data_dir), since)


def emit_changes_drone_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of appended_at, the state after that day of every drone it touched."""
    return daily_changes(_drones(spark, data_dir))


def drone_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each drone was in, and from when to when."""
    return state_history(_drones(spark, data_dir))


def lookup_as_of_request_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each drone lookup request answered with the drone's state when it was made."""
    requests = read_table(spark, data_dir, "lookup_requests")
    mine = requests.where(F.lower("sensor_type") == "drone_locations")
    out = latest_at_requests(_drones(spark, data_dir), mine)
    return out.select("request_id", *DRONE_COLUMNS)


def lookup_requests_at_request_time_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup request on an active type answered with the sensor's state when it was made.

    The state stands in the struct column of the type's topic; the other structs are NULL.
    """
    requests = read_table(spark, data_dir, "lookup_requests")
    logs = {topic: readings(spark, data_dir, topic) for topic in FLEET_TYPES}
    places = {"_partition", "_offset", "partition", "offset", "timestamp", "appended_at"}
    columns = {topic: sorted((c for c in df.columns if c not in places), key=lambda c: c.lower() != "sensorid")
               for topic, (df, _) in logs.items()}
    types = {topic: df.select(*cols).schema for (topic, (df, _)), cols in zip(logs.items(), columns.values(), strict=True)}

    def answers(name: str | None, norm_name: str | None, topic: str) -> DataFrame:
        df, place = logs[topic]
        key, *payload = columns[topic]
        found = latest_at_requests(df, requests.where(F.lower("sensor_type") == norm_name), key, place, time=place[0], payload=payload)
        states = [F.struct(*columns[t]) if t == topic else F.lit(None).cast(types[t]) for t in logs]
        return found.select("request_id", F.lit(name).alias("sensor_type"),
                            *[s.alias(t.replace("-", "_")) for s, t in zip(states, logs, strict=True)])

    # One row for each active type; with none, no request has an answer.
    active = [(r.sensor_type, r.norm_name, r.topic) for r in _active(spark, data_dir).collect() if r.topic in logs]
    parts = [answers(*a) for a in active or [(None, None, "drone_locations")]]
    return reduce(DataFrame.unionByName, parts)


def project_cold_chain_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cold_chain log in the type's column order: key, payload, then the order columns."""
    return project_readings(read_table(spark, data_dir, "cold_chain"), "sensorID", LOG_PLACE)


# ---------------------------------------------------------------- log housekeeping


def dedupe_drone_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drone log with one row per (_partition, _offset), written partitioned by _partition."""
    out = new_work_dir(spark, "dedupe_drone_log")
    log = _drones(spark, data_dir)
    # Ranges of positions keep each task's output in few log partitions.
    write_log(dedupe_log(log.repartitionByRange("_partition", "_offset")), out)
    return spark.read.parquet(out).select(*log.columns)


def trim_cold_chain_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cold_chain log cut down to the records its latest table rests on, as a log of its own."""
    log = read_table(spark, data_dir, "cold_chain")
    out = new_work_dir(spark, "trimmed_cold_chain")
    write_log(trimmed_log(log), out)
    return spark.read.schema(log.schema).parquet(out).select(*log.columns)


def soil_probe_key_partitioning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Soil probes whose records lie in several partitions, though their key should keep them in one."""
    columns = ["topic", "partition", "offset", "timestamp", "key", "value"]
    records = (read_table(spark, data_dir, "topic_records").select(*columns)
               .unionByName(read_table(spark, data_dir, "soil_probe_records").select(*columns)))
    subjects = read_table(spark, data_dir, "schema_subjects")
    later = read_table(spark, data_dir, "schema_updates").select(*subjects.columns)
    writers = SchemaRegistry(subjects.unionByName(later)).writer_schemas("soil-probes-value")
    reader = SchemaRegistry(subjects).latest("soil-probes-value")
    decoded = decode_records(records.where(F.col("topic") == "soil-probes"), writers, reader.schema_json)
    return split_sensors(valid_readings(decoded))


def cold_chain_excursions(spark: SparkSession, data_dir: str, limit: float = 8.0) -> DataFrame:
    """Every stretch in which a container was warmer than ``limit``, and what was known of it when it began."""
    log = read_table(spark, data_dir, "cold_chain").dropDuplicates(["_partition", "_offset"])
    known = filled_forward(log, ["door_open", "pos"], "SENSORID")
    readings = known.where(F.col("temp_c").isNotNull() & ~F.isnan("temp_c"))
    warm = F.col("temp_c") > limit
    at_start = F.min_by(F.struct("door_open", "pos"), F.when(warm, F.struct(*LOG_PLACE))).alias("known")
    found = runs(readings, warm, [F.max(F.when(warm, F.col("temp_c"))).alias("peak_temp_c"), at_start], "SENSORID")
    return found.select("SENSORID", "started_at", "ended_at", "readings", "peak_temp_c", "known.door_open", "known.pos")


def nearest_drone_per_container(spark: SparkSession, data_dir: str) -> DataFrame:
    """The drone nearest to each container, by the last position of both, and how far away it is."""
    containers = latest_by_offset(read_table(spark, data_dir, "cold_chain"), "sensorID", LOG_PLACE, payload=["pos"])
    drones = latest_by_offset(_drones(spark, data_dir), "sensorID", LOG_PLACE, payload=["latitude", "longitude"])
    found = nearest(containers.select(F.col("SENSORID").alias("id"), F.col("pos.lat").alias("latitude"), F.col("pos.lon").alias("longitude")),
                    drones.withColumnRenamed("sensorID", "id"))
    return found.withColumnsRenamed({"id": "SENSORID", "target": "drone_id"})


def air_quality_by_site_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and day: sensors, readings and mean values; a reading without a site counts at its sensor's last one."""
    valid = decode_air_quality_records(spark, data_dir).dropDuplicates(["partition", "offset"])
    placed = filled_forward(valid, ["site"], order_by=("timestamp", "partition", "offset"))
    means = [F.avg(F.when(~F.isnan(F.col(c).cast("double")), F.col(c))).alias(f"{c}_mean") for c in ("pm25", "pm10", "co2_ppm", "no2")]
    return (placed.groupBy("site", F.to_date("timestamp").alias("day"))
            .agg(F.count_distinct("sensorID").alias("sensors"), F.count("*").alias("readings"), *means))


def log_partition_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (log, partition): rows, records, redeliveries, offset range and gaps, time range."""
    parts = [partition_health(read_table(spark, data_dir, name), name) for name in LOG_TOPICS]
    records = read_table(spark, data_dir, "topic_records")
    parts.append(partition_health(records, F.col("topic"), "partition", "offset", "timestamp"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def fleet_sensor_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sensor of every type with its record count and first and last log time."""
    parts = [sensor_index(read_table(spark, data_dir, t), FLEET_TYPES[t], "sensorID" if t == "drone_locations"
                          else "SENSORID") for t in LOG_TOPICS]
    reg = registry(spark, data_dir)
    records = read_table(spark, data_dir, "topic_records")
    for topic in RAW_TOPICS:
        decoded = valid_readings(decode_topic(records, reg, topic), ["sensorID"])
        parts.append(sensor_index(decoded, FLEET_TYPES[topic], "sensorID", "partition", "offset", "timestamp"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def near_duplicate_sensor_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drone ids that differ only by letter case or surrounding white space."""
    return near_duplicate_ids(_drones(spark, data_dir))


# ---------------------------------------------------------------- registry and decoding


def validate_registered_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered schema version with the first sensor-type rule it breaks, or 'ok'."""
    return validate_schemas(read_table(spark, data_dir, "schema_subjects"))


def describe_type_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of each valid subject's latest table, from its highest version."""
    return registry_columns(read_table(spark, data_dir, "schema_subjects"))


def decode_air_quality_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid framed value of topic air-quality, decoded under the latest schema."""
    decoded = decode_topic(read_table(spark, data_dir, "topic_records"), registry(spark, data_dir), "air-quality")
    return valid_readings(decoded)


def decode_soil_probe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid framed value of topic soil-probes, with a check of the record key."""
    decoded = decode_topic(read_table(spark, data_dir, "topic_records"), registry(spark, data_dir), "soil-probes")
    ok = decoded.where(F.col("reason").isNull())
    matches = F.coalesce(F.col("key") == F.encode(F.col("sensorID"), "UTF-8"), F.lit(False))
    return ok.select("partition", "offset", "timestamp", "sensorID", "moisture", "soil_temp",
                     "depth_cm", "battery_mv", matches.alias("key_matches"))


def quarantine_undecodable_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw record that cannot be decoded, with the reason; written with its bytes."""
    records = read_table(spark, data_dir, "topic_records")
    reg = registry(spark, data_dir)
    cols = ["topic", "partition", "offset", "timestamp", "key", "value", "reason"]
    parts = [decode_topic(records, reg, t).where(F.col("reason").isNotNull()).select(*cols) for t in RAW_TOPICS]
    bad = parts[0].unionByName(parts[1])
    out = new_work_dir(spark, "quarantine")
    bad.dropDuplicates(["topic", "partition", "offset"]).write.mode("overwrite").partitionBy("topic").parquet(out)
    return spark.read.parquet(out).select("topic", F.col("partition").cast("int"), "offset", "reason")


def append_readings_to_log(spark: SparkSession, data_dir: str, split: str = "2026-03-15 00:00:00",
                           partitions: int = 4) -> DataFrame:
    """Decoded air-quality readings appended in two writes to a new four-partition log."""
    decoded = decode_air_quality_records(spark, data_dir)
    # Decoded once and kept in the shared checkpoint folder for both writes.
    ensure_checkpoint_dir(spark)
    once = decoded.dropDuplicates(["partition", "offset"]).drop("schema_id").checkpoint(eager=True)
    cut = F.lit(split).cast(once.schema["timestamp"].dataType)
    log = new_work_dir(spark, "air_quality_log")
    place = ("timestamp", "partition", "offset")
    append_readings(once.where(F.col("timestamp") < cut), log, "sensorID", place, partitions)
    append_readings(once.where(F.col("timestamp") >= cut), log, "sensorID", place, partitions)
    return read_appended_log(spark, log)


# ---------------------------------------------------------------- requests


def apply_type_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of each add/remove request, applied in cmd_id order."""
    plan = plan_type_commands(read_table(spark, data_dir, "type_commands"),
                              read_table(spark, data_dir, "schema_subjects"))
    return plan.select("cmd_id", "action", "sensor_type", "outcome")


def _active(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = plan_type_commands(read_table(spark, data_dir, "type_commands"),
                              read_table(spark, data_dir, "schema_subjects"))
    return active_types(plan)


def active_sensor_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types active after all requests, with topic, schema id and activating request."""
    return _active(spark, data_dir).select("sensor_type", "topic", "schema_id", "added_cmd_id")


def _table_keys(spark: SparkSession, data_dir: str, active: list) -> DataFrame:
    """(norm_name, sensor_id) of every row of the active types' latest tables."""
    parts = []
    for row in active:
        df, _ = readings(spark, data_dir, row.topic)
        key = [c for c in df.columns if c.lower() == "sensorid"][0]
        parts.append(df.where(F.col(key).isNotNull())
                     .select(F.lit(row.norm_name).alias("norm_name"), F.col(key).alias("sensor_id"))
                     .distinct())
    if not parts:
        return spark.createDataFrame([], "norm_name string, sensor_id string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def answer_lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lookup request answered against the active types' final latest tables."""
    types = _active(spark, data_dir)
    # One row per active type: the control-plane list, a handful of rows.
    active = types.select("norm_name", "topic").collect()
    keys = _table_keys(spark, data_dir, active)
    return answer_lookups(read_table(spark, data_dir, "lookup_requests"), types, keys)


def lookup_drone_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each drone lookup request with that drone's current row; unmatched requests give none."""
    requests = read_table(spark, data_dir, "lookup_requests")
    mine = requests.where(F.lower("sensor_type") == "drone_locations").select("request_id", "sensor_id")
    table = latest_table(spark, data_dir, "drone_locations")
    out = mine.join(table, mine["sensor_id"] == table["sensorID"], "inner")
    return out.select("request_id", *DRONE_COLUMNS)


def lookup_cold_chain_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cold_chain lookup request with that container's current row, nested values whole."""
    requests = read_table(spark, data_dir, "lookup_requests")
    mine = requests.where(F.lower("sensor_type") == "cold_chain").select("request_id", "sensor_id")
    table = latest_table(spark, data_dir, "cold_chain")
    out = mine.join(table, mine["sensor_id"] == table["SENSORID"], "inner")
    return out.select("request_id", *table.columns)


def silent_drones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drone: records, last append time, and how long it has been silent at the log's end.

    The log's end is its newest append time over all drones; a drone whose
    silence is long has stopped reporting and its latest row is going stale.
    """
    log = _drones(spark, data_dir)
    per = (log.where(F.col("sensorID").isNotNull())
           .groupBy("sensorID", "_partition", "_offset").agg(F.max("appended_at").alias("t"))
           .groupBy("sensorID").agg(F.count(F.lit(1)).cast("long").alias("records"),
                                    F.max("t").alias("last_seen")))
    # The log's end: one value, from a partial-then-final aggregate, carried as
    # text so that no time zone applies on its way back.
    log_end = log.agg(F.max("appended_at").cast("string")).first()[0]
    end = F.lit(log_end).cast(log.schema["appended_at"].dataType)
    silence = F.timestamp_diff("MICROSECOND", F.col("last_seen"), end) / F.lit(1_000_000)
    return per.select("sensorID", "records", "last_seen", silence.cast("double").alias("silent_seconds"))


# ---------------------------------------------------------------- stored tables


def compact_drone_table(spark: SparkSession, data_dir: str,
                        cuts: tuple[str, str] = ("2026-03-10 00:00:00", "2026-03-20 00:00:00")) -> DataFrame:
    """Drone table kept as change batches, compacted after the second batch, then read."""
    log = _drones(spark, data_dir)
    t = log.schema["appended_at"].dataType
    a, b = F.lit(cuts[0]).cast(t), F.lit(cuts[1]).cast(t)
    batches = [log.where(F.col("appended_at") < a),
               log.where((F.col("appended_at") >= a) & (F.col("appended_at") < b)),
               log.where(F.col("appended_at") >= b)]
    table = _new_drone_table(spark, log)
    for i, batch in enumerate(batches):
        table.merge(latest_by_offset(batch, "sensorID", LOG_PLACE, with_places=True), batch_id=i)
        if i == 1:
            table.compact()
    return table.read()


def merge_new_readings_drone(spark: SparkSession, data_dir: str, cut: str = "2026-03-20 00:00:00") -> DataFrame:
    """Stored drone table over records before ``cut``, upserted with the records after it."""
    log = _drones(spark, data_dir)
    at = F.lit(cut).cast(log.schema["appended_at"].dataType)
    table = _new_drone_table(spark, log)
    stored = latest_by_offset(log.where(F.col("appended_at") < at), "sensorID", LOG_PLACE, with_places=True)
    table.write_changes(stored, 0)
    table.compact()
    table.merge(latest_by_offset(log.where(F.col("appended_at") >= at), "sensorID", LOG_PLACE, with_places=True))
    return table.read()


def _new_drone_table(spark: SparkSession, log: DataFrame) -> ChangeTable:
    """An empty drone latest table that keeps the place of every value."""
    schema = latest_by_offset(log, "sensorID", LOG_PLACE, with_places=True).schema
    return ChangeTable(spark, new_work_dir(spark, "drone_table"), "sensorID", schema).create()
