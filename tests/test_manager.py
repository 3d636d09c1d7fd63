"""Sensor type lifecycle: add, look up, remove, add again; rejected adds leave nothing behind."""

from __future__ import annotations

import json

import pytest

from sensorstate import fs
from sensorstate.sources.append import append_readings
from sensorstate.sources.registry import SchemaRegistry

DRONE_SCHEMA = json.dumps({"type": "record", "name": "topLevelRecord", "fields": [
    {"name": "sensorID", "type": ["null", "string"], "default": None},
    {"name": "latitude", "type": ["null", "double"], "default": None},
    {"name": "longitude", "type": ["null", "double"], "default": None},
    {"name": "altitude", "type": ["null", "double"], "default": None}]})
KEYLESS = json.dumps({"type": "record", "name": "r", "fields": [{"name": "gauge", "type": "string"},
                                                                {"name": "v", "type": "double"}]})
PROBE_V1 = json.dumps({"type": "record", "name": "p", "fields": [{"name": "sensorID", "type": "string"},
                                                                 {"name": "t", "type": ["null", "double"]}]})
PROBE_V2 = json.dumps({"type": "record", "name": "p", "fields": [{"name": "sensorID", "type": "string"},
                                                                 {"name": "t", "type": ["null", "double"]},
                                                                 {"name": "rh", "type": ["null", "double"],
                                                                  "default": None}]})


def registry(spark):
    rows = [(1, "drone_locations-value", 1, DRONE_SCHEMA), (2, "hull-value", 1, KEYLESS),
            (3, "probes-value", 1, PROBE_V1), (4, "probes-value", 2, PROBE_V2)]
    return SchemaRegistry(spark.createDataFrame(rows, "schema_id int, subject string, version int, schema_json string"))


def drone_log(spark, path):
    # Two sample drone readings.
    rows = [("drone321", 37.83, 122.29, 98.2, 0), ("drone814", 47.61, 122.33, 18.1, 1)]
    df = spark.createDataFrame(rows, "sensorID string, latitude double, longitude double, altitude double, seq bigint")
    append_readings(df, path, "sensorID", ["seq"], partitions=4)


def test_avro_files_read_under_a_newer_registered_schema(spark, workdir):
    from sensorstate.sources.logs import read_avro, write_avro

    old = spark.createDataFrame([("drone321", 37.83)], "sensorID string, latitude double")
    write_avro(old, f"{workdir}/avro_v1")
    newer = json.dumps({"type": "record", "name": "topLevelRecord", "fields": [
        {"name": "sensorID", "type": ["null", "string"], "default": None},
        {"name": "latitude", "type": ["null", "double"], "default": None},
        {"name": "battery_pct", "type": ["null", "double"], "default": None}]})
    rows = read_avro(spark, f"{workdir}/avro_v1", avro_schema=newer).collect()
    assert [tuple(r) for r in rows] == [("drone321", 37.83, None)]
