"""Raw-record decoding on the real record table, log appends, and the time-travel jobs."""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from sensorstate.plans import batch_jobs
from sensorstate.plans.commands import plan_type_commands
from sensorstate.sources.append import append_readings, read_appended_log


def _schemas(spark, data_dir):
    return {r.schema_id: r.schema_json for r in spark.read.parquet(f"{data_dir}/schema_subjects.parquet").collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_record_is_decoded_or_quarantined(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    records = spark.read.parquet(f"{data_dir}/topic_records.parquet")
    good_aq = batch_jobs.decode_air_quality_records(spark, data_dir).select("partition", "offset").distinct()
    good_sp = batch_jobs.decode_soil_probe_records(spark, data_dir).select("partition", "offset").distinct()
    bad = batch_jobs.quarantine_undecodable_records(spark, data_dir)
    positions = records.select("topic", "partition", "offset").distinct().count()
    assert good_aq.count() + good_sp.count() + bad.count() == positions
    assert bad.where(F.col("reason").isNull()).count() == 0


def test_soil_probe_keys_checked_against_ids(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    out = batch_jobs.decode_soil_probe_records(spark, data_dir)
    raw = {(r.partition, r.offset): r.key for r in
           spark.read.parquet(f"{data_dir}/topic_records.parquet").where("topic = 'soil-probes'").collect()}
    for r in out.collect():
        key = raw[(r.partition, r.offset)]
        assert r.key_matches == (key is not None and bytes(key) == r.sensorID.encode("utf-8"))


def test_append_keeps_sensors_in_one_partition_and_numbers_offsets(spark, workdir):
    t0 = datetime(2026, 3, 1)
    rows = [(f"s{i % 7}", t0 + timedelta(minutes=i), i % 3, i, float(i)) for i in range(60)]
    df = spark.createDataFrame(rows, "sensorID string, timestamp timestamp_ntz, partition int, offset bigint, v double")
    log = f"{workdir}/log"
    first, second = df.where("offset < 25"), df.where("offset >= 25")
    append_readings(first, log, "sensorID", ("timestamp", "partition", "offset"), partitions=4)
    append_readings(second, log, "sensorID", ("timestamp", "partition", "offset"), partitions=4)
    out = read_appended_log(spark, log).collect()
    assert len(out) == 60
    parts = defaultdict(set)
    by_partition = defaultdict(list)
    for r in out:
        parts[r.sensorID].add(r._partition)
        by_partition[r._partition].append((r._offset, r.v))
    assert all(len(p) == 1 for p in parts.values())
    for items in by_partition.values():
        items.sort()
        assert [o for o, _ in items] == list(range(len(items)))
        assert [v for _, v in items] == sorted(v for _, v in items)
    with pytest.raises(ValueError):
        append_readings(df.withColumnRenamed("v", "batch_id"), f"{workdir}/log2", "sensorID",
                        ("timestamp", "partition", "offset"))


def test_append_job_partitions_and_offsets(spark, data_root):
    out = batch_jobs.append_readings_to_log(spark, f"{data_root}/sf0.01").collect()
    decoded = batch_jobs.decode_air_quality_records(spark, f"{data_root}/sf0.01")
    assert len(out) == decoded.select("partition", "offset").distinct().count()
    per = defaultdict(list)
    homes = defaultdict(set)
    for r in out:
        per[r._partition].append(r._offset)
        homes[r.sensorID].add(r._partition)
    assert set(per) <= {0, 1, 2, 3}
    assert all(sorted(v) == list(range(len(v))) for v in per.values())
    assert all(len(h) == 1 for h in homes.values())


def brute_force_at_requests(log_rows, requests):
    out = {}
    for rid, sid, at in requests:
        if sid is None:
            continue
        mine = sorted([r for r in log_rows if r[0] == sid and r[1] <= at], key=lambda r: (r[1], r[2], r[3]))
        if not mine:
            continue
        vals = [None, None]
        for r in mine:
            for i in range(2):
                if r[4 + i] is not None:
                    vals[i] = r[4 + i]
        out[rid] = (sid, *vals)
    return out


def test_type_names_with_line_breaks_are_invalid(spark, data_root):
    subjects = spark.read.parquet(f"{data_root}/sf0.01/schema_subjects.parquet")
    cmds = spark.createDataFrame(
        [(1, "add", "drone_locations\n", "drone_locations"), (2, "add", "drone_locations", "drone_locations"),
         (3, "remove", "DRONE_LOCATIONS", None), (4, "remove", "drone_locations", None),
         (5, "add", "drone_locations", None), (6, "launch", "drone_locations", "drone_locations")],
        "cmd_id bigint, action string, sensor_type string, topic string")
    got = [r.outcome for r in plan_type_commands(cmds, subjects).orderBy("cmd_id").collect()]
    assert got == ["invalid_name", "added", "removed", "not_found", "no_schema", "unknown_action"]


class Stopped(Exception):
    pass


@pytest.mark.parametrize("step", ["write", "note", "commit", "after"])
def test_an_append_that_stops_anywhere_can_be_tried_again(spark, workdir, monkeypatch, step):
    from sensorstate.sources import append

    df = spark.createDataFrame([(f"s{i % 3}", i, float(i)) for i in range(12)], "sensorID string, seq int, v double")
    log = f"{workdir}/log"
    assert append_readings(df.where("seq < 6"), log, order_by=["seq"], partitions=2, name="first")
    second = df.where("seq >= 6")

    def stop(*args):
        raise Stopped

    with monkeypatch.context() as broken:
        if step == "write":
            # One of the rows can't be written, after others were.
            bad = second.withColumn("v", F.when(F.col("seq") == 11, F.raise_error(F.lit("stopped")).cast("double")).otherwise(F.col("v")))
            with pytest.raises(Exception, match="stopped"):
                append.append_once(bad.withColumn("_partition", F.lit(0)).repartition(3), log, "second", ["_partition"])
        elif step == "after":
            append_readings(second, log, order_by=["seq"], partitions=2, name="second")
        else:
            broken.setattr(append.fs, "rename" if step == "commit" else "write_text", stop)
            with pytest.raises(Stopped):
                append_readings(second, log, order_by=["seq"], partitions=2, name="second")
    if step != "after":
        assert read_appended_log(spark, log).count() == 6
    assert append_readings(second, log, order_by=["seq"], partitions=2, name="second") == (step != "after")
    per = defaultdict(list)
    for r in read_appended_log(spark, log).collect():
        per[r._partition].append((r._offset, r.v))
    assert all([o for o, _ in sorted(v)] == list(range(len(v))) for v in per.values())
    assert sorted(x for v in per.values() for _, x in v) == [float(i) for i in range(12)]
    with pytest.raises(ValueError, match="2 partitions, not 3"):
        append_readings(df, log, order_by=["seq"], partitions=3)


def test_sensors_in_several_partitions(spark):
    from sensorstate.operators.logs import split_sensors

    # Made-up readings: p1 moves from partition 0 to 1, and one record is delivered twice.
    rows = [("p1", 0, 5, 10), ("p1", 0, 5, 10), ("p1", 0, 9, 30), ("p1", 1, 5, 40), ("p2", 1, 6, 50), ("p2", 1, 7, 60), (None, 0, 1, 1), (None, 1, 1, 1)]
    found = split_sensors(spark.createDataFrame(rows, "sensorID string, partition int, offset bigint, timestamp bigint"))
    assert sorted(map(tuple, found.collect())) == [("p1", 0, 2, 10, 30), ("p1", 1, 1, 40, 40)]
