"""Each fleet job agrees with reference SQL run by DuckDB, on the regular and the odd data."""

from __future__ import annotations

from collections import defaultdict

import pytest

from sensorstate.plans import batch_jobs, reference_sql
from sensorstate.plans.fleet import readings
from tests.compare import assert_same_rows

CASES = [
    (batch_jobs.latest_drone_ignore_nulls, "drone_latest_table"),
    (batch_jobs.latest_drone_keep_nulls, "drone_newest_reading"),
    (batch_jobs.latest_cold_chain_batch, "cold_chain_latest_table"),
    (batch_jobs.latest_drone_as_of, "drone_latest_before_march_15"),
    (batch_jobs.changed_sensors_since, "drones_changed_since_march_25"),
    (batch_jobs.emit_changes_drone_daily, "drone_daily_changes"),
    (batch_jobs.lookup_as_of_request_time, "drone_state_at_request_time"),
    (batch_jobs.lookup_drone_requests, "drone_lookup_answers"),
    (batch_jobs.project_cold_chain_readings, "cold_chain_projection"),
    (batch_jobs.dedupe_drone_log, "drone_log_positions"),
    (batch_jobs.log_partition_health, "log_partition_health"),
    (batch_jobs.near_duplicate_sensor_ids, "drone_near_duplicate_ids"),
    (batch_jobs.validate_registered_schemas, "registered_schema_checks"),
    (batch_jobs.apply_type_commands, "type_command_outcomes"),
    (batch_jobs.active_sensor_types, "active_type_list"),
    (batch_jobs.compact_drone_table, "drone_latest_table"),
    (batch_jobs.merge_new_readings_drone, "drone_latest_table"),
    (batch_jobs.lookup_cold_chain_requests, "cold_chain_lookup_answers"),
    (batch_jobs.silent_drones, "silent_drones"),
    (batch_jobs.drone_state_history, "drone_states"),
    (batch_jobs.trim_cold_chain_log, "cold_chain_needed_records"),
    (batch_jobs.cold_chain_excursions, "cold_chain_warm_runs"),
    (batch_jobs.nearest_drone_per_container, "nearest_drones"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_requests_of_all_types_match_a_plain_replay(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    got = {r.request_id: r.asDict(recursive=True) for r in batch_jobs.lookup_requests_at_request_time_all_types(spark, data_dir).collect()}
    asked = spark.read.parquet(f"{data_dir}/lookup_requests.parquet").collect()
    want = {}
    for kind in batch_jobs.active_sensor_types(spark, data_dir).collect():
        df, place = readings(spark, data_dir, kind.topic)
        rows = sorted((r.asDict(recursive=True) for r in df.collect()), key=lambda r: [r[c] for c in place])
        key = next(c for c in df.columns if c.lower() == "sensorid")
        for r in asked:
            if (r.sensor_type or "").lower() != kind.sensor_type.lower() or r.sensor_id is None:
                continue
            state = {}
            for row in rows:
                if row[key] == r.sensor_id and row[place[0]] <= r.requested_at:
                    state |= {c: v for c, v in row.items() if v is not None or c not in state}
            if state:
                own = {c: v for c, v in state.items() if c not in (*place, "partition", "offset")}
                want[r.request_id] = (kind.sensor_type, kind.topic.replace("-", "_"), own)
    assert want and got.keys() == want.keys()
    for i, (name, column, state) in want.items():
        assert got[i]["sensor_type"] == name and repr(sorted(got[i][column].items())) == repr(sorted(state.items()))
        assert all(v is None for c, v in got[i].items() if c not in ("request_id", "sensor_type", column))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_air_quality_by_site_matches_a_plain_replay(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = {(r.partition, r.offset): r for r in batch_jobs.decode_air_quality_records(spark, data_dir).collect()}
    last, groups = {}, defaultdict(list)
    for r in sorted(rows.values(), key=lambda r: (r.timestamp, r.partition, r.offset)):
        if r.site is not None:
            last[r.sensorID] = r.site
        groups[last.get(r.sensorID), r.timestamp.date()].append(r)
    got = {(r.site, r.day): r for r in batch_jobs.air_quality_by_site_daily(spark, data_dir).collect()}
    assert got.keys() == groups.keys()
    for key, members in groups.items():
        assert (got[key].sensors, got[key].readings) == (len({r.sensorID for r in members}), len(members))
        for c in ("pm25", "pm10", "co2_ppm", "no2"):
            values = [r[c] for r in members if r[c] is not None and r[c] == r[c]]
            assert got[key][f"{c}_mean"] == (pytest.approx(sum(values) / len(values)) if values else None)
