"""Plan checks over every batch job: no cross joins, and Python only where bodies or schemas are read."""

from __future__ import annotations

import pytest

from sensorstate.plans import batch_jobs

JOBS = [getattr(batch_jobs, name) for name in (
    "latest_drone_ignore_nulls", "latest_drone_keep_nulls", "latest_cold_chain_batch", "latest_drone_as_of",
    "changed_sensors_since", "emit_changes_drone_daily", "lookup_as_of_request_time", "project_cold_chain_readings",
    "log_partition_health", "fleet_sensor_index", "near_duplicate_sensor_ids", "validate_registered_schemas",
    "describe_type_columns", "decode_air_quality_records", "decode_soil_probe_records", "apply_type_commands",
    "active_sensor_types", "answer_lookup_requests", "lookup_drone_requests", "lookup_cold_chain_requests",
    "silent_drones",
)]

# Jobs that read Avro bodies or schema texts, the only places a Python UDF belongs.
PYTHON_ALLOWED = {"fleet_sensor_index", "validate_registered_schemas", "describe_type_columns",
                  "decode_air_quality_records", "decode_soil_probe_records", "apply_type_commands",
                  "active_sensor_types", "answer_lookup_requests"}


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_cross_join(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if job.__name__ not in PYTHON_ALLOWED:
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
