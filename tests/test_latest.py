"""The latest-value aggregate and the schema-driven projection, on small built inputs."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorstate.operators.latest import latest_by_offset, project_readings

# Made-up readings: replacement, NULLs, a NULL key, case and a quote in keys, a redelivery.
F2 = [
    (0, "a", 1.0, 10.0, "ok"),
    (1, "b", 5.0, None, None),
    (2, "a", 2.0, None, "low"),
    (3, None, 9.0, 90.0, "ok"),
    (4, "a", None, 30.0, None),
    (5, "A", 7.0, 70.0, "ok"),
    (6, "o'x", 8.0, 80.0, "ok"),
    (2, "a", 2.0, None, "low"),  # the same record delivered again
]
F2_SCHEMA = "seq bigint, sensorID string, temp double, hum double, status string"


def rows_by_key(df, key="sensorID"):
    return {r[key]: tuple(r)[1:] for r in df.collect()}


def test_ignore_nulls_keeps_last_value_per_column(spark):
    df = spark.createDataFrame(F2, F2_SCHEMA)
    got = rows_by_key(latest_by_offset(df, "sensorID", ["seq"]))
    assert got == {"a": (2.0, 30.0, "low"), "b": (5.0, None, None), "A": (7.0, 70.0, "ok"),
                   "o'x": (8.0, 80.0, "ok")}


def test_keep_nulls_takes_newest_reading_whole(spark):
    df = spark.createDataFrame(F2, F2_SCHEMA)
    got = rows_by_key(latest_by_offset(df, "sensorID", ["seq"], ignore_nulls=False))
    assert got["a"] == (None, 30.0, None)
    assert got["b"] == (5.0, None, None)
    assert len(got) == 4


def test_nan_counts_as_a_value(spark):
    df = spark.createDataFrame([(0, "s", 1.0), (1, "s", float("nan")), (2, "s", None)], "seq bigint, sensorID string, v double")
    (row,) = latest_by_offset(df, "sensorID", ["seq"]).collect()
    assert row.v != row.v


def test_order_by_several_columns(spark):
    rows = [("a", 0, 100, 10, 1.0), ("a", 1, 3, 20, 2.0), ("b", 0, 101, 30, 3.0), ("b", 1, 4, 30, 4.0)]
    df = spark.createDataFrame(rows, "sensorID string, partition int, offset bigint, appended bigint, v double")
    got = rows_by_key(latest_by_offset(df, "sensorID", ["appended", "partition", "offset"], payload=["v"]))
    assert got == {"a": (2.0,), "b": (4.0,)}
    wrong = rows_by_key(latest_by_offset(df, "sensorID", ["offset"], payload=["v"]))
    assert wrong == {"a": (1.0,), "b": (3.0,)}


def test_key_found_ignoring_case_and_placed_first(spark):
    df = spark.createDataFrame([(1, 1.5, "k", 2.5)], "seq bigint, temp double, SENSORID string, hum double")
    out = latest_by_offset(df, "sensorID", ["seq"])
    assert out.columns == ["SENSORID", "temp", "hum"]
    assert project_readings(df, "sensorID", ["seq"]).columns == ["SENSORID", "temp", "hum", "seq"]


def test_odd_column_names_are_kept(spark):
    df = spark.createDataFrame([(1, "k", 1.0, 2.0, 3.0, 4.0)],
                               "seq bigint, sensorID string, `a.b` double, `my col` double, `select` double, `x``y` double")
    out = latest_by_offset(df, "sensorID", ["seq"])
    assert out.columns == ["sensorID", "a.b", "my col", "select", "x`y"]
    assert tuple(out.collect()[0]) == ("k", 1.0, 2.0, 3.0, 4.0)


def test_nested_and_wide_types_are_replaced_whole(spark):
    schema = ("seq bigint, sensorID string, pos struct<x: double, y: double>, samples array<double>, "
              "tags map<string, string>, cost decimal(20,2), seen timestamp_ntz, raw binary")
    rows = [
        (0, "s", {"x": 1.0, "y": 2.0}, [1.0, 2.0], {"a": "1"}, Decimal("1.50"), datetime(2026, 3, 1), b"\x01"),
        (1, "s", {"x": None, "y": 5.0}, [], {"b": "2"}, None, None, None),
    ]
    df = spark.createDataFrame(rows, schema)
    (row,) = latest_by_offset(df, "sensorID", ["seq"]).collect()
    assert row.pos.x is None and row.pos.y == 5.0
    assert row.samples == []
    assert row.tags == {"b": "2"}
    assert row.cost == Decimal("1.50")
    assert row.seen == datetime(2026, 3, 1)
    assert bytes(row.raw) == b"\x01"


@pytest.mark.parametrize("schema,error", [
    ("seq bigint, sensorID string", ValueError),
    ("seq bigint, temp double", KeyError),
    ("seq bigint, sensorID bigint, temp double", TypeError),
    ("seq bigint, sensorID string, batch_id bigint", ValueError),
])
def test_unusable_schemas_are_rejected(spark, schema, error):
    df = spark.createDataFrame([], schema)
    with pytest.raises(error):
        latest_by_offset(df, "sensorID", ["seq"])


def test_plan_aggregates_before_the_shuffle_and_stays_in_the_jvm(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/drone_locations.parquet")
    plan = latest_by_offset(df, "sensorID", ["appended_at", "_partition", "_offset"])._jdf.queryExecution().executedPlan().toString()
    assert "partial_max" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_key_filter_reaches_the_scan(spark, data_root):
    df = spark.read.parquet(f"{data_root}/sf0.001/drone_locations.parquet")
    out = latest_by_offset(df, "sensorID", ["appended_at", "_partition", "_offset"]).where(F.col("sensorID") == "drn-00000000")
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(sensorID,drn-00000000)" in plan


def brute_latest(rows, ignore_nulls):
    out = {}
    for seq, key, a, b in sorted(rows, key=lambda r: r[0]):
        if key is None:
            continue
        if ignore_nulls:
            cur = out.setdefault(key, [None, None])
            for i, v in enumerate((a, b)):
                if v is not None:
                    cur[i] = v
        else:
            out[key] = [a, b]
    return {k: tuple(v) for k, v in out.items()}


def _same(x, y):
    return all((u is None and v is None) or (u == v) or (u != u and v != v) for u, v in zip(x, y))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "A", "a ", "", None]),
                          st.one_of(st.none(), st.floats(allow_infinity=False)),
                          st.one_of(st.none(), st.sampled_from(["x", "y", "ok "]))), max_size=30),
       st.booleans())
def test_matches_brute_force(spark, rows, ignore_nulls):
    data = [(i // 2, k, a, b) for i, (k, a, b) in enumerate(rows)]
    # Rows sharing a seq must be copies, as redelivered records are.
    by_seq = {}
    data = [by_seq.setdefault(seq, (seq, k, a, b)) for seq, k, a, b in data]
    df = spark.createDataFrame(data, "seq bigint, sensorID string, a double, b string")
    got = {r.sensorID: (r.a, r.b) for r in latest_by_offset(df, "sensorID", ["seq"], ignore_nulls=ignore_nulls).collect()}
    want = brute_latest(data, ignore_nulls)
    assert set(got) == set(want)
    assert all(_same(got[k], want[k]) for k in want)
