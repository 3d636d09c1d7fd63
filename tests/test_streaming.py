"""Continuous maintenance and the change-batch table: batches, restarts, replays, compaction."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sensorstate import fs
from sensorstate.operators.latest import latest_by_offset
from sensorstate.session import new_work_dir
from sensorstate.sources.logs import read_log
from sensorstate.streaming.maintain import maintain
from sensorstate.streaming.table import ChangeTable

SCHEMA = "seq bigint, sensorID string, v double"


def table_rows(df):
    return sorted((r.sensorID, r.v) for r in df.collect())


def run_once(spark, log, table, checkpoint, schema):
    stream = read_log(spark, log, schema=schema, streaming=True)
    maintain(stream, table, checkpoint, key="sensorID", order_by=["seq"]).awaitTermination()


def test_micro_batches_restart_late_data_and_replays(spark, workdir):
    log, ckpt = f"{workdir}/log", f"{workdir}/checkpoint"
    schema = spark.createDataFrame([], SCHEMA).schema
    table = ChangeTable(spark, f"{workdir}/table", "sensorID",
                        latest_by_offset(spark.createDataFrame([], SCHEMA), "sensorID", ["seq"]).schema).create()
    # Batch 0 is logged before the type is added and must be replayed.
    spark.createDataFrame([(0, "a", 1.0), (1, "b", 2.0)], SCHEMA).write.mode("append").parquet(log)
    run_once(spark, log, table, ckpt, schema)
    assert table_rows(table.read_batch(0)) == [("a", 1.0), ("b", 2.0)]

    spark.createDataFrame([(3, "a", 3.0), (4, "a", 4.0)], SCHEMA).write.mode("append").parquet(log)
    run_once(spark, log, table, ckpt, schema)
    assert table_rows(table.read_batch(1)) == [("a", 4.0)]
    assert table_rows(table.read()) == [("a", 4.0), ("b", 2.0)]

    # A new query on the same checkpoint resumes; seq 2 arrives late and cannot win.
    spark.createDataFrame([(2, "a", 9.0), (5, "c", 5.0)], SCHEMA).write.mode("append").parquet(log)
    run_once(spark, log, table, ckpt, schema)
    assert table_rows(table.read_batch(2)) == [("a", 4.0), ("c", 5.0)]
    final = [("a", 4.0), ("b", 2.0), ("c", 5.0)]
    assert table_rows(table.read()) == final

    # Writing a batch again replaces it.
    table.write_changes(spark.createDataFrame([("a", 4.0), ("c", 5.0)], "sensorID string, v double"), 2)
    assert table_rows(table.read()) == final
    assert table.committed_batches() == [0, 1, 2]

    # Compaction gives the same table, and later batches still apply on top of it.
    assert table.compact() == 2
    assert table_rows(table.read()) == final
    spark.createDataFrame([("b", 7.0)], "sensorID string, v double").write.parquet(f"{table.path}/batch_id=3")
    assert table_rows(table.read()) == [("a", 4.0), ("b", 7.0), ("c", 5.0)]

    # A batch folder without its completion marker is invisible.
    fs.delete_file(spark, f"{table.path}/batch_id=3/_SUCCESS")
    assert table_rows(table.read()) == final
    assert table_rows(table.lookup("a")) == [("a", 4.0)]
    assert table.lookup("x' OR '1'='1").count() == 0


def test_change_stream_delivers_each_committed_batch(spark, workdir):
    schema = spark.createDataFrame([], "sensorID string, v double").schema
    table = ChangeTable(spark, f"{workdir}/t", "sensorID", schema).create()
    table.write_changes(spark.createDataFrame([("a", 1.0), ("b", 2.0)], schema), 0)
    table.write_changes(spark.createDataFrame([("a", 3.0)], schema), 1)
    table.compact()
    out = f"{workdir}/feed"
    q = (table.change_stream().writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", f"{workdir}/feed_ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    rows = sorted((r.batch_id, r.sensorID, r.v) for r in spark.read.parquet(out).collect())
    assert rows == [(0, "a", 1.0), (0, "b", 2.0), (1, "a", 3.0)]


def test_lookup_filter_reaches_the_table_scan(spark, workdir):
    table = ChangeTable(spark, f"{workdir}/t", "sensorID",
                        spark.createDataFrame([], "sensorID string, v double").schema).create()
    table.write_changes(spark.createDataFrame([("a", 1.0), ("b", 2.0)], "sensorID string, v double"), 0)
    table.write_changes(spark.createDataFrame([("a", 3.0)], "sensorID string, v double"), 1)
    plan = table.lookup("a")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(sensorID,a)" in plan
    assert table_rows(table.lookup("a")) == [("a", 3.0)]


def test_merge_keeps_stored_values_and_is_idempotent(spark, workdir):
    schema = "seq bigint, sensorID string, v double, w double"
    old = spark.createDataFrame([(0, "a", 1.0, 1.0), (1, "b", 2.0, 2.0)], schema)
    new = spark.createDataFrame([(2, "a", None, 5.0), (3, "c", 3.0, None)], schema)
    table = ChangeTable(spark, f"{workdir}/t", "sensorID", latest_by_offset(old, "sensorID", ["seq"]).schema).create()
    table.write_changes(latest_by_offset(old, "sensorID", ["seq"]), 0)
    table.merge(latest_by_offset(new, "sensorID", ["seq"]))
    want = sorted(tuple(r) for r in latest_by_offset(old.unionByName(new), "sensorID", ["seq"]).collect())
    assert sorted(tuple(r) for r in table.read().collect()) == want
    table.merge(latest_by_offset(new, "sensorID", ["seq"]))
    assert sorted(tuple(r) for r in table.read().collect()) == want


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.floats(-5, 5))),
                min_size=1, max_size=12),
       st.integers(1, 4), st.randoms())
def test_any_batching_ends_in_the_batch_result(spark, rows, n_batches, rnd):
    workdir = new_work_dir(spark, "prop")
    data = [(i, k, v) for i, (k, v) in enumerate(rows)]
    order = list(data)
    rnd.shuffle(order)
    cuts = sorted(rnd.sample(range(1, len(order)), min(n_batches - 1, len(order) - 1))) if len(order) > 1 else []
    parts = [order[i:j] for i, j in zip([0, *cuts], [*cuts, len(order)])]
    schema = spark.createDataFrame([], SCHEMA).schema
    table = ChangeTable(spark, f"{workdir}/table", "sensorID",
                        latest_by_offset(spark.createDataFrame([], SCHEMA), "sensorID", ["seq"]).schema).create()
    for part in parts:
        spark.createDataFrame(part, SCHEMA).write.mode("append").parquet(f"{workdir}/log")
        run_once(spark, f"{workdir}/log", table, f"{workdir}/ckpt", schema)
    want = latest_by_offset(spark.createDataFrame(data, SCHEMA), "sensorID", ["seq"])
    assert table_rows(table.read()) == table_rows(want)


def test_state_partitions_are_set_for_a_new_query_only(spark, workdir):
    schema = spark.createDataFrame([], SCHEMA).schema
    spark.createDataFrame([(0, "a", 1.0), (1, "b", 2.0)], SCHEMA).write.parquet(f"{workdir}/log")
    table = ChangeTable(spark, f"{workdir}/table", "sensorID",
                        latest_by_offset(spark.createDataFrame([], SCHEMA), "sensorID", ["seq"]).schema).create()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    stream = read_log(spark, f"{workdir}/log", schema=schema, streaming=True)
    q = maintain(stream, table, f"{workdir}/ckpt", key="sensorID", order_by=["seq"], state_partitions=3)
    q.awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    state = [d for d in fs.list_dirs(spark, f"{workdir}/ckpt/state/0") if not d.startswith("_")]
    assert sorted(state) == ["0", "1", "2"]
    assert table_rows(table.read()) == [("a", 1.0), ("b", 2.0)]


def test_vacuum_keeps_the_previous_generation(spark, workdir):
    schema = spark.createDataFrame([], "sensorID string, v double").schema
    table = ChangeTable(spark, f"{workdir}/t", "sensorID", schema).create()
    for i in range(6):
        table.write_changes(spark.createDataFrame([(f"k{i % 3}", float(i))], schema), i)
        if i in (1, 3, 5):
            table.compact()
    before = table_rows(table.read())
    gone = table.vacuum()
    assert sorted(gone) == ["base_upto=1", "batch_id=0", "batch_id=1", "batch_id=2", "batch_id=3"]
    assert table.committed_batches() == [4, 5]
    assert table_rows(table.read()) == before == [("k0", 3.0), ("k1", 4.0), ("k2", 5.0)]
    # A table opened again, as when maintenance resumes, also removes what was written before.
    other = ChangeTable(spark, f"{workdir}/t", "sensorID")
    other.write_changes(spark.createDataFrame([("k0", 9.0)], schema), 6)
    other.compact()
    assert sorted(other.vacuum()) == ["base_upto=3", "batch_id=4", "batch_id=5"]
    other.write_changes(spark.createDataFrame([("k1", 8.0)], schema), 7)
    other.compact()
    # Folders of an earlier run are only named.
    other._written.discard("base_upto=5")
    assert other.vacuum() == ["batch_id=6"] and other.superseded() == ["base_upto=5"]
    assert other.committed_batches() == [7]
    assert table_rows(table.read()) == [("k0", 9.0), ("k1", 8.0), ("k2", 5.0)]


def test_lookup_before_the_first_commit_says_not_ready(spark, workdir):
    from sensorstate.streaming.table import TableNotReady

    schema = spark.createDataFrame([], "sensorID string, v double").schema
    table = ChangeTable(spark, f"{workdir}/t", "sensorID", schema).create()
    try:
        table.lookup("a")
    except TableNotReady:
        pass
    else:
        raise AssertionError("a table with no committed batch must not answer")
    assert table.changes().count() == 0


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.none(), st.integers(-5, 5)),
                          st.one_of(st.none(), st.sampled_from(["x", "y"]))), min_size=1, max_size=10),
       st.randoms())
def test_merges_with_places_do_not_depend_on_batch_order(spark, rows, rnd):
    schema = "seq bigint, sensorID string, v bigint, s string"
    data = [(i, k, v, w) for i, (k, v, w) in enumerate(rows)]
    parts = [data[i::3] for i in range(3)]
    rnd.shuffle(parts)
    full = latest_by_offset(spark.createDataFrame(data, schema), "sensorID", ["seq"], with_places=True)
    table = ChangeTable(spark, f"{new_work_dir(spark, 'merge')}/t", "sensorID", full.schema).create()
    for i, part in enumerate(parts):
        if part:
            table.merge(latest_by_offset(spark.createDataFrame(part, schema), "sensorID", ["seq"], with_places=True))
        if i == 1 and table.committed_batches():
            table.compact()
    want = sorted(tuple(r) for r in full.select("sensorID", "v", "s").collect())
    assert sorted(tuple(r) for r in table.read().collect()) == want


def test_merge_reads_only_the_buckets_of_its_keys(spark, workdir):
    schema = spark.createDataFrame([], "sensorID string, v double").schema
    table = ChangeTable(spark, f"{workdir}/t", "sensorID", schema).create(buckets=16)
    plain = ChangeTable(spark, f"{workdir}/plain", "sensorID", schema).create()
    for i in range(5):
        # The third batch is compacted, and the last one touches one key.
        rows = spark.createDataFrame([(f"k{k}", float(i * 100 + k)) for k in (range(i, 80 + i) if i < 4 else [7])], schema)
        for t in (table, plain):
            t.merge(rows)
            if i == 2:
                t.compact()
    assert table_rows(table.read()) == table_rows(plain.read())
    assert table_rows(table.lookup("k7")) == [("k7", 407.0)] and table.lookup("k99").count() == 0
    assert table_rows(table.read_batch(4)) == [("k7", 407.0)]
    assert sorted(map(tuple, table.changes().collect())) == sorted(map(tuple, plain.changes().collect()))
    bucket = spark.createDataFrame([("k7",)], "k string").select(table._bucket(F.col("k"))).first()[0]
    read = _scanned(table._read_upto(3, buckets=[bucket]))
    assert read and all(f"key_bucket={bucket}/" in f for f in read) and len(read) * 8 <= len(_scanned(table._read_upto(3)))


def _scanned(df):
    """The files that the scans of a plan read, after partitions are pruned."""
    plan = df._jdf.queryExecution().sparkPlan()
    found = []
    stack = [plan]
    while stack:
        node = stack.pop()
        if node.getClass().getSimpleName() == "FileSourceScanExec":
            parts = node.relation().location().listFiles(node.partitionFilters(), node.dataFilters())
            found += [str(f.getPath()) for i in range(parts.size()) for f in _java_list(parts.apply(i).files())]
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
    return found


def _java_list(seq):
    return [seq.apply(i) for i in range(seq.size())]
