"""Type requests and lookups, planned as Spark jobs.

``plan_type_commands`` decides the outcome of every add/remove request without
running them one by one: requests of different type names never interact, and
for one name the type is active before a request exactly when the last
*effective* request before it (a valid add or a remove) was an add.  That is a
running ``last`` over the name's requests in id order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorstate.sources.registry import latest_versions

# A full match of the type-name rule (\z: no trailing line break slips through).
TYPE_NAME_REGEX = r"^[A-Za-z_][A-Za-z0-9_]*\z"


def plan_type_commands(commands: DataFrame, subjects: DataFrame) -> DataFrame:
    """Outcome of each request, processed in ``cmd_id`` order from no active types.

    add: invalid_name, already_exists, no_schema, invalid_schema or added;
    remove: invalid_name, not_found or removed.  A failed request changes nothing.
    Output: cmd_id, action, sensor_type, topic, norm_name, schema_id, outcome.
    """
    latest = latest_versions(subjects).select(
        F.col("subject").alias("__subject"), F.col("schema_id").alias("__schema_id"),
        F.col("reason").alias("__reason"))
    valid = F.col("sensor_type").rlike(TYPE_NAME_REGEX)
    cmds = (commands
            .withColumn("__valid", F.coalesce(valid, F.lit(False)))
            .withColumn("norm_name", F.lower("sensor_type"))
            .withColumn("__subject_of", F.concat(F.col("topic"), F.lit("-value"))))
    joined = cmds.join(latest, cmds["__subject_of"] == latest["__subject"], "left")
    is_add = F.col("action") == "add"
    is_remove = F.col("action") == "remove"
    schema_ok = F.col("__reason") == "ok"
    effective = (F.when(F.col("__valid") & is_add & F.coalesce(schema_ok, F.lit(False)), F.lit("add"))
                 .when(F.col("__valid") & is_remove, F.lit("remove")))
    before = Window.partitionBy("norm_name").orderBy("cmd_id").rowsBetween(Window.unboundedPreceding, -1)
    active_before = F.coalesce(F.last(effective, ignorenulls=True).over(before) == "add", F.lit(False))
    outcome = (F.when(~F.col("__valid"), F.lit("invalid_name"))
               .when(is_add, F.when(active_before, F.lit("already_exists"))
                     .when(F.col("__subject").isNull(), F.lit("no_schema"))
                     .when(~schema_ok, F.lit("invalid_schema"))
                     .otherwise(F.lit("added")))
               .when(is_remove, F.when(active_before, F.lit("removed")).otherwise(F.lit("not_found")))
               .otherwise(F.lit("unknown_action")))
    return joined.select(
        F.col("cmd_id").cast("long").alias("cmd_id"), "action", "sensor_type", "topic", "norm_name",
        F.col("__schema_id").alias("schema_id"), outcome.alias("outcome"))


def active_types(outcomes: DataFrame) -> DataFrame:
    """Types active after all requests, with the add that last activated each."""
    changes = outcomes.where(F.col("outcome").isin("added", "removed"))
    last = F.max_by(F.struct("outcome", "sensor_type", "topic", "schema_id", "cmd_id"), F.col("cmd_id"))
    return (changes.groupBy("norm_name").agg(last.alias("s"))
            .where(F.col("s.outcome") == "added")
            .select(F.col("s.sensor_type").alias("sensor_type"), F.col("s.topic").alias("topic"),
                    F.col("s.schema_id").cast("int").alias("schema_id"),
                    F.col("s.cmd_id").alias("added_cmd_id"), "norm_name"))


def answer_lookups(requests: DataFrame, types: DataFrame, keys: DataFrame) -> DataFrame:
    """Status of each lookup: invalid, unknown_type, not_found or found.

    ``types`` has (sensor_type, norm_name) of the active types; ``keys`` has
    (norm_name, sensor_id) for every row of their latest tables.  The type
    matches ignoring case, the id exactly; both joins are equi-joins on the key,
    so hot ids are split by adaptive skew handling rather than pairing rows.
    """
    req = requests.select("request_id", F.lower("sensor_type").alias("__norm"),
                          F.col("sensor_type").alias("__asked"), "sensor_id")
    typed = req.join(types.select(F.col("norm_name").alias("__norm"), F.col("sensor_type").alias("__type")),
                     "__norm", "left")
    found = keys.select(F.col("norm_name").alias("__norm"), F.col("sensor_id"), F.lit(True).alias("__hit"))
    hit = typed.join(found, ["__norm", "sensor_id"], "left")
    status = (F.when(F.col("__asked").isNull() | F.col("sensor_id").isNull(), F.lit("invalid"))
              .when(F.col("__type").isNull(), F.lit("unknown_type"))
              .when(F.col("__hit").isNull(), F.lit("not_found"))
              .otherwise(F.lit("found")))
    return hit.select(F.col("request_id").cast("long"), F.col("__type").alias("sensor_type"),
                      status.alias("status"))
