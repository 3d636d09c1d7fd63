"""Contiguous shards of nearly equal size, from a global running total of byte sizes.

Rows are ordered over range partitions.  Each partition's total gives the next one its start,
so every row learns its place in the whole without passing through one task.  The total is cut
at equal targets; a cut that falls into a small group of rows (``group``) moves to the group's
nearer end, so the group stays whole.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorstate.llm.shared import saved_table

# Largest group that moves a cut, as a share of a shard.
WHOLE_GROUP = 0.01


def byte_shards(rows: DataFrame, shards: int, size: str, group: str, key: str) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, a row's number in its shard (from 0).

    Rows are ordered by ``group``, then ``key``; nulls come first and rows equal in both in any
    order.  Give narrow rows: they are stored twice.  Sizes must be positive.
    """
    spread = rows.repartitionByRange(F.col(group), F.col(key)).withColumn("__part", F.spark_partition_id())
    placed = saved_table(spread)
    totals = placed.groupBy("__part").agg(F.sum(size).alias("bytes"), F.count("*").alias("n")).orderBy("__part").collect()
    total = sum(t.bytes for t in totals)
    before = zip(totals, accumulate((t.bytes for t in totals), initial=0), accumulate((t.n for t in totals), initial=0))
    starts = rows.sparkSession.createDataFrame([(t["__part"], b, n) for t, b, n in before], "__part int, __bytes long, __rows long")
    inside = Window.partitionBy("__part").orderBy(group, key).rowsBetween(Window.unboundedPreceding, -1)
    numbered = saved_table(
        placed.withColumns({"__start": F.coalesce(F.sum(size).over(inside), F.lit(0)), "__row": F.count("*").over(inside)})
        .join(F.broadcast(starts), "__part")
        .select(*rows.columns, (F.col("__start") + F.col("__bytes")).alias("__start"), (F.col("__row") + F.col("__rows")).alias("__row")))
    cuts = _cuts(numbered, total, shards, size, group)
    shard = sum((F.when(F.col("__start") >= c, 1).otherwise(0) for c in cuts), F.lit(0))
    cut = numbered.withColumn("shard", shard.cast("int"))
    first = cut.groupBy("shard").agg(F.min("__row").alias("__first"))
    return (cut.join(F.broadcast(first), "shard").withColumn("slot", F.col("__row") - F.col("__first"))
            .select(*rows.columns, "shard", "slot"))


def _cuts(numbered: DataFrame, total: int, shards: int, size: str, group: str) -> list[int]:
    """The places of the cuts: equal parts of the total, moved out of small groups."""
    targets = [total * k // shards for k in range(1, shards)]
    end = F.col("__start") + F.col(size)
    hit = F.lit(False)
    for t in targets:
        hit = hit | ((F.col("__start") < t) & (end > t))
    split = numbered.where(hit).select(group).distinct()
    spans = (numbered.join(F.broadcast(split), group).groupBy(group)
             .agg(F.min("__start").alias("a"), F.max(end).alias("b")).collect())
    out = []
    for t in targets:
        around = [s for s in spans if s.a < t < s.b and s.b - s.a <= WHOLE_GROUP * total / shards]
        out.append(min((around[0].a, around[0].b), key=lambda x: abs(x - t)) if around else t)
    return out
