"""What held when a record was sent, and unbroken runs of readings.

A sensor's records are cut into ``slice_unit`` slices.  Each slice gives one summary row, and
windows over these rows carry values and counts across slices.  Windows over records see one
sensor's records of one slice, so a sensor that sends a large part of the log is spread out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorstate.functions.names import qcol
from sensorstate.operators.latest import LOG_PLACE, order_value

SLICE = "__slice"


def _windows(key: str, order_by: Sequence[str]):
    """A slice's records up to each one, and a sensor's earlier slices."""
    upto = (Window.partitionBy(qcol(key), SLICE).orderBy(*[qcol(c) for c in order_by])
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = Window.partitionBy(qcol(key)).orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    return upto, earlier


def filled_forward(log: DataFrame, columns: Sequence[str], key: str = "sensorID", order_by: Sequence[str] = LOG_PLACE,
                   slice_unit: str = "day") -> DataFrame:
    """``log`` with each NULL of ``columns`` replaced by the sensor's newest earlier value, however old.

    ``order_by`` starts with the log time and must tell records apart.  Records without a key
    are left out; columns that were never set stay NULL.
    """
    sliced = log.where(qcol(key).isNotNull()).withColumn(SLICE, F.date_trunc(slice_unit, qcol(order_by[0])))
    upto, earlier = _windows(key, order_by)
    newest = [F.max_by(qcol(c), F.when(qcol(c).isNotNull(), order_value(order_by))).alias(c) for c in columns]
    before = (sliced.groupBy(qcol(key), SLICE).agg(*newest)
              .select(qcol(key), SLICE, *[F.last(qcol(c), ignorenulls=True).over(earlier).alias(f"__in_{c}") for c in columns]))
    inside = sliced.withColumns({c: F.last(qcol(c), ignorenulls=True).over(upto) for c in columns})
    return inside.join(before, [key, SLICE]).select(
        *[F.coalesce(qcol(c), F.col(f"__in_{c}")).alias(c) if c in columns else qcol(c) for c in log.columns])


def runs(readings: DataFrame, holds: Column, aggregates: Sequence[Column], key: str = "sensorID",
         order_by: Sequence[str] = LOG_PLACE, slice_unit: str = "day") -> DataFrame:
    """Each longest unbroken run of a sensor's readings for which ``holds`` is true.

    Gives the key, ``started_at``, ``ended_at`` (time of the first reading after the run, NULL if
    none), ``readings`` and the ``aggregates`` over the run's readings.  ``holds`` must not be NULL.
    A run is found by the number of other readings before it: those of a sensor with the same
    number are one run and the reading that ends it.
    """
    sliced = readings.withColumns({SLICE: F.date_trunc(slice_unit, qcol(order_by[0])), "__holds": holds})
    upto, earlier = _windows(key, order_by)
    other = F.when(F.col("__holds"), 0).otherwise(1)
    before = (sliced.groupBy(qcol(key), SLICE).agg(F.sum(other).alias("__n"))
              .select(qcol(key), SLICE, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__earlier")))
    numbered = (sliced.withColumn("__own", F.sum(other).over(upto) - other).join(before, [key, SLICE])
                .withColumn("__run", F.col("__own") + F.col("__earlier")))
    time = qcol(order_by[0])
    return (numbered.groupBy(qcol(key), "__run")
            .agg(F.min(F.when(F.col("__holds"), time)).alias("started_at"), F.max(F.when(~F.col("__holds"), time)).alias("ended_at"),
                 F.count_if("__holds").alias("readings"), *aggregates)
            .where(F.col("readings") > 0).drop("__run"))
