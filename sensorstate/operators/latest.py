"""Latest value per sensor: the schema-driven projection and the aggregate.

The same functions serve batch and streaming DataFrames.  "Latest" is defined by
explicit order columns (a log place such as ``(appended_at, _partition, _offset)``),
never by row order, because a DataFrame has none.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorstate.functions.avro import RESERVED_NAMES
from sensorstate.functions.names import DEFAULT_KEY, find_column, qcol

# Log metadata that is never part of a reading's payload.
LOG_COLUMNS = ("_partition", "_offset")

# The place of a record in a connector-dumped log: later is newer.
LOG_PLACE = ("appended_at", "_partition", "_offset")

# The place of a raw broker record.
TOPIC_PLACE = ("timestamp", "partition", "offset")

# Column holding a row's place while it is aggregated.
PLACE = "__place"


def order_value(order_by: Sequence[str]) -> Column:
    """One orderable value for the place columns; a struct only when there are several."""
    if len(order_by) == 1:
        return qcol(order_by[0])
    return F.struct(*[qcol(c).alias(f"o{i}") for i, c in enumerate(order_by)])


def resolve_columns(
    schema: T.StructType,
    key: str = DEFAULT_KEY,
    order_by: Sequence[str] = ("_offset",),
    payload: Sequence[str] | None = None,
    exclude: Sequence[str] = LOG_COLUMNS,
) -> tuple[str, list[str]]:
    """Find the key column (ignoring case) and the payload columns in source order.

    The key must be a single string column.  Payload is every other column except
    the order columns and log metadata, unless given.  A schema without payload,
    or with a payload column named like a reserved storage column, is rejected.
    """
    key_name = find_column(schema, key)
    if not isinstance(schema[key_name].dataType, T.StringType):
        raise TypeError(f"key column {key_name!r} must be a string, not {schema[key_name].dataType.simpleString()}")
    skip = {key_name, *order_by, *exclude}
    if payload is None:
        payload = [f.name for f in schema.fields if f.name not in skip]
    else:
        payload = [find_column(schema, p) for p in payload]
    if not payload:
        raise ValueError("schema has no payload column besides the key")
    reserved = {r.lower() for r in RESERVED_NAMES}
    bad = [p for p in payload if p.lower() in reserved]
    if bad:
        raise ValueError(f"payload columns use reserved names: {bad}")
    for c in order_by:
        find_column(schema, c)
    return key_name, list(payload)


def project_readings(
    df: DataFrame,
    key: str = DEFAULT_KEY,
    order_by: Sequence[str] = ("_offset",),
    payload: Sequence[str] | None = None,
    drop_null_keys: bool = True,
) -> DataFrame:
    """Key first, then every payload column in source order, then the order columns.

    Works for a schema of any width; names are kept exactly (they are quoted, so
    dots, spaces and backticks are safe).  Rows with a NULL key are dropped, since
    no lookup can reach them.
    """
    key_name, cols = resolve_columns(df.schema, key, order_by, payload)
    out = df.select(qcol(key_name), *[qcol(c) for c in cols], *[qcol(c) for c in order_by])
    if drop_null_keys:
        out = out.where(qcol(key_name).isNotNull())
    return out


def latest_by_offset(
    df: DataFrame,
    key: str = DEFAULT_KEY,
    order_by: Sequence[str] = ("_offset",),
    ignore_nulls: bool = True,
    payload: Sequence[str] | None = None,
    extra_aggs: Sequence[Column] = (),
    with_places: bool = False,
) -> DataFrame:
    """One row per key with the newest value of every payload column.

    With ``ignore_nulls`` each column independently takes the value of the newest
    record where it is not NULL (NaN is a value), so a row can mix records.
    Without it every column comes from the single newest record.  Records at the
    same place are copies of one record and may repeat.

    Plans as a partial aggregate before the shuffle on the key, so a hot key is
    reduced to one row per input partition before it moves.  Each column keeps
    the max of its ``(place, value)`` pairs, which needs one buffer per column.

    ``with_places`` (with ``ignore_nulls``) adds ``__place__<column>``: the place
    of each chosen value, so that later merges can compare places exactly.
    """
    key_name, cols = resolve_columns(df.schema, key, order_by, payload)
    base = df.where(qcol(key_name).isNotNull()).withColumn(PLACE, order_value(order_by))
    place = F.col(PLACE)
    # With one fixed-width order column and fixed-width values, max_by keeps
    # fixed-width buffers and Spark can hash-aggregate; otherwise it sorts.
    hashable = (len(order_by) == 1 and _fixed_width(df.schema[order_by[0]].dataType)
                and all(_fixed_width(df.schema[c].dataType) for c in cols))
    if ignore_nulls:
        aggs = [_newest(qcol(c), place, df.schema[c].dataType, True, hashable).alias(c) for c in cols]
        if with_places:
            aggs += [F.max(F.when(qcol(c).isNotNull(), place)).alias(place_column(c)) for c in cols]
        out = base.groupBy(qcol(key_name)).agg(*aggs, *extra_aggs)
    elif with_places:
        raise ValueError("places are kept per column, which needs ignore_nulls")
    else:
        row_type = T.StructType([df.schema[c] for c in cols])
        newest = _newest(F.struct(*[qcol(c) for c in cols]), place, row_type, False, False).alias("__newest")
        out = base.groupBy(qcol(key_name)).agg(newest, *extra_aggs)
        extra = [a for a in out.columns if a not in (key_name, "__newest")]
        out = out.select(
            qcol(key_name),
            *[F.col("__newest").getField(c).alias(c) for c in cols],
            *[qcol(a) for a in extra],
        )
    return out


PLACE_PREFIX = "__place__"


def place_column(column: str) -> str:
    """Name of the column holding the place of ``column``'s value."""
    return f"{PLACE_PREFIX}{column}"


def _orderable(t: T.DataType) -> bool:
    if isinstance(t, T.MapType):
        return False
    if isinstance(t, T.StructType):
        return all(_orderable(f.dataType) for f in t.fields)
    if isinstance(t, T.ArrayType):
        return _orderable(t.elementType)
    return True


_FIXED = (T.BooleanType, T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType,
          T.DoubleType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _fixed_width(t: T.DataType) -> bool:
    return isinstance(t, _FIXED) or (isinstance(t, T.DecimalType) and t.precision <= 18)


def _newest(value: Column, place: Column, value_type: T.DataType, skip_nulls: bool, hashable: bool) -> Column:
    """The value at the highest place (among non-NULL values when ``skip_nulls``).

    ``max_by`` when the whole aggregate can hash; otherwise the max of
    ``(place, value)`` pairs, which sorts faster than ``max_by`` with a struct
    order; values holding maps always use ``max_by``.
    """
    if not hashable and _orderable(value_type):
        pair = F.struct(place.alias("p"), value.alias("v"))
        if skip_nulls:
            pair = F.when(value.isNotNull(), pair)
        return F.max(pair).getField("v")
    return F.max_by(value, F.when(value.isNotNull(), place) if skip_nulls else place)


def filled_columns(df: DataFrame, key: str = DEFAULT_KEY) -> Column:
    """Count of payload columns that are not NULL in a latest-table row."""
    key_name = find_column(df.schema, key)
    terms = [F.when(qcol(c).isNotNull(), 1).otherwise(0) for c in df.columns if c != key_name]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return total.cast("int")
