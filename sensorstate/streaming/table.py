"""Durable latest table kept as change batches on Parquet.

Parquet has no upsert, so the table is a folder of change batches:

* ``batch_id=<N>/`` holds the rows that micro-batch N changed.  Writing batch N
  again replaces it, so a replayed micro-batch has no double effect.
* ``base_upto=<N>/`` is a compacted copy of the table as of batch N, sorted by
  key so that Parquet statistics prune point lookups.

A folder is visible only once it holds ``_SUCCESS``, which Spark's committer
writes last; readers never see a partly written batch.  The current table is the
newest base plus later batches, taking for each key the row of its highest batch.

A table can keep its rows in buckets of the key's hash.  Folders then have one
sub-folder for each bucket, so a merge reads the buckets of its keys alone, and a
lookup one of them.

``vacuum()`` removes generations two compactions old that this run wrote, also
before maintenance was stopped and resumed; the generation before the current base
stays for readers that were planned before the last compaction.  Folders of earlier
runs are never deleted: ``superseded()`` names them for an operator.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorstate import fs
from sensorstate.functions.names import find_column, qcol
from sensorstate.operators.latest import PLACE_PREFIX, place_column

BATCH_PREFIX = "batch_id="
BASE_PREFIX = "base_upto="
SCHEMA_FILE = "_schema.json"
BUCKETS_FILE = "_buckets.json"
BUCKET = "key_bucket"

# Folders that this run wrote, by table path.
_WRITTEN: dict[str, set[str]] = {}


class TableNotReady(RuntimeError):
    """The table exists but no batch has been committed yet."""


class ChangeTable:
    """A keyed table with one row per key, stored as change batches."""

    def __init__(self, spark: SparkSession, path: str, key: str, schema: T.StructType | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = schema
        self.key = key
        if schema is not None:
            self.key = find_column(schema, key)
        self._buckets: int | None = None
        self._written = _WRITTEN.setdefault(self.path, set())

    # ------------------------------------------------------------------ layout

    def create(self, buckets: int = 1) -> "ChangeTable":
        """Make the folder and record the schema; the table then has no rows yet.

        ``buckets`` is how many parts of the key space its files are kept in.
        """
        if self._schema is None:
            raise ValueError("a schema is needed to create a table")
        fs.mkdirs(self.spark, self.path)
        fs.write_text(self.spark, f"{self.path}/{SCHEMA_FILE}", self._schema.json())
        fs.write_text(self.spark, f"{self.path}/{BUCKETS_FILE}", json.dumps(buckets))
        self._written.clear()
        self._buckets = buckets
        return self

    @property
    def buckets(self) -> int:
        if self._buckets is None:
            path = f"{self.path}/{BUCKETS_FILE}"
            self._buckets = json.loads(fs.read_text(self.spark, path)) if fs.exists(self.spark, path) else 1
        return self._buckets

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def _stored_schema(self, *more: T.StructField) -> T.StructType:
        """The table's columns and those that folder names give."""
        return T.StructType([*self.schema.fields, *more, *([T.StructField(BUCKET, T.IntegerType())] if self.buckets > 1 else [])])

    @property
    def schema(self) -> T.StructType:
        if self._schema is None:
            text = fs.read_text(self.spark, f"{self.path}/{SCHEMA_FILE}")
            self._schema = T.StructType.fromJson(json.loads(text))
            self.key = find_column(self._schema, self.key)
        return self._schema

    @property
    def has_places(self) -> bool:
        """Whether rows keep the place of every value (``latest_by_offset(with_places=True)``)."""
        return any(f.name.startswith(PLACE_PREFIX) for f in self.schema.fields)

    @property
    def columns(self) -> list[str]:
        """The key and the payload columns, without places."""
        return [f.name for f in self.schema.fields if not f.name.startswith(PLACE_PREFIX)]

    def exists(self) -> bool:
        return fs.exists(self.spark, f"{self.path}/{SCHEMA_FILE}")

    def _committed(self, prefix: str) -> list[int]:
        names = fs.dirs_with_file(self.spark, self.path, prefix, "_SUCCESS")
        return sorted(int(n[len(prefix):]) for n in names if n[len(prefix):].isdigit())

    def committed_batches(self) -> list[int]:
        return self._committed(BATCH_PREFIX)

    def current_base(self) -> int | None:
        bases = self._committed(BASE_PREFIX)
        return bases[-1] if bases else None

    def next_batch_id(self) -> int:
        ids = self.committed_batches()
        base = self.current_base()
        top = max([*ids, base if base is not None else -1], default=-1)
        return top + 1

    # ------------------------------------------------------------------ writes

    def write_changes(self, changes: DataFrame, batch_id: int) -> None:
        """Durably write the changed rows of one batch, replacing a previous attempt."""
        cols = [qcol(f.name) for f in self.schema.fields]
        name = f"{BATCH_PREFIX}{int(batch_id)}"
        self._written.add(name)
        rows = changes.select(*cols)
        if self.buckets == 1:
            rows.write.mode("overwrite").parquet(f"{self.path}/{name}")
        else:
            (rows.withColumn(BUCKET, self._bucket(qcol(self.key))).repartition(F.col(BUCKET))
             .write.mode("overwrite").partitionBy(BUCKET).parquet(f"{self.path}/{name}"))

    def compact(self) -> int:
        """Write a new base holding the whole current table; returns the batch it covers.

        Earlier generations stay in place, so lazy readers that still point at
        them keep working; readers pick up the new base once it is committed.
        """
        batches = self.committed_batches()
        base = self.current_base()
        upto = max([*batches, base if base is not None else -1])
        if upto < 0:
            raise TableNotReady(f"table {self.path} has no committed batch")
        if base == upto:
            return upto
        current = self._read_upto(upto)
        name = f"{BASE_PREFIX}{upto}"
        self._written.add(name)
        place, parts = [qcol(self.key)], []
        if self.buckets > 1:
            current = current.withColumn(BUCKET, self._bucket(qcol(self.key)))
            place, parts = [F.col(BUCKET), *place], [BUCKET]
        (current.repartitionByRange(*place)
         .sortWithinPartitions(*place)
         .write.mode("overwrite").partitionBy(*parts)
         .parquet(f"{self.path}/{name}"))
        return upto

    def superseded(self) -> list[str]:
        """Folders that no reader needs any more.

        With bases ``... < P < N`` (N current), readers planned before N may
        still use P and the batches after it, so only bases before P and
        batches up to P are listed.
        """
        bases = self._committed(BASE_PREFIX)
        if len(bases) < 2:
            return []
        return ([f"{BASE_PREFIX}{b}" for b in bases[:-2]]
                + [f"{BATCH_PREFIX}{b}" for b in self.committed_batches() if b <= bases[-2]])

    def vacuum(self) -> list[str]:
        """Delete the superseded folders that this run wrote; returns their names."""
        gone = [name for name in self.superseded() if name in self._written]
        for name in gone:
            fs.delete_owned(self.spark, f"{self.path}/{name}", owner=self.path)
            self._written.discard(name)
        return gone

    def merge(self, new_latest: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert per-key latest values of newer records; returns the rows written.

        ``new_latest`` has one row per key (a ``latest_by_offset`` result).  A
        column that is NULL there keeps the stored value.  When the table keeps
        places, a value replaces the stored one only if its place is later, so
        batches may be merged in any order; otherwise the new records must be
        newer than everything stored.  Only touched keys are rewritten, as one
        new change batch, and only the buckets of these keys are read.
        """
        bid = self.next_batch_id() if batch_id is None else batch_id
        payload = [c for c in self.columns if c != self.key]
        new = new_latest.alias("n")

        def n(c):
            return F.col(f"n.`{c}`")

        def o(c):
            return F.col(f"o.`{c}`")

        # At most one row for each bucket.
        touched = None if self.buckets == 1 else [
            r.b for r in new_latest.select(self._bucket(qcol(self.key)).alias("b")).distinct().collect()]
        old = self._read_upto(bid - 1, allow_empty=True, buckets=touched)
        if old is not None:
            joined = new.join(old.alias("o"), n(self.key) == o(self.key), "left")
            picked = []
            for c in payload:
                if self.has_places:
                    p = place_column(c)
                    later = n(p).isNotNull() & (o(p).isNull() | (n(p) > o(p)))
                    picked += [F.when(later, n(c)).otherwise(o(c)).alias(c),
                               F.when(later, n(p)).otherwise(o(p)).alias(p)]
                else:
                    picked.append(F.coalesce(n(c), o(c)).alias(c))
            merged = joined.select(n(self.key).alias(self.key), *picked)
        else:
            merged = new
        self.write_changes(merged, bid)
        return self.read_batch(bid)

    def audit(self, right: DataFrame) -> DataFrame:
        """The rows of ``right`` that the table lacks or holds with other values.

        ``right`` is the table as it should be, such as ``latest_by_offset`` over the whole log.
        Its rows come with ``missing`` and ``wrong_columns``, the columns that differ; for a
        missing row, those that are not NULL.  Two NULLs or two NaNs don't differ.
        """
        payload = [c for c in self.columns if c != self.key]
        joined = right.alias("r").join(self.read().alias("s"), F.col(f"r.`{self.key}`") == F.col(f"s.`{self.key}`"), "left")
        wrong = [F.when(~F.col(f"r.`{c}`").eqNullSafe(F.col(f"s.`{c}`")), F.lit(c)) for c in payload]
        missing = F.col(f"s.`{self.key}`").isNull()
        return (joined.select("r.*", missing.alias("missing"), F.array_compact(F.array(*wrong)).alias("wrong_columns"))
                .where(F.col("missing") | (F.size("wrong_columns") > 0)))

    def repair(self, right: DataFrame) -> DataFrame:
        """Replace what an ``audit`` finds, as one change batch, and return the audit's rows.

        Readers see the table before or after the repair.  A table that keeps places can be
        maintained further, if ``right`` has them too; one that a streaming aggregate keeps
        would get the aggregate's values again.
        """
        batch = self.next_batch_id()
        found = f"{self.path}/_audits/{batch}"
        self.audit(right).write.mode("overwrite").parquet(found)
        rows = self.spark.read.parquet(found)
        self.write_changes(rows, batch)
        return rows

    # ------------------------------------------------------------------ reads

    def read_batch(self, batch_id: int) -> DataFrame:
        path = f"{self.path}/{BATCH_PREFIX}{int(batch_id)}"
        if not fs.exists(self.spark, f"{path}/_SUCCESS"):
            raise TableNotReady(f"batch {batch_id} of {self.path} is not committed")
        return self.spark.read.schema(self._stored_schema()).parquet(path).drop(BUCKET)

    def changes(self) -> DataFrame:
        """Every committed change row with its ``batch_id``: the table's change feed."""
        ids = self.committed_batches()
        schema = self._stored_schema(T.StructField("batch_id", T.LongType()))
        if not ids:
            return self.spark.createDataFrame([], schema).select("batch_id", *[qcol(c) for c in self.columns])
        paths = [f"{self.path}/{BATCH_PREFIX}{i}" for i in ids]
        df = self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        return df.select(F.col("batch_id").cast("long").alias("batch_id"), *[qcol(c) for c in self.columns])

    def change_stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """The change rows as an unbounded stream, for consumers that follow the table.

        Each change file is delivered once, in commit order; rows carry their
        ``batch_id``, and ``(batch_id, key)`` identifies a change, so a batch
        written again after a failure can be told apart by consumers.
        Compacted bases are not part of the feed.
        """
        schema = self._stored_schema(T.StructField("batch_id", T.LongType()))
        reader = self.spark.readStream.schema(schema).option("basePath", self.path)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        return reader.parquet(f"{self.path}/{BATCH_PREFIX}*").select(*[qcol(c) for c in self.columns], "batch_id")

    def _read_upto(self, upto: int | None = None, allow_empty: bool = False,
                   buckets: list | None = None) -> DataFrame | None:
        """The table as of batch ``upto`` (all batches when None): the newest base at or
        before it plus the later batches up to it; of ``buckets`` alone if they are given."""
        bases = [b for b in self._committed(BASE_PREFIX) if upto is None or b <= upto]
        base = bases[-1] if bases else None
        batches = [b for b in self.committed_batches() if (base is None or b > base) and (upto is None or b <= upto)]
        if base is None and not batches:
            if allow_empty:
                return None
            raise TableNotReady(f"table {self.path} has no committed batch yet")
        cols = [qcol(f.name) for f in self.schema.fields]
        parts = []
        mine = F.lit(True) if buckets is None or self.buckets == 1 else F.col(BUCKET).isin(*buckets)
        if base is not None:
            base_df = self.spark.read.schema(self._stored_schema()).parquet(f"{self.path}/{BASE_PREFIX}{base}").where(mine)
            if not batches:
                return base_df.select(*cols)
            parts.append(base_df.select(*cols, F.lit(base).cast("long").alias("batch_id")))
        if batches:
            schema = self._stored_schema(T.StructField("batch_id", T.LongType()))
            paths = [f"{self.path}/{BATCH_PREFIX}{i}" for i in batches]
            parts.append(
                self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths).where(mine)
                .select(*cols, F.col("batch_id").cast("long"))
            )
        stacked = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
        if base is None and len(batches) == 1:
            return stacked.select(*cols)
        payload = [f.name for f in self.schema.fields if f.name != self.key]
        newest = F.max_by(F.struct(*[qcol(c) for c in payload]), F.col("batch_id")).alias("__row")
        return (stacked.groupBy(qcol(self.key)).agg(newest)
                .select(qcol(self.key), *[F.col("__row").getField(c).alias(c) for c in payload]))

    def read(self, with_places: bool = False) -> DataFrame:
        """The current table: one row per key (places only when asked for)."""
        out = self._read_upto(None)
        return out if with_places else out.select(*[qcol(c) for c in self.columns])

    def lookup(self, key_value: str) -> DataFrame:
        """All columns of one key's current row; empty when the key is unknown.

        The key is compared as a literal (no SQL text is built), and the equality
        reaches the Parquet scan as a pushed filter.
        """
        rows = self._read_upto(None, buckets=[self._bucket(F.lit(key_value))])
        return rows.where(qcol(self.key) == F.lit(key_value)).select(*[qcol(c) for c in self.columns])


def latest_columns(key: str, payload: Sequence[str], schema: T.StructType) -> T.StructType:
    """Schema of a latest table: the key, then the payload columns in order."""
    return T.StructType([schema[key], *[schema[c] for c in payload]])
