"""The schema registry: registered Avro schemas by subject, version and id.

The registry is a table ``(schema_id, subject, version, schema_json, registered_at)``.
Checks over the whole registry run as Spark jobs; a sensor type only pulls the
versions of its own subject to the driver, which is a handful of schema texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class RegisteredSchema:
    schema_id: int
    subject: str
    version: int
    schema_json: str


class SchemaRegistry:
    """Read access to a registry table.

    A registry loaded from a ``path`` is read anew each time, so versions that are
    registered later are found.
    """

    def __init__(self, subjects: DataFrame, path: str | None = None):
        self._subjects = subjects
        self.path = path

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SchemaRegistry":
        return cls(spark.read.parquet(path), path)

    @property
    def df(self) -> DataFrame:
        # A DataFrame keeps the list of files it was made with.
        return self._subjects.sparkSession.read.parquet(self.path) if self.path else self._subjects

    def versions(self, subject: str) -> list[RegisteredSchema]:
        """All versions of one subject, oldest first."""
        rows = (self.df.where(F.col("subject") == F.lit(subject))
                .select("schema_id", "subject", "version", "schema_json")
                .collect())
        out = [RegisteredSchema(int(r.schema_id), r.subject, int(r.version), r.schema_json) for r in rows]
        return sorted(out, key=lambda s: s.version)

    def latest(self, subject: str) -> RegisteredSchema | None:
        """The highest version of a subject, or None when it has none."""
        found = self.versions(subject)
        return found[-1] if found else None

    def writer_schemas(self, subject: str) -> dict[int, str]:
        """schema_id -> schema text for every version of a subject."""
        return {s.schema_id: s.schema_json for s in self.versions(subject)}


_COLUMNS_TYPE = T.ArrayType(
    T.StructType([
        T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("data_type", T.StringType()),
    ])
)
