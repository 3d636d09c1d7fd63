"""Sensor logs as batch or streaming DataFrames.

A log is an append-only folder of files (a connector's dump of a topic, or a log
written by ``append_readings``).  Its schema is read once, from the file
footers, when a sensor type is registered, and then declared on the stream, so
no file is ever inferred on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sensorstate import fs


def _split_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file path streams as its folder filtered to that file name."""
    path = path.rstrip("/")
    if fs.is_file(spark, path):
        folder, _, name = path.rpartition("/")
        return folder, name
    return path, None


def log_schema(spark: SparkSession, path: str, fmt: str = "parquet") -> T.StructType:
    """The log's schema, resolved once: the columns of all its files, older and newer."""
    return spark.read.format(_format(spark, fmt)).option("mergeSchema", True).load(path).schema


def read_log(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    streaming: bool = False,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Read a log; ``streaming=True`` gives an unbounded DataFrame from the earliest file.

    A stream needs a declared schema; when none is given it is resolved once from
    the files present now (and stays fixed for the life of the query).  Files
    that arrive later are read once each, in arrival order.  ``max_files_per_trigger`` or else
    ``max_bytes_per_trigger`` bounds a micro-batch, which always takes one file at least.
    """
    fmt = _format(spark, fmt)
    opts = dict(options or {})
    if not streaming:
        reader = spark.read.format(fmt).options(**opts)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(path)
    if schema is None:
        schema = log_schema(spark, path, fmt)
    folder, name = _split_file(spark, path)
    if name is not None:
        opts["pathGlobFilter"] = name
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    elif max_bytes_per_trigger:
        opts["maxBytesPerTrigger"] = str(max_bytes_per_trigger)
    return spark.readStream.format(fmt).schema(schema).options(**opts).load(folder)


# Spark's Avro file format; the short name needs the spark-avro package to be
# registered, the class name works wherever the format's classes are present.
AVRO_FORMATS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def _format(spark: SparkSession, fmt: str) -> str:
    if fmt != "avro":
        return fmt
    return avro_format(spark)


def avro_format(spark: SparkSession) -> str:
    """The Avro format name this session can use."""
    jvm = spark.sparkContext._jvm
    for name in AVRO_FORMATS:
        try:
            jvm.org.apache.spark.sql.execution.datasources.DataSource.lookupDataSource(
                name, spark._jsparkSession.sessionState().conf()
            )
            return name
        except Exception:
            continue
    raise RuntimeError("no Avro data source is available in this session")


def read_avro(
    spark: SparkSession,
    path: str,
    avro_schema: str | None = None,
    streaming: bool = False,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read Avro files; the caller lists no columns.

    The schema comes from the file headers, or from ``avro_schema`` (Avro JSON,
    e.g. the registry's latest version) when given, which also resolves older
    files to the newer schema.
    """
    opts = {"avroSchema": avro_schema} if avro_schema else {}
    if streaming and schema is None:
        schema = spark.read.format(avro_format(spark)).options(**opts).load(path).schema
    return read_log(spark, path, schema=schema, streaming=streaming, fmt="avro", options=opts)


def write_avro(df: DataFrame, path: str, mode: str = "append", partition_by: tuple[str, ...] = ()) -> None:
    """Write a DataFrame as Avro files."""
    writer = df.write.format(avro_format(df.sparkSession)).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
