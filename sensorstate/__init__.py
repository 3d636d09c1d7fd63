"""Latest state of every sensor in a fleet, kept by Spark.

For each sensor type the library reads an append-only log of readings, checks
its schema against the registry, replays the log from the earliest record and
keeps, with Structured Streaming, a durable table holding the newest value of
every column for every sensor.  The same aggregate runs in batch; sensors are
looked up by ID, and types are added and retired without touching raw readings.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# The Arrow-batched helpers (Avro decoding, schema checks) are shipped to the
# Python workers with the task, so executors need no separate install.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])

__version__ = "0.1.0"

from sensorstate.operators.latest import latest_by_offset, project_readings
from sensorstate.sources.logs import read_avro, read_log
from sensorstate.sources.registry import SchemaRegistry
from sensorstate.sources.topics import decode_records, decode_topic
from sensorstate.streaming.maintain import maintain
from sensorstate.streaming.table import ChangeTable, TableNotReady

__all__ = [
    "ChangeTable",
    "SchemaRegistry",
    "TableNotReady",
    "decode_records",
    "decode_topic",
    "latest_by_offset",
    "maintain",
    "project_readings",
    "read_avro",
    "read_log",
]
