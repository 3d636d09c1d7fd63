"""Names: sensor-type names, column lookup ignoring case, and safe column references."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A sensor-type name becomes part of table and query names and of paths.
TYPE_NAME_PATTERN = r"[A-Za-z_][A-Za-z0-9_]*"
_TYPE_NAME = re.compile(TYPE_NAME_PATTERN)

DEFAULT_KEY = "sensorID"


def is_valid_type_name(name) -> bool:
    return isinstance(name, str) and _TYPE_NAME.fullmatch(name) is not None


def check_type_name(name: str) -> str:
    """Return the canonical (lower-case) form of a valid type name, else raise."""
    if not is_valid_type_name(name):
        raise ValueError(f"invalid sensor type name {name!r}: must match {TYPE_NAME_PATTERN}")
    return name.lower()


def qcol(name: str) -> Column:
    """Column reference for any field name, including dots, spaces and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def find_column(schema: T.StructType, name: str) -> str:
    """The one top-level field called ``name`` ignoring case; raises if none or several."""
    hits = [f.name for f in schema.fields if f.name.lower() == name.lower()]
    if not hits:
        raise KeyError(f"no column named {name!r} (ignoring case)")
    if len(hits) > 1:
        raise KeyError(f"several columns named {name!r} ignoring case: {hits}")
    return hits[0]
