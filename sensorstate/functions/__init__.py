"""Scalar helpers: Avro schemas and bodies, names and column references."""
from sensorstate.functions.names import (
    DEFAULT_KEY,
    TYPE_NAME_PATTERN,
    check_type_name,
    find_column,
    is_valid_type_name,
    qcol,
)

__all__ = [
    "DEFAULT_KEY",
    "TYPE_NAME_PATTERN",
    "check_type_name",
    "find_column",
    "is_valid_type_name",
    "qcol",
]
