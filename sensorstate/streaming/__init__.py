"""Structured Streaming: continuous maintenance and the durable change-batch table."""

from sensorstate.streaming.maintain import maintain, start_query
from sensorstate.streaming.table import ChangeTable, TableNotReady

__all__ = ["ChangeTable", "TableNotReady", "maintain", "start_query"]
