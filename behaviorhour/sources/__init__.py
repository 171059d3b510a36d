"""Readers of the raw behavior table, its cell export, the landing area,
the result tables and earlier text exports."""

from behaviorhour.sources.cells import READER_CELLS, cells_to_rows
from behaviorhour.sources.tables import (
    key_range,
    read_cells,
    read_export_lines,
    read_landing,
    read_raw,
    read_raw_source,
    read_result_table,
    table_path,
)

__all__ = [
    "READER_CELLS",
    "cells_to_rows",
    "key_range",
    "read_cells",
    "read_export_lines",
    "read_landing",
    "read_raw",
    "read_raw_source",
    "read_result_table",
    "table_path",
]
