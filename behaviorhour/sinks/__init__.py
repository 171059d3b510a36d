"""Writers: hour-partitioned result tables and 0x01-delimited text exports."""
from behaviorhour.sinks.text import export_lines, load_lines, read_lines, write_lines

__all__ = ["export_lines", "load_lines", "read_lines", "write_lines"]
