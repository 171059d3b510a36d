"""Column expressions for decoding, time handling and text lines.

Each function returns a :class:`pyspark.sql.Column` built only from Spark's
built-in functions, so it runs inside whole-stage code generation.
"""

from behaviorhour.functions.codes import code_flag, code_malformed, code_value, decoded_flags
from behaviorhour.functions.times import (
    event_seconds,
    event_time,
    hour_key,
    hour_labels,
    wall_seconds,
)

__all__ = [
    "code_flag",
    "code_malformed",
    "code_value",
    "decoded_flags",
    "event_seconds",
    "event_time",
    "hour_key",
    "hour_labels",
    "wall_seconds",
]
