"""Fixed schemas of the inputs and outputs.

Nothing is inferred: every reader applies one of these schemas, so a file
written by another tool cannot silently change a column's type.
"""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Raw rows, one per stored row of the behavior table, every value as text.
RAW_COLUMNS = [
    "rowkey",
    "uid",
    "publish_code",
    "view_code",
    "comment_code",
    "aid",
    "behavior_time",
]
RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS])

# The three action code cells of a raw row.
CODE_COLUMNS = ["publish_code", "view_code", "comment_code"]

# The six value columns that a delivery replaces (everything but the key).
VALUE_COLUMNS = RAW_COLUMNS[1:]

# Cell export of the wide-column store.
CELL_SCHEMA = StructType(
    [
        StructField("rowkey", StringType(), True),
        StructField("family", StringType(), True),
        StructField("qualifier", StringType(), True),
        StructField("version", LongType(), True),
        StructField("value", BinaryType(), True),
    ]
)

# Newly landed raw rows with their delivery metadata.
LANDING_COLUMNS = RAW_COLUMNS + ["arrived_at", "batch_id"]
LANDING_SCHEMA = StructType(
    RAW_SCHEMA.fields
    + [
        StructField("arrived_at", TimestampType(), True),
        StructField("batch_id", LongType(), True),
    ]
)

# Valid, decoded events that feed both rollups.
EVENT_COLUMNS = ["rowkey", "uid", "aid", "hour_key", "is_publish", "is_view", "is_comment"]

COUNT_COLUMNS = ["behavior_total", "behavior_publish", "behavior_view", "behavior_comment"]


def result_schema(id_column: str) -> StructType:
    """Schema of an hourly result table keyed by ``uid`` or ``aid``."""
    return StructType(
        [StructField(id_column, StringType(), True)]
        + [StructField(c, IntegerType(), True) for c in COUNT_COLUMNS]
        + [
            StructField("day_time", StringType(), True),
            StructField("hour_time", IntegerType(), True),
        ]
    )


USER_RESULT_SCHEMA = result_schema("uid")
ARTICLE_RESULT_SCHEMA = result_schema("aid")
USER_RESULT_COLUMNS = USER_RESULT_SCHEMA.fieldNames()
ARTICLE_RESULT_COLUMNS = ARTICLE_RESULT_SCHEMA.fieldNames()

# Both result tables stacked into one frame.
STACKED_COLUMNS = ["entity", "entity_id"] + COUNT_COLUMNS + ["day_time", "hour_time"]
STACKED_SCHEMA = StructType(
    [
        StructField("entity", StringType(), True),
        StructField("entity_id", StringType(), True),
    ]
    + USER_RESULT_SCHEMA.fields[1:]
)

EXPORT_LINE_SCHEMA = StructType([StructField("line", StringType(), True)])

__all__ = [
    "ARTICLE_RESULT_COLUMNS",
    "ARTICLE_RESULT_SCHEMA",
    "CELL_SCHEMA",
    "CODE_COLUMNS",
    "COUNT_COLUMNS",
    "EVENT_COLUMNS",
    "EXPORT_LINE_SCHEMA",
    "LANDING_COLUMNS",
    "LANDING_SCHEMA",
    "RAW_COLUMNS",
    "RAW_SCHEMA",
    "STACKED_COLUMNS",
    "STACKED_SCHEMA",
    "USER_RESULT_COLUMNS",
    "USER_RESULT_SCHEMA",
    "VALUE_COLUMNS",
    "result_schema",
]
