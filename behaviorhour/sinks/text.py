"""0x01-delimited text exports of the hourly result tables.

A line holds the seven result columns joined by the byte 0x01, integers in
plain decimal and the hour unpadded, with no header, quoting or escaping;
files are UTF-8 with ``\\n`` line ends. This is the layout of a delimited
Hive text table, so an export can be loaded into one as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from behaviorhour.functions.codes import code_value
from behaviorhour.schema import COUNT_COLUMNS, result_schema

FIELD_SEPARATOR = "\x01"
# What a text table reads as a missing value.
NULL_FIELD = "\\N"
# Characters that an exported id may not contain, because they would break the line.
UNSAFE_ID = "[\\x01\\r\\n]"


class UnsafeExportError(ValueError):
    """An id holds a field separator or a line break and cannot be exported."""


def export_lines(rows: DataFrame, id_column: str) -> DataFrame:
    """The export line of every result row, as a single ``line`` column."""
    fields = [F.col(id_column)] + [F.col(c).cast("string") for c in COUNT_COLUMNS]
    fields += [F.col("day_time"), F.col("hour_time").cast("string")]
    return rows.select(F.concat_ws(FIELD_SEPARATOR, *fields).alias("line"))


def check_exportable(rows: DataFrame, id_column: str) -> None:
    """Raises when an id contains 0x01, ``\\r`` or ``\\n``; reads only the id column."""
    if not rows.where(F.col(id_column).rlike(UNSAFE_ID)).select(id_column).isEmpty():
        raise UnsafeExportError(
            f"a {id_column} contains 0x01 or a line break and cannot be exported"
        )


def write_lines(lines: DataFrame, path: str) -> None:
    """Writes the lines as UTF-8 text files, replacing the folder's earlier content."""
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of a folder of text files, without their ``\\n``."""
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


def _field(fields, i: int):
    raw = F.try_element_at(fields, F.lit(i))
    return F.when(raw == F.lit(NULL_FIELD), F.lit(None).cast("string")).otherwise(raw)


def load_lines(lines: DataFrame, id_column: str = "uid") -> DataFrame:
    """Result rows read from export lines the way a delimited text table reads them.

    The i-th 0x01-separated field fills the i-th column; missing fields are
    null and extra ones are ignored. ``\\N`` is null in any column. INT fields
    are null unless they are an optional sign and ASCII digits within range.
    Every line gives a row.
    """
    fields = F.split(F.col("line"), FIELD_SEPARATOR, -1)
    schema = result_schema(id_column)
    cols = []
    for i, f in enumerate(schema.fields, start=1):
        value = _field(fields, i)
        if f.dataType.simpleString() == "int":
            value = code_value(value)
        cols.append(value.alias(f.name))
    return lines.select(*cols)
