"""Scans with fixed schemas.

Every reader applies an explicit schema, so no input is inferred and column
pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from behaviorhour.schema import (
    CELL_SCHEMA,
    EXPORT_LINE_SCHEMA,
    LANDING_SCHEMA,
    RAW_SCHEMA,
    result_schema,
)


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    return spark.read.format(fmt).schema(schema).options(**options).load(path)


def read_raw(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Every stored row of a raw behavior table, all seven columns as text.

    ``fmt`` and ``options`` select any Spark file source; values pass through
    unchanged (nulls stay null and nothing is trimmed).
    """
    return _read(spark, path, RAW_SCHEMA, fmt, **options)


def read_raw_source(spark: SparkSession, source: str) -> DataFrame:
    """The raw behavior table given by catalog name or, with a slash in it, by path."""
    return read_raw(spark, source) if "/" in source else spark.table(source).select(*RAW_SCHEMA.fieldNames())


def key_range(raw: DataFrame, start: str | None = None, stop: str | None = None) -> DataFrame:
    """Rows whose row key is in ``[start, stop)``; either bound may be omitted.

    Keys compare as strings, byte by byte in UTF-8 order, never as numbers,
    so the bounds push down to the scan as plain string predicates.
    """
    key = F.col("rowkey")
    if start is not None:
        raw = raw.where(key >= F.lit(start))
    if stop is not None:
        raw = raw.where(key < F.lit(stop))
    return raw


def read_cells(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """A cell export: rowkey, family, qualifier, version and value bytes."""
    return _read(spark, path, CELL_SCHEMA, fmt, **options)


def read_landing(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Newly landed raw rows with ``arrived_at`` and ``batch_id``."""
    return _read(spark, path, LANDING_SCHEMA, fmt, **options)


def read_result_table(spark: SparkSession, path: str, id_column: str, fmt: str = "parquet") -> DataFrame:
    """An hourly result table keyed by ``id_column`` (``uid`` or ``aid``)."""
    return _read(spark, path, result_schema(id_column), fmt)


def read_export_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Lines of an earlier delimited export, one ``line`` per row.

    ``fmt="text"`` reads exported text files; a Parquet table of lines is
    read as it is.
    """
    if fmt == "text":
        return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return _read(spark, path, EXPORT_LINE_SCHEMA, fmt)

