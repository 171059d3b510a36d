"""Full refreshes of both hourly result tables.

A refresh reads the raw rows once. One grouping-sets aggregation builds both
rollups with a single shuffle and stages them on shared storage, and counts
scanned rows and malformed codes with them. Both tables are written
from the staged rows, and only if no code was malformed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from behaviorhour.functions.codes import decoded_flags
from behaviorhour.functions.times import UTC, hour_key
from behaviorhour.operators.prepare import is_valid, with_computed
from behaviorhour.operators.rollups import (
    both_hourly_counts,
    split_stacked,
    stack_results,
    stacked_results,
)
from behaviorhour.schema import CODE_COLUMNS, result_schema
from behaviorhour.sinks.tables import ResultTable, ddl_type
from behaviorhour.sinks.text import (
    check_exportable,
    export_lines,
    load_lines,
    read_lines,
    write_lines,
)
from behaviorhour.sources.cells import cells_to_rows
from behaviorhour.sources.tables import key_range
from behaviorhour.workspace import staged


class MalformedCodeError(ValueError):
    """A scanned raw row holds a malformed action code cell."""


@dataclass(frozen=True)
class StagedRollups:
    """Both hourly rollups, stacked and staged, and what the scan behind them saw."""

    rows: DataFrame
    scanned_rows: int
    valid_rows: int

    def hour_keys(self) -> int:
        """Distinct hour keys of the scanned rows; all rejected rows share the key 0."""
        hours = self.rows.select("day_time", "hour_time").distinct().count()
        return hours + (self.scanned_rows > self.valid_rows)


def _scanned_events(raw: DataFrame, zone: str, after: int | None) -> DataFrame:
    """Every scanned row, decoded, with what the scan counts.

    Rows that no rollup takes have hour key 0, no ids and no flags: they end
    up in one group, which partial aggregation keeps small.
    """
    keyed = with_computed(raw, ["uid", "aid", *CODE_COLUMNS], {"hour_key": hour_key("behavior_time", zone)})
    valid = is_valid()
    taken = valid if after is None else valid & (F.col("hour_key") >= after)
    flags = decoded_flags()
    return keyed.select(
        F.when(taken, F.col("hour_key")).otherwise(F.lit(0).cast("bigint")).alias("hour_key"),
        F.when(taken, F.col("uid")).alias("uid"),
        F.when(taken, F.col("aid")).alias("aid"),
        *[F.when(taken, flags[name]).otherwise(F.lit(0)).alias(name) for name in ("is_publish", "is_view", "is_comment")],
        valid.cast("int").alias("valid_rows"),
        flags["bad_code"].cast("int").alias("bad_codes"),
    )


def stage_rollups(raw: DataFrame, zone: str = UTC, after: int | None = None, keep_key: bool = False) -> StagedRollups:
    """Scan the raw rows once and stage both rollups, of hours from ``after`` on if given.

    Raises when any scanned row, valid or not, has a malformed code cell. The
    figures come out of the rollups' own aggregation, so they are there
    whatever the rows hold; without any row, they are 0.
    """
    figures = ["rows", "valid_rows", "bad_codes"]
    counts = both_hourly_counts(_scanned_events(raw, zone, after), figures[1:])
    found = staged(stacked_results(counts, zone, ["hour_key", *figures]), "rollups")
    # Every scanned row is in exactly one user group.
    seen = found.where("entity = 'user'").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in figures]).first()
    if seen["bad_codes"]:
        raise MalformedCodeError("a scanned row holds a malformed action code; no result was written")
    rows = found.where("hour_key <> 0").drop(*figures, *([] if keep_key else ["hour_key"]))
    return StagedRollups(rows, seen["rows"], seen["valid_rows"])


def read_both(spark: SparkSession, users: ResultTable, articles: ResultTable) -> DataFrame:
    """Both result tables read back and stacked with ``entity`` and ``entity_id``."""
    return stack_results(users.read(spark), articles.read(spark))


def full_refresh(
    raw: DataFrame, users: ResultTable, articles: ResultTable, zone: str = UTC
) -> DataFrame:
    """Replaces both result tables with the rollups of ``raw``; returns them stacked.

    A malformed code cell in any scanned row fails the job before either
    table is touched. The per-user table is replaced first.
    """
    refresh_tables(raw, users, articles, zone)
    return read_both(raw.sparkSession, users, articles)


def refresh_tables(raw: DataFrame, users: ResultTable, articles: ResultTable, zone: str = UTC) -> StagedRollups:
    """Replace the content of both tables, users first, and report what was scanned.

    A table that does not exist yet is created. No earlier row survives.
    """
    spark = raw.sparkSession
    found = stage_rollups(raw, zone)
    user_rows, article_rows = split_stacked(found.rows)
    for table in (users, articles):
        if not table.exists(spark):
            table.create(spark)
    users.replace(user_rows)
    articles.replace(article_rows)
    return found


def full_refresh_from_cells(
    cells: DataFrame, users: ResultTable, articles: ResultTable, zone: str = UTC
) -> DataFrame:
    """A full refresh whose raw rows are rebuilt from the newest cell versions."""
    return full_refresh(cells_to_rows(cells), users, articles, zone)


def refresh_below_stop_key(
    raw: DataFrame,
    users: ResultTable,
    articles: ResultTable,
    stop: str | None,
    start: str | None = None,
    zone: str = UTC,
) -> DataFrame:
    """A full refresh over the row keys in ``[start, stop)`` only."""
    return full_refresh(key_range(raw, start, stop), users, articles, zone)


def export_hourly_text(
    raw: DataFrame, user_dir: str, article_dir: str, zone: str = UTC
) -> DataFrame:
    """Writes both rollups as delimited text, each replacing its folder's content.

    Malformed codes and ids that would break a line are checked on the
    staged rollups before either folder is touched. Returns the lines read
    back with ``entity``.
    """
    spark = raw.sparkSession
    user_rows, article_rows = split_stacked(stage_rollups(raw, zone).rows)
    check_exportable(user_rows, "uid")
    check_exportable(article_rows, "aid")
    write_lines(export_lines(user_rows, "uid"), user_dir)
    write_lines(export_lines(article_rows, "aid"), article_dir)
    return read_lines(spark, user_dir).select(F.lit("user").alias("entity"), "line").unionByName(
        read_lines(spark, article_dir).select(F.lit("article").alias("entity"), "line")
    )


def refresh_via_text_export(
    raw: DataFrame,
    user_dir: str,
    article_dir: str,
    users: ResultTable,
    articles: ResultTable,
    zone: str = UTC,
) -> DataFrame:
    """Exports both rollups as text, then recreates and loads each table from its export.

    Users first. All checks run before any export or table is touched.
    """
    spark = raw.sparkSession
    export_hourly_text(raw, user_dir, article_dir, zone)
    for table, folder in ((users, user_dir), (articles, article_dir)):
        table.create(spark)
        table.replace(load_lines(read_lines(spark, folder), table.id_column))
    return read_both(spark, users, articles)


def export_text(rows: DataFrame, id_column: str, folder: str) -> DataFrame:
    """Writes one rollup as delimited text into ``folder``, replacing what it held.

    Ids that would break a line raise before the folder is touched. Returns
    the lines read back.
    """
    check_exportable(rows, id_column)
    write_lines(export_lines(rows, id_column), folder)
    return read_lines(rows.sparkSession, folder)


def recreate_table(rows: DataFrame, table: ResultTable) -> DataFrame:
    """Drops and recreates ``table`` with the fixed schema, fills it and reads it back."""
    spark = rows.sparkSession
    table.create(spark)
    table.replace(rows)
    return table.read(spark)


def load_text_into_table(lines: DataFrame, table: ResultTable) -> DataFrame:
    """Creates ``table`` and bulk-loads delimited export lines into it, rejecting none."""
    spark = lines.sparkSession
    table.create(spark)
    table.replace(load_lines(lines, table.id_column))
    return table.read(spark)


HIVE_TEXT_DDL = (
    "CREATE TABLE {name} ({columns}) ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\001' "
    "LINES TERMINATED BY '\\n' STORED AS TEXTFILE"
)


def hive_text_refresh(
    raw: DataFrame,
    user_dir: str,
    article_dir: str,
    user_table: str,
    article_table: str,
    zone: str = UTC,
) -> DataFrame:
    """Replaces both result tables as 0x01-delimited Hive text tables loaded from the exports.

    Needs a session with Hive support and a shared metastore. Users first:
    each table is dropped, created as a text table and loaded with
    ``LOAD DATA INPATH``, which moves the export files into the table.
    """
    spark = raw.sparkSession
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") != "hive":
        raise RuntimeError("Hive text tables need a session built with enableHiveSupport()")
    export_hourly_text(raw, user_dir, article_dir, zone)
    for name, folder, id_column in ((user_table, user_dir, "uid"), (article_table, article_dir, "aid")):
        columns = ", ".join(f"`{f.name}` {ddl_type(f.dataType)}" for f in result_schema(id_column).fields)
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        spark.sql(HIVE_TEXT_DDL.format(name=name, columns=columns))
        spark.sql(f"LOAD DATA INPATH '{folder}' OVERWRITE INTO TABLE {name}")
    return stack_results(spark.table(user_table), spark.table(article_table))
