"""Numbering the rows of a table of any size in a given order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from behaviorhour.llm.staging import staged

#: Row numbers within a task lie below this bit of ``monotonically_increasing_id``, the task's number above it.
TASK_BIT = 33


def numbered(tasks: DataFrame, name: str = "place") -> DataFrame:
    """Write rows that lie in order task by task, and number them from 0 in a new column ``name``.

    Tasks number their own rows; only the number of rows of each task reaches
    the driver. The numbers are stored with the rows, so they never change.
    """
    rows = staged(tasks.withColumn(name, F.monotonically_increasing_id()), "numbered")
    task = F.shiftright(name, TASK_BIT)
    begin, starts = 0, []
    for part in rows.groupBy(task.alias("task")).count().orderBy("task").collect():
        starts.append((part["task"], begin))
        begin += part["count"]
    known = rows.sparkSession.createDataFrame(starts, "task long, begin long")
    place = F.col("begin") + F.col(name).bitwiseAND(F.lit((1 << TASK_BIT) - 1))
    return rows.join(F.broadcast(known), task == F.col("task")).withColumn(name, place).drop("task", "begin")


def in_order(df: DataFrame, *order: str, name: str = "place") -> DataFrame:
    """``df`` with each row's place, from 0, in the order of some columns (nulls first, texts bytewise).

    Equal rows take consecutive places. ``df`` is read twice, to choose the
    ranges of the tasks and to sort them.
    """
    return numbered(df.repartitionByRange(*order).sortWithinPartitions(*order), name)
