"""Raw rows from a cell export of the wide-column store.

Each raw column is one (family, qualifier) cell. Its value is the cell at
the greatest version, decoded as UTF-8 with invalid bytes replaced; a
missing cell is null. Cells of other families or qualifiers are ignored but
still make their row key appear.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from behaviorhour.schema import RAW_COLUMNS

# The cells that the raw row is made of: output column, family, qualifier.
READER_CELLS = [
    ("uid", "Uid", ""),
    ("publish_code", "Behavior", "publish"),
    ("view_code", "Behavior", "view"),
    ("comment_code", "Behavior", "comment"),
    ("aid", "Aid", ""),
    ("behavior_time", "BehaviorTime", ""),
]


def cell_is(family: str, qualifier: str):
    """Predicate for one (family, qualifier) pair, matched exactly."""
    return (F.col("family") == F.lit(family)) & (F.col("qualifier") == F.lit(qualifier))


def decode_value(value) -> "F.Column":
    """Cell bytes as UTF-8 text, each invalid sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value)


def is_reader_cell():
    """True for cells that one of the raw columns is read from."""
    out = None
    for _, family, qualifier in READER_CELLS:
        e = cell_is(family, qualifier)
        out = e if out is None else (out | e)
    return out


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """One raw row per distinct row key, newest cell version per column.

    A single hash aggregation by row key with one ``max_by`` per column; the
    partial aggregation combines a row's cells before the shuffle, and byte
    identical repeats of a cell cannot change the result.
    """
    picks = []
    for name, family, qualifier in READER_CELLS:
        match = cell_is(family, qualifier)
        picks.append(
            F.max_by(F.when(match, F.col("value")), F.when(match, F.col("version"))).alias(name)
        )
    rows = cells.groupBy("rowkey").agg(*picks)
    return rows.select(
        "rowkey", *[decode_value(F.col(name)).alias(name) for name in RAW_COLUMNS[1:]]
    )
