"""Action code cells.

A code cell holds a code, not a count: a publish is written as 0, a view as
1 and a comment as 2. A missing cell and the literal text ``null`` mean "no
action". Any other text must be an optional sign followed by ASCII digits
that fits a signed 32-bit integer; everything else is malformed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# What a well-formed code cell looks like: optional sign, ASCII digits, nothing else.
CODE_TEXT = r"\A[+-]?[0-9]+\z"

# The code that marks each action in its own cell.
PUBLISH_CODE = 0
VIEW_CODE = 1
COMMENT_CODE = 2

FLAG_CODES = {
    "is_publish": ("publish_code", PUBLISH_CODE),
    "is_view": ("view_code", VIEW_CODE),
    "is_comment": ("comment_code", COMMENT_CODE),
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _absent(cell: Column) -> Column:
    return cell.isNull() | (cell == F.lit("null"))


def code_value(cell) -> Column:
    """The integer in a well-formed code cell, else null.

    The pattern guard comes first because a bare cast would accept blanks
    around the number.
    """
    cell = _col(cell)
    return F.when(cell.rlike(CODE_TEXT), cell.try_cast("int"))


def code_flag(cell, code: int) -> Column:
    """1 when the cell holds ``code``, else 0 (absent and malformed cells give 0)."""
    return F.when(code_value(cell) == F.lit(code), F.lit(1)).otherwise(F.lit(0))


def code_malformed(cell) -> Column:
    """True when the cell is present, not the text ``null``, and not a valid code."""
    cell = _col(cell)
    return F.when(_absent(cell), F.lit(False)).otherwise(code_value(cell).isNull())


def any_code_malformed(*cells) -> Column:
    """True when at least one of the given code cells is malformed."""
    names = cells or ("publish_code", "view_code", "comment_code")
    out = None
    for c in names:
        e = code_malformed(c)
        out = e if out is None else (out | e)
    return out


def decoded_flags() -> dict:
    """The flag and malformed-code columns of a raw row, by output name."""
    cols = {name: code_flag(cell, code) for name, (cell, code) in FLAG_CODES.items()}
    cols["bad_code"] = any_code_malformed()
    return cols
