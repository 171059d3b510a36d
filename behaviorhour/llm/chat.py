"""Chat conversations as marked text with a loss mask, and back."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

ESCAPE = "\\"
START = "start"


@dataclass(frozen=True)
class Turn:
    """The marks around a role's text, and whether a model is trained on the text."""

    opening: str
    closing: str
    loss: bool = False


@dataclass(frozen=True)
class Template:
    """How turns are written and in which order they may come.

    ``turns`` has the marks of each role. Another role is written with its
    name between ``other`` marks. ``follows`` is a finite-state machine: its
    states are the role before, or ``start``, each with the roles allowed
    next; ``last`` has the states in which a conversation may end.
    """

    turns: Mapping[str, Turn] = field(default_factory=lambda: {
        "system": Turn("<<SYS>>", "<</SYS>>"),
        "user": Turn("[INST]", "[/INST]"),
        "assistant": Turn("<s>", "</s>", loss=True),
    })
    other: tuple[str, str, str] = ("[ROLE]", "[SAYS]", "[/ROLE]")
    follows: Mapping[str, tuple[str, ...]] = field(default_factory=lambda: {
        START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })
    last: tuple[str, ...] = ("assistant",)

    @property
    def marks(self) -> list[str]:
        return [*self.other, *(mark for turn in self.turns.values() for mark in (turn.opening, turn.closing))]


def _any_mark(template: Template) -> str:
    return "|".join(re.sub(r"([^\w\s])", r"\\\1", mark) for mark in template.marks)


def escaped(text: Column, template: Template) -> Column:
    """``text`` with every escape sign doubled and every mark broken behind its first character."""
    doubled = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE * 2))
    return F.regexp_replace(doubled, f"(?=(?:{_any_mark(template)}))(.)", r"$1\\")


def unescaped(text: str) -> str:
    """Undo ``escaped``."""
    return re.sub(r"\\(\\?)", r"\1", text)


def format_conversations(
    turns: DataFrame, template: Template, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Write each turn as text segments with loss flags.

    Returns one row per turn, the turns of a conversation together and in
    order: the conversation's key, ``place`` (from 1), ``segments`` (each with
    ``text`` and ``loss``) and ``in_order`` (whether the template allows this
    role here). The segments of a conversation, joined, are its text.

    A null text or role counts as empty. Turns with equal numbers are ordered
    by role and text. A null key is a conversation of its own. Conversations
    with turns out of order are written all the same.
    """
    rows = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"), F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    before = F.coalesce(F.lag("role").over(order), F.lit(START))
    allowed = F.lit(False)
    for state, roles in template.follows.items():
        allowed |= (before == state) & F.col("role").isin(*roles)

    def segment(part: Column | str, loss: bool = False) -> Column:
        return F.struct((F.lit(part) if isinstance(part, str) else part).alias("text"), F.lit(loss).alias("loss"))

    said = escaped(F.col("text"), template)
    opening, says, closing = template.other
    segments = F.array(segment(opening), segment(escaped(F.col("role"), template)), segment(says), segment(said), segment(closing))
    for name, marks in template.turns.items():
        known = F.array(segment(marks.opening), segment(said, marks.loss), segment(marks.closing))
        segments = F.when(F.col("role") == name, known).otherwise(segments)
    return rows.withColumns({"place": F.row_number().over(order), "in_order": allowed}).select(
        F.col("conversation").alias(conversation), "place", segments.alias("segments"), "in_order"
    )


class _Reader:
    """Reads one conversation from its text, which arrives piece by piece."""

    def __init__(self, template: Template):
        opening, says, self.closing = template.other
        openings = "|".join(re.escape(turn.opening) for turn in template.turns.values())
        self.opening = re.compile(rf"(?s)(?P<known>{openings})|{re.escape(opening)}(?P<name>.*?){re.escape(says)}")
        self.known = {turn.opening: (role, turn.closing) for role, turn in template.turns.items()}
        self.last = template.last
        self.begin(None)

    def begin(self, key) -> None:
        self.key, self.role, self.rest = key, START, ""
        self.turns = self.characters = self.loss_characters = 0
        self.in_order = True
        self.said, self.learnt = hashlib.sha256(), hashlib.sha256()

    def read(self, segments: list[dict], in_order: bool) -> None:
        """Take in more text, and read the turns that it completes."""
        written = "".join(segment["text"] for segment in segments)
        learnt = "".join(unescaped(segment["text"]) for segment in segments if segment["loss"])
        self.learnt.update(learnt.encode())
        self.characters += len(written)
        self.loss_characters += len(learnt)
        self.in_order &= in_order
        self.rest += written
        at = 0
        while found := self.opening.match(self.rest, at):
            role, closing = self.known[found["known"]] if found["known"] else (unescaped(found["name"]), self.closing)
            # Marks inside texts are broken, so the next closing mark ends the turn.
            end = self.rest.find(closing, found.end())
            if end < 0:
                break
            self.role = role
            self.said.update(f"{role}\n{unescaped(self.rest[found.end() : end])}\n".encode())
            self.turns += 1
            at = end + len(closing)
        self.rest = self.rest[at:]

    def summary(self) -> tuple:
        if self.rest:
            raise ValueError(f"conversation {self.key}: {len(self.rest)} characters at the end are no turn of the template")
        return (self.key, self.turns, self.said.hexdigest(), self.loss_characters, self.learnt.hexdigest(),
                self.characters, self.in_order and self.role in self.last)


def _read(batches: Iterator[pa.RecordBatch], template: Template, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    reader, begun = _Reader(template), False
    for batch in batches:
        done = []
        for key, segments, in_order in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if not begun or reader.key != key:
                if begun:
                    done.append(reader.summary())
                reader.begin(key)
                begun = True
            reader.read(segments, in_order)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
    if begun:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, reader.summary()))], schema)


def read_back(formatted: DataFrame, template: Template, conversation: str = "conv_id") -> DataFrame:
    """Read the turns and the loss mask of each conversation from its formatted text.

    Returns one row per conversation: its key, ``n_turns``, ``turns_sha256``
    (role and text of each turn, each followed by a line feed),
    ``loss_chars`` and ``loss_sha256`` (the text under the loss mask, without
    escapes), ``formatted_chars`` and ``valid_order`` (whether the template's
    machine accepts the roles).

    Turns are found by their marks in the joined text, however it is dealt over
    rows; text that is no turn raises ``ValueError``. The text streams through
    in order, so a conversation of any length takes the memory of a few turns.
    An empty table gives no rows.
    """
    kind = formatted.schema[conversation].dataType
    in_turn = formatted.repartition(conversation).sortWithinPartitions(conversation, "place")
    schema = pa.schema([
        (conversation, to_arrow_type(kind)), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("valid_order", pa.bool_()),
    ])
    return in_turn.select(conversation, "segments", "in_order").mapInArrow(
        lambda batches: _read(batches, template, schema),
        f"`{conversation}` {kind.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long, valid_order boolean",
    )
