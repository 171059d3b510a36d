"""Token ids of whole texts, with words encoded once per Python worker."""

from __future__ import annotations

import os
from array import array
from functools import cache

from tokenizers import Tokenizer

#: Words that a worker remembers before it forgets those it has not met since.
REMEMBERED = 700_000


class WordEncoder(dict):
    """Encodes texts with a lower-casing tokenizer whose tokens never span white space.

    A text's ids are the ids of its words in order, so each distinct word is
    encoded once; the encoder is the table of the words it has met. Lower-casing A-Z
    first is harmless, unless that would make a control token of plain text. A word of ASCII letters is one unit for the
    tokenizer and goes straight to its model. A full stop or comma behind a
    letter is a token of its own.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.controls = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.older: dict[bytes, bytes] = {}
        self.stops = {mark: self._whole(mark) for mark in (b".", b",")}

    def encode(self, text: bytes) -> bytes:
        """The ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        if len(self) > REMEMBERED:
            self.older = dict(self)
            self.clear()
        lower = text.lower()
        words = text if any(control in lower for control in self.controls) else lower
        return b"".join(map(self.__getitem__, words.split()))

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            stop = self.stops.get(word[-1:], b"")
            stem = word[:-1] if stop else word
            if stem.isalpha():
                ids = array("I", [token.id for token in self.model.tokenize(stem.lower().decode())]).tobytes() + stop
            else:
                ids = self._whole(word)
        self[word] = ids
        return ids

    def _whole(self, text: bytes) -> bytes:
        return array("I", self.tokenizer.encode(text.decode(), add_special_tokens=False).ids).tobytes()


@cache
def word_encoder(path: str) -> WordEncoder:
    """The worker's own encoder for a tokenizer file."""
    return WordEncoder(path)
