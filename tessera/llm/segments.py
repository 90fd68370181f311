r"""Exact tokenization that encodes each distinct word once per Python worker.

Byte-level and word-end BPE tokenizers split a text before merging. They never join a
character to the white space after it, nor a letter to a full stop or comma. So a text may
be cut at those places and its pieces encoded on their own: the ids, joined, are those of
the whole text. Words repeat, so remembering each piece's ids saves most of the merging.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable
from functools import lru_cache

from tokenizers import Tokenizer

WHITE = " \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACES = frozenset(c for c in map(chr, range(0x3001)) if re.match(f"[{WHITE}]", c))
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"
SEGMENT = re.compile(
    f"[{WHITE}]*(?:[{LETTERS}]+(?=[.,!?:;{WHITE}])|[^{WHITE}]+)|[{WHITE}]+")
PLAIN_WORD = re.compile(f" ?[{LETTERS}]+")

# Bounds on a worker's memory of encoded pieces (about 200 MB); they change its speed,
# never its result.
MAX_REMEMBERED = 500_000
MAX_REMEMBERED_CHARS = 48


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer (1 to 2 MB), read once on the driver and sent to tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Memo(dict):
    """Remembers what ``make`` gave for a key; the least recently made half is dropped when full."""

    def __init__(self, make: Callable[[str], bytes], size: int = MAX_REMEMBERED):
        super().__init__()
        self.make, self.size = make, size
        self.older: dict[str, bytes] = {}

    def __missing__(self, key: str) -> bytes:
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= MAX_REMEMBERED_CHARS:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class SpacedApart(Exception):
    """A space is followed by more white space, so single spaces are no safe cuts."""


class SegmentEncoder:
    """Encodes texts to ids as little-endian 32-bit integers.

    With ``plain``, the strings of special tokens inside a text are ordinary text. ``remembered``
    bounds the pieces and the words that it remembers.
    """

    def __init__(self, definition: str, plain: bool = False, remembered: int = MAX_REMEMBERED):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = plain
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        # A plain word can go straight to the merges, in the form the tokenizer gives it.
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        self.lower = normalizer is not None and normalizer.normalize_str("A") == "a"
        self.space = splitter.pre_tokenize_str(" a")[0][0][:-1]
        self.merge = self.tokenizer.model.tokenize
        self.letters = _byte_letters()
        self.pieces = Memo(self._piece, remembered)
        self.words = Memo(self._word, remembered)

    def _piece(self, piece: str) -> bytes:
        if PLAIN_WORD.fullmatch(piece):
            word = piece.lstrip(" ")
            prefix = self.space if len(word) < len(piece) else ""
            if self.lower:
                word = word.lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(self.letters)
            ids = array("I", [token.id for token in self.merge(prefix + word)])
        else:
            ids = array("I", self.tokenizer.encode(piece, add_special_tokens=False).ids)
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def _word(self, word: str) -> bytes:
        """Ids of a space and the ``word`` after it."""
        if not word or word[0] in SPACES:
            raise SpacedApart
        head, *rest = SEGMENT.findall(" " + word)
        if not rest:
            return self._piece(head)
        return self.words[head[1:]] + b"".join(map(self.pieces.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, equal to those the tokenizer gives for it at once."""
        first, *words = text.split(" ")
        try:
            rest = b"".join(map(self.words.__getitem__, words))
        except SpacedApart:
            first, rest = text, b""
        return b"".join(map(self.pieces.__getitem__, SEGMENT.findall(first))) + rest


@lru_cache(maxsize=2)
def segment_encoder(definition: str) -> SegmentEncoder:
    """One encoder per worker process and tokenizer, kept from task to task."""
    return SegmentEncoder(definition)
