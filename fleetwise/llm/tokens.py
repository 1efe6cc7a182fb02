"""Token ids of whole texts, from a byte-level BPE vocabulary read by the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from collections.abc import Callable
from functools import lru_cache
from operator import attrgetter

from tokenizers import Tokenizer, pre_tokenizers

TOKENIZER_FILE = "byte_bpe_50k.json"
LONGEST = 100
_ID = attrgetter("id")

# The library's own pattern, written out for the characters below U+0250 and common typographic signs. Words with any
# other character (_OTHER) are left to the library.
_LETTERS, _NUMBERS, _WHITE = "A-Za-zªµºÀ-ÖØ-öø-ɏ", "0-9²³¹¼½¾", r"\t-\r \x85\xa0"
_OTHER = re.compile(r"[^\x00-\u024f\u2010-\u2027\u20ac]")
_PIECES = re.compile(rf" ?[{_LETTERS}]+|'(?:[stmd]|re|ve|ll)| ?[^{_WHITE}{_LETTERS}{_NUMBERS}]+| ?[{_NUMBERS}]+|"
                     rf"[{_WHITE}]+(?![^{_WHITE}])|[{_WHITE}]+")
# A single space between visible characters: nothing is ever joined across it.
SAFE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def tokenizer_path(path: str | None = None) -> str:
    """The vocabulary file: ``path`` itself, or the default file in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class _Remembered(dict):
    """Results of ``make`` by text; those of texts longer than ``LONGEST`` are not kept.

    When half of ``limit`` are new, those not asked for since the last time are forgotten.
    """

    def __init__(self, make: Callable[[str], bytes], limit: int):
        super().__init__()
        self._make, self._half, self._older = make, limit // 2, {}

    def __missing__(self, text: str) -> bytes:
        made = self._older.get(text)
        if made is None:
            made = self._make(text)
        if len(text) > LONGEST:
            return made
        if len(self) >= self._half:
            self._older = dict(self)
            self.clear()
        self[text] = made
        return made


def byte_symbols() -> dict[int, str]:
    """The visible character that stands for each byte in a byte-level vocabulary."""
    symbols = sorted(pre_tokenizers.ByteLevel.alphabet())
    own = {ord(c): c for c in symbols if ord(c) < 256}
    return own | dict(zip((b for b in range(256) if b not in own), symbols[len(own):]))


class TextEncoder:
    """Encodes whole texts, remembering the ids of frequent pieces.

    The library cuts a text into pieces -- a word with the space before it, a number, a run of signs or white
    space -- and never merges across their borders, so a text's ids are those of its pieces in a row. Words in
    scripts that are not cut here stay whole. Memory stays bounded: at most ``remembered`` short pieces are kept.
    """

    def __init__(self, path: str, remembered: int = 400_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._model, self._symbols = self._tokenizer.model, "".join(map(byte_symbols().get, range(256)))
        self._pieces = _Remembered(self._piece, remembered)

    def _piece(self, piece: str) -> bytes:
        if _OTHER.search(piece):
            ids = self._tokenizer.encode(piece, add_special_tokens=False).ids
        else:
            ids = map(_ID, self._model.tokenize(charmap_decode(piece.encode(), "strict", self._symbols)[0]))
        return array("I", ids).tobytes()

    def part(self, word: str) -> bytes:
        """The ids of a part of a text that begins at the text's start or with a safe space."""
        return b"".join(map(self._pieces.__getitem__, [word] if _OTHER.search(word) else _PIECES.findall(word)))

    def vocabulary(self) -> dict[int, str]:
        """The name of each id, in the visible characters that stand for its bytes."""
        return {token: name for name, token in self._tokenizer.get_vocab().items()}

    def __call__(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        if not _OTHER.search(text):
            return b"".join(map(self._pieces.__getitem__, _PIECES.findall(text)))
        first, *later = SAFE_SPACE.split(text)
        return self.part(first) + b"".join([self.part(" " + part) for part in later])


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> TextEncoder:
    """The encoder of this process, so that tasks that follow each other remember the same words."""
    return TextEncoder(path)
