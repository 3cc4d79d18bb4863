"""Cutting texts where every byte-level tokenizer cuts them too, and encoding each piece once.

The split patterns of byte-level vocabularies never join a character with a white-space run
after it. A text can therefore be cut before each such run without changing its tokens. The
units that arise (a word with the space before it) recur all the time, so a task encodes
each distinct unit once and looks the others up.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import Any

# The characters of \s in the split patterns: Unicode's White_Space property.
WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_UNIT = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
_BLANK = re.compile(rb"[\t-\r ]")
_CUT = re.compile(f"[^{WHITE}](?=[{WHITE}])")
# Between the blanks of a long run and its last one, which a word follows.
LAST_BLANK = re.compile(f"(?<=[{WHITE}]{{1000}})(?=[{WHITE}][^{WHITE}])")

BATCH_CHARS = 1 << 20  # text encoded together, and the longest piece of one text
KEPT_UNITS = 600_000  # units a task remembers; it starts anew beyond, which bounds its memory


def tokenizer_path(name: str, folder: str | None) -> str:
    """A vocabulary file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(text: str, size: int = BATCH_CHARS, before_cut: re.Pattern = _CUT) -> Iterator[str]:
    """``text`` in pieces of about ``size`` characters, cut only after matches of ``before_cut``."""
    start = 0
    while len(text) - start > size:
        cut = before_cut.search(text, start + size - 1)
        if not cut:
            break
        yield text[start : cut.end()]
        start = cut.end()
    yield text[start:] if start else text


def byte_pieces(raw: bytes, size: int = BATCH_CHARS) -> Iterator[bytes]:
    """``raw`` in pieces of about ``size`` bytes, cut only before an ASCII blank."""
    start = 0
    while len(raw) - start > size:
        cut = _BLANK.search(raw, start + size)
        if not cut:
            break
        yield raw[start : cut.start()]
        start = cut.start()
    yield raw[start:] if start else raw


def batches(
    texts: Iterable[str | None], size: int = BATCH_CHARS, before_cut: re.Pattern = _CUT
) -> Iterator[list[tuple[int, str]]]:
    """Groups of (row number, piece) with about ``size`` characters each; null reads as empty."""
    group, chars = [], 0
    for row, text in enumerate(texts):
        for piece in pieces(text or "", size, before_cut):
            group.append((row, piece))
            chars += len(piece)
            if chars >= size:
                yield group
                group, chars = [], 0
    if group:
        yield group


class UnitValues:
    """What ``encode`` returns for each unit, computed in batches and remembered.

    ``split`` cuts a text into units; one that cuts it further than the default finds fewer
    distinct units.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[Any]],
        keep: int = KEPT_UNITS,
        split: Callable[[str], list[str]] = _UNIT.findall,
    ):
        self._encode = encode
        self._keep = keep
        self._split = split
        self._known: dict[str, Any] = {}

    def of(self, texts: list[str]) -> Iterator[Iterator[Any]]:
        """For each text, the values of its units in order."""
        units = [self._split(text) for text in texts]
        if len(self._known) > self._keep:
            self._known.clear()
        new = list(set(chain.from_iterable(units)).difference(self._known))
        self._known.update(zip(new, self._encode(new)))
        return (map(self._known.__getitem__, found) for found in units)

    def by_row(self, texts: Iterable[str | None]) -> Iterator[tuple[int, Iterator[Any]]]:
        """(row number, values) for every piece of every text, in order."""
        for group in batches(texts):
            rows, parts = zip(*group)
            yield from zip(rows, self.of(list(parts)))
