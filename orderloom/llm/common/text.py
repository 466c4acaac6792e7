"""Represent texts as code point arrays for vectorised word splitting and hashing."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.columns import ColumnOrName, column

BLOCK_CHARS = 1 << 18
_HASH_BASE = 0x9E3779B97F4A7C15
# There are no letters, digits or whitespace characters above this code point.
_MAX_CODE_POINT = 0x3FFFF


class CharClass(IntEnum):
    """Character classes. Values up to and including ``MARK`` are word characters."""

    LETTER = 0
    CAPITAL = 1
    MARK = 2
    DIGIT = 3
    STOP = 4
    PUNCTUATION = 5
    SYMBOL = 6
    SPACE = 7
    NEWLINE = 8


def sanitize_text(text: ColumnOrName) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with the empty string."""
    return F.coalesce(F.make_valid_utf8(column(text).cast("string")), F.lit(""))


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield Python strings lazily to avoid decoding the whole batch at once."""
    return (text.as_py() for text in texts)


def _classify_char(character: str) -> CharClass:
    category = unicodedata.category(character)
    if category in ("Lu", "Lt"):
        return CharClass.CAPITAL
    if category[0] in "LMN":
        return {"L": CharClass.LETTER, "M": CharClass.MARK, "N": CharClass.DIGIT}[
            category[0]
        ]
    if character.isspace():
        return CharClass.NEWLINE if character == "\n" else CharClass.SPACE
    if character in ".!?。！？":
        return CharClass.STOP
    return (
        CharClass.PUNCTUATION
        if character in ",;:'\"()-–—‘’“”«»、，"
        else CharClass.SYMBOL
    )


@cache
def _char_class_table() -> np.ndarray:
    return np.array(
        [_classify_char(chr(point)) for point in range(_MAX_CODE_POINT + 1)], np.uint8
    )


@cache
def _case_fold_table() -> np.ndarray:
    folded = np.full(_MAX_CODE_POINT + 1, ord(" "), np.uint32)
    word_points = np.flatnonzero(_char_class_table() <= CharClass.MARK)
    folded[word_points] = [ord(chr(point).lower()[0]) for point in word_points.tolist()]
    return folded


@cache
def _hash_powers(exponent: int) -> np.ndarray:
    return np.cumprod(
        np.full(BLOCK_CHARS + 2, pow(_HASH_BASE, exponent, 1 << 64), np.uint64)
    )


@dataclass(frozen=True)
class TextBlock:
    """Concatenated text sections, each surrounded by newlines. Most texts fit in one section."""

    points: np.ndarray
    section_starts: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(cls, sections: list[str], rows: list[int]) -> TextBlock:
        points = np.frombuffer(
            "\n".join(["", *sections, ""]).encode("utf-32-le"), "<u4"
        )
        starts = np.cumsum([1, *(len(section) + 1 for section in sections[:-1])])
        return cls(points, starts, np.array(rows))

    @cached_property
    def kinds(self) -> np.ndarray:
        return _char_class_table().take(self.points, mode="clip")

    def folded(self) -> TextBlock:
        """Return a copy with word characters lowercased and all others replaced by spaces."""
        return TextBlock(
            _case_fold_table().take(self.points, mode="clip"),
            self.section_starts,
            self.rows,
        )

    def section_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.section_starts, positions, side="right") - 1

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return self.rows[self.section_at(positions)]

    @cached_property
    def _prefix_hashes(self) -> np.ndarray:
        return np.cumsum(self.points * _hash_powers(1)[: len(self.points)])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a position-independent 64-bit polynomial hash of each character range."""
        prefixes = self._prefix_hashes
        sums = prefixes[ends - 1] - np.where(
            starts > 0, prefixes[starts - 1], np.uint64(0)
        )
        return (sums * _hash_powers(-1)[starts]).view(np.int64)


def find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values in ``mask``."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


@dataclass(frozen=True)
class TextRuns:
    """Prefix hashes for the words or lines of a text of any length, computed block by block."""

    sums: np.ndarray
    scales: np.ndarray

    @classmethod
    def of(cls, text: str, separator: CharClass) -> TextRuns:
        """Index the runs of characters whose class is less than ``separator``."""
        sums = []
        scales = []
        carry = np.uint64(0)
        in_run = False
        for start in range(0, len(text) + 1, BLOCK_CHARS):
            chunk = (text[start : start + BLOCK_CHARS] + "\n")[:BLOCK_CHARS]
            points = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
            mask = _char_class_table().take(points, mode="clip") < separator
            boundaries = np.flatnonzero(np.diff(mask, prepend=in_run))
            power, inverse_power = (
                np.uint64(pow(_HASH_BASE, n, 1 << 64)) for n in (start, -start)
            )
            prefixes = np.cumsum(
                np.append(carry, points * _hash_powers(1)[: len(points)] * power)
            )
            sums.append(prefixes[boundaries])
            scales.append(
                _hash_powers(-1)[boundaries[mask[boundaries]]] * inverse_power
            )
            carry, in_run = prefixes[-1], mask[-1]
        return cls(np.concatenate(sums), np.concatenate(scales))

    def hashes(self, length: int = 1) -> np.ndarray:
        """Hash each window of ``length`` consecutive runs, including the separators between them.

        Uses the same hash function as ``TextBlock.hashes``.
        """
        ends = self.sums[2 * length - 1 :: 2]
        return (
            (ends - self.sums[: 2 * len(ends) : 2]) * self.scales[: len(ends)]
        ).view(np.int64)


def _split_sections(text: str) -> Iterator[str]:
    start = 0
    while len(text) - start > BLOCK_CHARS:
        limit = start + BLOCK_CHARS
        last_space = max(
            text.rfind(space, start + BLOCK_CHARS // 2, limit) for space in "\n "
        )
        end = last_space + 1 if last_space >= 0 else limit
        yield text[start:end]
        start = end
    yield text[start:]


def iter_text_blocks(texts: pa.Array) -> Iterator[TextBlock]:
    """Yield a batch as bounded-size blocks, splitting long texts at whitespace where possible."""
    sections, rows, size = [], [], 0
    for row, text in enumerate(iter_strings(texts)):
        for section in _split_sections(text):
            if sections and size + len(section) > BLOCK_CHARS:
                yield TextBlock.of(sections, rows)
                sections, rows, size = [], [], 0
            sections.append(section)
            rows.append(row)
            size += len(section) + 1
    if sections:
        yield TextBlock.of(sections, rows)
