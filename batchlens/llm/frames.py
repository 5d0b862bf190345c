"""Texts as compressed frames that can be read apart.

A text is cut every so many characters (code points) and each part becomes a
zstandard frame of its own. The running character counts tell which frames a
stretch of text lies in, so reading a stretch opens only those, and a new text
can be put together from frames without opening the ones it takes over whole.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate
from typing import NamedTuple

import zstandard

#: Characters in a frame.
FRAME_CHARS = 1 << 16


@cache
def _coders() -> tuple[zstandard.ZstdCompressor, zstandard.ZstdDecompressor]:
    return zstandard.ZstdCompressor(), zstandard.ZstdDecompressor()


class Frame(NamedTuple):
    """A part of a text: its characters and their compressed UTF-8."""

    chars: int
    data: bytes

    @classmethod
    def of(cls, text: str) -> Frame:
        return cls(len(text), _coders()[0].compress(text.encode()))

    def text(self) -> str:
        return _coders()[1].decompress(self.data).decode()


class FramedText:
    """A text held as frames, none of them empty."""

    def __init__(self, frames: Iterable[Frame]):
        self.frames = list(frames)
        self.starts = [0, *accumulate(f.chars for f in self.frames)]
        self._opened = (-1, "")

    @classmethod
    def of(cls, text: str, frame_chars: int = FRAME_CHARS) -> FramedText:
        return cls(Frame.of(text[i : i + frame_chars]) for i in range(0, len(text), frame_chars))

    def __len__(self) -> int:
        return self.starts[-1]

    def _text(self, i: int) -> str:
        if self._opened[0] != i:
            self._opened = i, self.frames[i].text()
        return self._opened[1]

    def _parts(self, start: int, stop: int) -> Iterator[tuple[int, int, int]]:
        """The frames between two places, and what of each lies between them."""
        i = bisect_right(self.starts, start) - 1
        while i < len(self.frames) and self.starts[i] < stop:
            yield i, max(start - self.starts[i], 0), min(stop - self.starts[i], self.frames[i].chars)
            i += 1

    def cut(self, start: int, stop: int) -> Iterator[Frame]:
        """Frames of the text between two places; only those cut through are opened."""
        for i, left, right in self._parts(start, stop):
            if right - left == self.frames[i].chars:
                yield self.frames[i]
            elif left < right:
                yield Frame.of(self._text(i)[left:right])

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[str]:
        """The text between two places, a frame at a time."""
        for i, left, right in self._parts(start, len(self) if stop is None else stop):
            yield self._text(i)[left:right]

    def find(self, mark: str, start: int = 0) -> int:
        """The first place of ``mark`` from ``start`` on, or -1; it may reach across frames."""
        rest = ""
        for part in self.read(start):
            part = rest + part
            if (found := part.find(mark)) >= 0:
                return start + found
            rest = part[max(0, len(part) - len(mark) + 1) :]
            start += len(part) - len(rest)
        return -1
