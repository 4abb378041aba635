"""Tokenise whole texts by looking up repeated chunks.

Byte-level BPE splits a text into pieces before it merges anything, and no
piece reaches across a single space that stands between two other characters.
Such a space is therefore a safe cut: each chunk is encoded once, remembered,
and a text becomes a lookup per chunk.  Line feeds are cut off in the same way.  Texts
with runs of white space are cut only where no run touches the cut.
"""

from __future__ import annotations

import re
from collections.abc import Callable

WHITE_SPACE_RUN = re.compile(r"\s[ \n]")
LONE_SPACE = re.compile(r"(?<=\S)(?= \S)")


class ChunkCache:
    """Encode texts to little-endian unsigned 32-bit ids through a bounded memory of chunks.

    `encode_chunks` turns a list of chunks into one ids `bytes` each.  The memory
    forgets what the latest texts don't use when it holds more than `capacity`
    chunks, so it never grows with the corpus; forgetting costs time, never a
    different result.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], list[bytes]], capacity: int = 300_000):
        self.encode_chunks, self.capacity = encode_chunks, capacity
        self.whole: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}  # chunks that follow a space, or begin with a line feed

    def _learn(self, memory: dict[str, bytes], wanted: set[str], text_of: Callable[[str], str]) -> None:
        new = [c for c in wanted if c not in memory]
        memory.update(zip(new, self.encode_chunks([text_of(c) for c in new]), strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        cut: list[tuple[list[str], list[str]]] = []
        whole: set[str] = set()
        spaced: set[str] = set()
        for text in texts:
            if WHITE_SPACE_RUN.search(text):
                first, rest = LONE_SPACE.split(text), []
            else:
                chunks = text.replace("\n", " \n").split(" ")
                first, rest = chunks[:1], chunks[1:]
            whole.update(first)
            spaced.update(rest)
            cut.append((first, rest))
        if len(self.whole) + len(self.spaced) > self.capacity:
            self.whole = {c: self.whole[c] for c in whole if c in self.whole}
            self.spaced = {c: self.spaced[c] for c in spaced if c in self.spaced}
        self._learn(self.whole, whole, str)
        self._learn(self.spaced, spaced, lambda c: c if c[:1] == "\n" else " " + c)
        of_whole, of_spaced = self.whole.__getitem__, self.spaced.__getitem__
        return [b"".join(map(of_whole, first)) + b"".join(map(of_spaced, rest)) for first, rest in cut]


def slices(lengths: list[int], most: int) -> list[tuple[int, int]]:
    """Consecutive row ranges of about `most` characters each; a longer row has a range of its own."""
    out, start, held = [], 0, 0
    for i, n in enumerate(lengths):
        if held and held + n > most:
            out.append((start, i))
            start, held = i, 0
        held += n
    return [*out, (start, len(lengths))] if lengths else []
