"""Vectorised 64-bit hashes of the words of many texts.

Texts are handled as UTF-8 bytes. A word's hash is a polynomial over its
bytes modulo 2^64, taken from prefix sums, so a whole window of text is hashed
in a few array operations, and any prefix of a word costs one more lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_WHITE_SPACE = b" \t\n\v\f\r"


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def multipliers(n: int, seed: int = 0) -> np.ndarray:
    """``n`` fixed odd 64-bit factors."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed << 20)) | np.uint64(1)


def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


def text_chunks(texts: pa.Array, size: int = 2 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column of strings into runs of whole texts of about ``size`` bytes.

    Yields the first row's position, the bytes, and the texts' offsets in them
    (one more than there are texts). Each text ends in an added line feed; a
    null text is only that line feed.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    kind = pa.large_binary()
    joined = pc.binary_join_element_wise(
        pc.fill_null(texts.cast(kind), pa.scalar(b"", kind)), pa.scalar(b"", kind), pa.scalar(b"\n", kind))
    if not len(joined):
        return
    offsets = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)
    row = 0
    while row < len(joined):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


class WordHasher:
    """Finds and hashes words: longest runs of bytes that are no separators.

    ``fold`` maps bytes that count as equal to one byte (for example A-Z to a-z).
    """

    def __init__(self, separators: bytes = _WHITE_SPACE, fold: bytes = bytes(range(256))):
        self.word_byte = np.ones(256, bool)
        self.word_byte[list(separators)] = False
        self.codes = multipliers(256, seed=1)[np.frombuffer(fold, np.uint8)]
        self._sized(WINDOW + 1)

    def _sized(self, n: int) -> None:
        self.powers = _powers(_BASE, n)
        self.inverses = _powers(pow(_BASE, -1, 1 << 64), n)

    def __call__(self, data: np.ndarray, prefixes: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and their hashes.

        ``data`` must end in a separator. With ``prefixes``, the hashes have one
        column for each of these lengths in bytes and a last one for the whole word.
        Windows end at separators; one grows only to hold a longer word.
        """
        starts, ends, hashes, at = [], [], [], 0
        while at < len(data):
            stop = min(at + WINDOW, len(data))
            while stop < len(data) and self.word_byte[data[stop - 1]]:
                gaps = np.flatnonzero(~self.word_byte[data[at:stop]])
                if len(gaps):
                    stop = at + int(gaps[-1]) + 1
                else:
                    stop = min(at + 2 * (stop - at), len(data))
            s, e, h = self._window(data[at:stop], prefixes)
            starts.append(s + at)
            ends.append(e + at)
            hashes.append(h)
            at = stop
        if not starts:
            none = np.zeros(0, np.int64)
            return none, none, np.zeros((0, len(prefixes) + 1) if prefixes else 0, np.uint64)
        return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)

    def _window(self, data: np.ndarray, prefixes: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n = len(data)
        if n >= len(self.powers):
            self._sized(2 * n)
        inside = np.zeros(n + 2, bool)
        inside[1:-1] = self.word_byte[data]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.codes[data] * self.powers[:n], out=sums[1:])
        before, unshift = sums[starts], self.inverses[starts]
        whole = mix((sums[ends] - before) * unshift)
        if not prefixes:
            return starts, ends, whole
        columns = [mix((sums[np.minimum(starts + k, ends)] - before) * unshift + np.uint64(k)) for k in prefixes]
        return starts, ends, np.stack([*columns, whole], axis=1)


def ascii_lower() -> bytes:
    """A fold of A-Z to a-z that leaves every other byte alone."""
    return bytes(range(256)).lower()
