"""Vectorized 64-bit hashes of words, word sequences and character sequences.

All arithmetic is modulo 2**64 on numpy arrays.  The hashes depend on the text
alone, so they agree between workers and runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
_BLOCK = 2 ** 20
#: Stands for the end of a text among its words' hashes.
END = np.uint64(0)
#: Bytes of text that are split into words at a time.
PIECE_BYTES = 2 ** 24


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over the whole word (one to one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_known: dict[int, np.ndarray] = {}


def _powers(factor: np.uint64, n: int) -> np.ndarray:
    """The first ``n`` powers of ``factor``; short lists are kept."""
    known = _known.get(int(factor))
    if known is not None and len(known) >= n:
        return known[:n]
    steps = np.full(max(n, 2 ** 16), factor, np.uint64)
    steps[0] = 1
    powers = np.multiply.accumulate(steps)
    if len(powers) <= 2 ** 20:
        _known[int(factor)] = powers
    return powers[:n]


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _FACTOR)
_POWERS = _powers(_FACTOR, 2 ** 16)
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _blocks(data: bytes) -> Iterator[bytes]:
    """``data`` in parts of bounded size, cut at blanks."""
    start = 0
    while len(data) - start > _BLOCK:
        end = max(data.rfind(b" ", start, start + _BLOCK), data.rfind(b"\n", start, start + _BLOCK))
        if end <= start:
            found = [x for x in (data.find(b" ", start + _BLOCK), data.find(b"\n", start + _BLOCK)) if x > 0]
            end = min(found, default=len(data))
        yield data[start:end]
        start = end
    yield data[start:]


def word_hashes(data: bytes) -> np.ndarray:
    """A hash for each word, where words are parted by ASCII blanks."""
    parts = []
    for block in _blocks(data):
        codes = np.frombuffer(block, np.uint8)
        edge = np.diff(_BLANK[codes].astype(np.int8), prepend=1, append=1)
        starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
        if not len(starts):
            continue
        lengths = ends - starts
        firsts = np.cumsum(lengths) - lengths
        within = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
        letters = codes[within + np.repeat(starts, lengths)]
        terms = _BYTE[letters] * _POWERS[within & (len(_POWERS) - 1)]
        parts.append(mix(np.add.reduceat(terms, firsts) + lengths.astype(np.uint64)))
    return np.concatenate(parts) if parts else np.empty(0, np.uint64)


def sequence_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """A hash for each run of ``length`` consecutive items (none if too few)."""
    n = len(items) - length + 1
    if n < 1:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * _powers(_FACTOR, len(items)), out=sums[1:])
    return mix((sums[length:] - sums[:n]) * _powers(_INVERSE, n))


def token_streams(batches: Iterator[pa.RecordBatch], clean: Callable[[bytes], bytes]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rows in parts of about ``PIECE_BYTES`` of text, with the hashes of all their words.

    The text is the last column; ``clean`` changes it before it is split.  ``END``
    closes the words of each text, also of an empty or missing one.
    """
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).cast(pa.large_binary())
        start = 0
        while start < len(texts):
            data, size, stop = [], 0, start
            while stop < len(texts) and size < PIECE_BYTES:
                data.append(clean(texts[stop].as_py() or b""))
                size += len(data[-1])
                stop += 1
            mark = b"\0"
            while any(mark in text for text in data):
                mark += b"\0"
            tokens = word_hashes((b" " + mark + b" ").join([*data, b""]))
            tokens[tokens == word_hashes(mark)[0]] = END
            yield batch.slice(start, stop - start), tokens
            start = stop
