"""Words of many whole texts at once, as byte positions and 64-bit hashes.

A word is a run of characters other than space and the control characters
9 to 13.  Texts arrive as Arrow batches; numpy works on their UTF-8 bytes
in slices of bounded size, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SLICE_BYTES = 3 << 20
_BLOCK = 1 << 19

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, count: int) -> np.ndarray:
    if len(_powers[kind]) < count:
        factors = np.full(max(count, _BLOCK + (1 << 16)), _MULTIPLIER if kind == "up" else _INVERSE)
        factors[0] = 1
        _powers[kind] = np.multiply.accumulate(factors)
    return _powers[kind][:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """The words of an Arrow array of texts; a null text has none.

    ``separators`` marks the bytes between words, and ``breaks`` may say
    where a word ends although none follows.  ``start[i]:end[i]`` are the bytes of word ``i`` in ``data``, and text
    ``t`` has the words ``first[t]`` to ``first[t + 1] - 1``.
    """

    def __init__(self, texts: pa.Array, lower: bool = True, breaks: Callable | None = None, separators: np.ndarray = SPACE):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
        size = int(offsets[-1] - offsets[0])
        raw = texts.buffers()[2]
        data = np.frombuffer(raw, np.uint8, size, int(offsets[0])) if size else np.zeros(0, np.uint8)
        self.raw = data
        self.data = LOWER[data] if lower else data
        self.offsets = offsets - offsets[0]
        inside = ~separators[data]
        after_break = np.ones(size + 1, bool)
        after_break[1:size] = ~inside[:-1] if size else True
        after_break[self.offsets] = True
        if breaks is not None and size:
            after_break[1:size] |= breaks(data)
        self.start = np.flatnonzero(inside & after_break[:size])
        before_break = after_break[1:].copy()
        before_break[: size - 1] |= ~inside[1:] if size else False
        self.end = np.flatnonzero(inside & before_break) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word: equal words have equal hashes in every process."""
        found = np.empty(len(self.start), np.uint64)
        done = 0
        while done < len(found):
            low = self.start[done]
            upto = max(done + 1, int(np.searchsorted(self.end, low + _BLOCK, "right")))
            codes = _BYTE_CODES[self.data[low : self.end[upto - 1]]]
            codes *= _power("up", len(codes))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes)))
            start = self.start[done:upto] - low
            found[done:upto] = mix((sums[self.end[done:upto] - low] - sums[start]) * _power("down", len(sums))[start])
            done = upto
        return found

    def text(self, word: int) -> str:
        return self.data[self.start[word] : self.end[word]].tobytes().decode("utf-8", "replace")


def text_slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most`` text bytes; a longer text is a slice of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    begin, held = 0, 0
    for row, size in enumerate(sizes):
        if held and held + size > most:
            yield batch.slice(begin, row - begin)
            begin, held = row, 0
        held += int(size)
    if len(sizes) > begin:
        yield batch.slice(begin)


def map_slices(rows: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str, column: str = "text", most: int = SLICE_BYTES) -> DataFrame:
    """Apply a function of Arrow batches to slices of bounded text size."""

    def run(batches):
        for batch in batches:
            for part in text_slices(batch, column, most):
                yield function(part)

    return rows.mapInArrow(run, schema)
