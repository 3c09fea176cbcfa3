"""Passages that repeat the same words over and over, found exactly in texts of any length.

A *run* of period p is a longest stretch in which every word equals the one p
words later.  A run that holds at least four periods covers four neighbouring
multiples of p, so for every p only those places of a harmonic grid are looked
at: n/1 + n/2 + n/3 ... comparisons for n words.  Where four such words are
equal, the run's ends follow from two questions: how many words from here and
from p words later are the same, forwards and backwards?

``CommonWords`` answers them in constant time.  It sorts only the suffixes that
start in a difference cover: four places of every thirteen, chosen so that any
two positions reach covered ones after the same number of steps.  Fewer than thirteen words
are compared directly until then, the shortest common part between two
neighbours in the sorted order says how many whole blocks follow, and fewer
than thirteen words are compared after them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.words import Words, map_slices, mix

LEAST_PERIODS, LEAST_WORDS = 4, 6

_BLOCK = 13
# Every difference modulo 13 occurs between two of these.
_COVER = np.array([0, 1, 3, 9])
_GRID_CHUNK = 1 << 20


def _steps_to_cover() -> np.ndarray:
    """For two positions modulo 13, how many steps bring both into the cover."""
    steps = np.zeros((_BLOCK, _BLOCK), np.int64)
    for i in range(_BLOCK):
        for j in range(_BLOCK):
            steps[i, j] = next(s for s in range(_BLOCK) if (i + s) % _BLOCK in _COVER and (j + s) % _BLOCK in _COVER)
    return steps


_STEPS = _steps_to_cover()


class CommonWords:
    """How many words from two places on are the same; the last word must occur nowhere else."""

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate((words, np.zeros(_BLOCK, words.dtype)))
        size = len(words)
        chains = [np.arange(start, size, _BLOCK) for start in _COVER]
        self.chain = np.full(_BLOCK, -1)
        self.chain[_COVER] = np.cumsum([0] + [len(c) for c in chains[:-1]])
        sampled = np.concatenate(chains)
        block = np.zeros(len(sampled), np.uint64)
        for i in range(_BLOCK):
            block = mix(block + self.words[sampled + i])
        ranks, span = [np.unique(block, return_inverse=True)[1]], 1
        # Doubling: the order by 2k blocks follows from the order by k blocks, here and k blocks later.
        after = np.concatenate([np.arange(len(c), 0, -1) for c in chains])
        while ranks[-1].max(initial=0) < len(sampled) - 1:
            later = np.zeros(len(sampled), np.int64)
            inside = np.flatnonzero(after > span)
            later[inside] = ranks[-1][inside + span] + 1
            ranks.append(np.unique(ranks[-1] * (len(sampled) + 1) + later, return_inverse=True)[1])
            span *= 2
        self.place = ranks[-1].astype(np.int32)
        order = np.argsort(ranks[-1])
        left, right = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(left), np.int32)
        for level in range(len(ranks) - 2, -1, -1):
            same = np.flatnonzero(ranks[level][left] == ranks[level][right])
            for values in (left, right, shared):
                values[same] += 1 << level
        self.least = [shared]
        while 2 << (len(self.least) - 1) <= len(shared):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    def _direct(self, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """Equal words from both places on, up to each pair's limit."""
        same = np.zeros(len(i), np.int64)
        going = np.flatnonzero(limit > 0)
        while len(going):
            going = going[self.words[i[going] + same[going]] == self.words[j[going] + same[going]]]
            same[going] += 1
            going = going[same[going] < limit[going]]
        return same

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        steps = _STEPS[i % _BLOCK, j % _BLOCK]
        same = self._direct(i, j, steps)
        on = np.flatnonzero(same == steps)
        a, b = i[on] + steps[on], j[on] + steps[on]
        a, b = (self.place[self.chain[x % _BLOCK] + x // _BLOCK] for x in (a, b))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        blocks = np.zeros(len(on), np.int64)
        for k in np.unique(level):
            at = np.flatnonzero(level == k)
            blocks[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        same[on] += _BLOCK * blocks
        same[on] += self._direct(i[on] + same[on], j[on] + same[on], np.full(len(on), _BLOCK))
        return same


def _grid(words: np.ndarray, first: np.ndarray, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, period, place) wherever four words of a text's grid for that period are equal."""
    longest = counts // LEAST_PERIODS
    text = np.repeat(np.arange(len(counts)), longest)
    period = np.arange(len(text)) - np.repeat(np.cumsum(longest) - longest, longest) + 1
    places = (counts[text] - 1) // period - 2
    total = np.concatenate(([0], np.cumsum(places)))
    low = 0
    while low < len(text):
        high = max(low + 1, int(np.searchsorted(total, total[low] + _GRID_CHUNK, "right")) - 1)
        step = np.repeat(period[low:high], places[low:high])
        pair = np.repeat(np.arange(low, high), places[low:high])
        at = (np.arange(total[low], total[high]) - total[pair]) * step + first[text[pair]]
        for _ in range(LEAST_PERIODS - 1):
            equal = np.flatnonzero(words[at] == words[at + step])
            at, step, pair = at[equal] + step[equal], step[equal], pair[equal]
        yield text[pair], step, at - (LEAST_PERIODS - 1) * step
        low = high


def find_runs(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """(text, start, period, length) of all runs, in that order; text ``t`` has the words ``first[t]`` to ``first[t + 1] - 1``."""
    counts = np.diff(first)
    repeating = np.zeros(len(counts), bool)
    for text, _, _ in _grid(words, first, counts):
        repeating[text] = True
    texts = np.flatnonzero(repeating)
    if not len(texts):
        return np.zeros((0, 4), np.int64)
    # The repeating texts in a row, between words that occur nowhere else.
    counts = counts[texts]
    begin = np.cumsum(np.concatenate(([0], counts[:-1]))) + np.arange(len(texts)) + 1
    inside = np.repeat(begin - first[texts], counts) + np.concatenate([np.arange(first[t], first[t + 1]) for t in texts])
    codes = np.zeros(counts.sum() + len(texts) + 1, np.uint64)
    codes[inside] = np.unique(np.concatenate([words[first[t] : first[t + 1]] for t in texts]), return_inverse=True)[1] + len(texts) + 1
    codes[np.append(begin - 1, len(codes) - 1)] = np.arange(len(texts) + 1)
    ahead, back = CommonWords(codes), CommonWords(codes[::-1])
    mirror = len(codes) - 1
    found = []
    for text, period, at in _grid(codes, begin, counts):
        before = back(mirror - at + 1, mirror - at - period + 1)
        # Each run is taken at its first place on the grid alone.
        new = before < period
        text, period, at, before = text[new], period[new], at[new], before[new]
        length = before + ahead(at, at + period) + period
        enough = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack((texts[text], at - before - begin[text], period, length), 1)[enough])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 3], runs[:, 1], runs[:, 0]))]
    # A stretch with period p also has the periods 2p, 3p and so on; the smallest names it.
    fresh = np.ones(len(runs), bool)
    fresh[1:] = (runs[1:, [0, 1, 3]] != runs[:-1, [0, 1, 3]]).any(1)
    runs = runs[fresh]
    return runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]


def _without(words: Words, dropped: np.ndarray) -> pa.Array:
    """The texts' remaining words, with one space between them."""
    kept = np.flatnonzero(~dropped)
    text = np.searchsorted(words.first, kept, "right") - 1
    followed = np.zeros(len(kept), bool)
    followed[:-1] = text[1:] == text[:-1]
    change = np.zeros(len(words.data) + 2, np.int8)
    np.add.at(change, words.start[kept], 1)
    np.add.at(change, words.end[kept] + followed, -1)
    data = words.data.copy()
    data[words.end[kept[followed]]] = 32
    lengths = np.bincount(text, words.end[kept] - words.start[kept] + followed, len(words.counts)).astype(np.int64)
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    inside = np.cumsum(change[: len(data)], dtype=np.int8) > 0
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]
    return pc.cast(pa.Array.from_buffers(pa.large_string(), len(lengths), buffers), pa.string())


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _runs_of(batch: pa.RecordBatch) -> pa.RecordBatch:
    words = Words(batch.column("text"), lower=False)
    runs = find_runs(words.hashes, words.first)
    text, start, period, length = runs.T
    change = np.zeros(len(words.start) + 1, np.int64)
    np.add.at(change, words.first[text] + start + period, 1)
    np.add.at(change, words.first[text] + start + length, -1)
    offsets = np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array(start), pa.array(length), pa.array(period)], fields=list(_RUN))
    return pa.record_batch({
        "doc_id": batch.column("doc_id"),
        "runs": pa.ListArray.from_arrays(pa.array(offsets), spans),
        "collapsed": _without(words, np.cumsum(change)[:-1] > 0),
    })


def periodic_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``documents`` (doc_id, text).

    ``runs`` lists the text's runs by start and period: the number of the
    first word, counted from 0, the number of words, and the smallest period. A
    run has at least four periods and six words.  ``collapsed`` is the text's words
    with single spaces between them, without those that a run repeats after its
    first period.

    Words compare exactly, capitals included.  A null, empty or blank text has
    no runs and an empty ``collapsed``.  Repeated rows and null ids keep their
    row; other columns are not read.  A task needs up to about 250 bytes a word
    of its longest repetitive text.
    """
    rows = documents.selectExpr("cast(doc_id as long) as doc_id", "text")
    return map_slices(rows, _runs_of, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")
