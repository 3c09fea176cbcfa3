"""Find benchmark questions in documents, also with their numbers and names changed.

Texts become templates: a word with a digit is a number, a capitalised word a
name, and a unit after a number a unit; other words stay.  Windows of eight
template words of every document are joined with those of the benchmark by
hash.  Hits along one alignment are then checked for consistent slots: windows
with a number, name or unit that stands for several values don't count.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import Words, map_slices, mix

WINDOW = 8
_LEAST_LITERALS = 4
# Items of fewer words are ordinary phrases; they count only as a sentence or line of their own.
_LEAST_WORDS = 4
_SENTENCE_ENDS = np.isin(np.arange(256), list(b"\n.!?"))
# Measurement units that may follow a number.
UNITS = ["mm", "cm", "m", "km", "mg", "g", "kg", "t", "ml", "l", "s", "min", "h", "km/h", "mph", "in", "ft", "mi", "lb", "oz", "usd", "eur", "percent", "dollars", "euros", "cents",
         "meters", "metres", "miles", "feet", "inches", "grams", "kilograms", "pounds", "liters", "litres", "hours", "minutes", "seconds", "days", "weeks", "years"]
_SEPARATORS = np.array([not (chr(b).isalnum() or b > 127) for b in range(256)])
_NUMBER, _NAME, _UNIT = (np.uint64(x) for x in (1, 2, 3))
# Hashes of the benchmark's windows set bits in a table of this size; documents' windows that meet none are dropped at once.
_FILTER_BITS = 1 << 24


def templates(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The words, their template codes, for placeholders the value they stand for (0 for other words), and the codes without regard to the word before."""
    words = Words(texts, separators=_SEPARATORS)
    hashes = words.hashes | np.uint64(4)
    raw = words.raw
    digits = np.concatenate(([0], np.cumsum((raw >= 48) & (raw <= 57))))
    number = digits[words.end] > digits[words.start]
    first = raw[words.start]
    second = raw[np.minimum(words.start + 1, max(len(raw) - 1, 0))] if len(raw) else first
    long = words.end - words.start > 1
    upper = (first >= 65) & (first <= 90)
    accented = (first == 0xC3) & (second >= 0x80) & (second <= 0x9E)
    capital = (upper & ~(long & (second >= 65) & (second <= 90))) | accented
    units = Words(pa.array(UNITS), separators=_SEPARATORS).hashes | np.uint64(4)
    unit = np.zeros(len(hashes), bool)
    unit[1:] = number[:-1] & np.isin(hashes[1:], units)
    unit[words.first[:-1][words.counts > 0]] = False
    alone = np.where(number, _NUMBER, np.where(capital, _NAME, hashes))
    codes = np.where(unit, np.where(number, _NUMBER, _UNIT), alone)
    return words, codes, np.where(codes < 4, hashes, np.uint64(0)), alone


def _sentence_edges(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Which words begin, and which end, a sentence, line or text."""
    ends = np.concatenate(([0], np.cumsum(_SENTENCE_ENDS[words.raw])))
    begins = np.ones(len(words.start) + 1, bool)
    begins[1:-1] = ends[words.start[1:]] > ends[words.end[:-1]] if len(words.start) else True
    begins[words.first] = True
    return begins[:-1], begins[1:]


def _windows(texts: pa.Array, short: list[int] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per window of a text: text number, position, hash and slot values.

    Windows of mostly placeholders are hashed by their real words, so only
    exact copies meet.  Texts also have windows of the ``short`` lengths; by
    default a text of fewer than eight words has one of its whole length.
    """
    words, codes, slots, alone = templates(texts)
    literals = np.concatenate(([0], np.cumsum(codes >= 4)))
    real = words.hashes | np.uint64(4)
    begins, ends = _sentence_edges(words)
    found = []
    for size in [*(range(1, WINDOW) if short is None else short), WINDOW]:
        counts = np.maximum(words.counts - size + 1, 0)
        if short is None and size < WINDOW:
            counts = np.where(words.counts == size, 1, 0)
        text = np.repeat(np.arange(len(counts)), counts)
        place = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = words.first[text] + place
        if size < _LEAST_WORDS:
            alone_there = begins[start] & ends[start + size - 1]
            text, place, start = text[alone_there], place[alone_there], start[alone_there]
        # What stands before a short item in a document must not change its first word's code.
        first = (alone if size < WINDOW else codes)[start]
        exact = literals[start + size] - literals[start + 1] + (first >= 4) < _LEAST_LITERALS
        hashes = np.full(len(start), (WINDOW - size) * 2, np.uint64) + exact
        values = np.zeros((len(start), WINDOW), np.uint64)
        for i in range(size):
            hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93) + np.where(exact, real[start + i], codes[start + i] if i else first)
            values[:, i] = np.where(exact | (first >= 4 if i == 0 else False), 0, slots[start + i])
        found.append((text, place, mix(hashes), values))
    return tuple(np.concatenate(x) for x in zip(*found))


def _window_rows(rows: DataFrame, key: str, passes=None, short: list[int] | None = None) -> DataFrame:
    def run(batch):
        text, place, hashes, slots = _windows(batch.column("text"), short)
        if passes is not None:
            bit = hashes & np.uint64(_FILTER_BITS - 1)
            kept = np.flatnonzero((passes.value[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1)
            text, place, hashes, slots = text[kept], place[kept], hashes[kept], slots[kept]
        ends = np.arange(len(text) + 1, dtype=np.int32) * WINDOW
        values = pa.ListArray.from_arrays(pa.array(ends), pa.array(slots.ravel().view(np.int64)))
        return pa.record_batch([batch.column(key).take(pa.array(text)), pa.array(place.astype(np.int64)), pa.array(hashes.view(np.int64)), values], names=[key, "place", "window", "slots"])

    return map_slices(rows.select(F.col(key).cast("long").alias(key), "text").where(F.col(key).isNotNull()), run, f"{key} long, place long, window long, slots array<long>")


def _filter(questions: DataFrame) -> np.ndarray:
    """A bit table of fixed size with the bits of the questions' windows set."""
    bits = questions.select(F.expr(f"int(window & {_FILTER_BITS - 1})").alias("bit")).groupBy(F.expr("bit div 8").alias("byte")).agg(F.bit_or(F.expr("shiftleft(1, bit % 8)")).alias("bits")).toArrow()
    table = np.zeros(_FILTER_BITS // 8, np.uint8)
    table[bits.column("byte").to_numpy()] = bits.column("bits").to_numpy()
    return table


def _short_lengths(benchmark: DataFrame) -> list[int]:
    """The numbers of words, below a window's, that items have."""

    def run(batch):
        return pa.record_batch([pa.array(Words(batch.column("text"), separators=_SEPARATORS).counts)], names=["size"])

    sizes = map_slices(benchmark.select("text"), run, "size long").where(f"size between 1 and {WINDOW - 1}").distinct()
    return sorted(row["size"] for row in sizes.collect())


def find_leaks(documents: DataFrame, benchmark: DataFrame, least_share: float = 0.3) -> DataFrame:
    """(doc_id, item_id, share, same_values): each benchmark item that a document holds.

    ``share`` is the part of the item's windows found along the best
    alignment, at least ``least_share``; ``same_values`` tells a copy from a
    question with changed numbers, names or units.  Null and empty texts hold
    nothing.  Items of fewer than eight words are found as a whole, those of
    fewer than four only where they stand as a sentence or line of their own.
    Rows that repeat a document or an item give one row per pair of ids.
    """
    questions = _window_rows(benchmark, "item_id").dropDuplicates(["item_id", "place", "window"])
    sizes = questions.groupBy("item_id").agg(F.countDistinct("place").alias("windows"))
    lengths = _short_lengths(benchmark)
    passes = documents.sparkSession.sparkContext.broadcast(_filter(questions))
    met = _window_rows(documents, "doc_id", passes, lengths).alias("d").join(questions.alias("q"), F.col("d.window") == F.col("q.window"))
    pairs = F.filter(F.arrays_zip(F.col("q.slots").alias("asked"), F.col("d.slots").alias("found")), lambda x: x["asked"] != 0)
    lines = met.select("doc_id", "item_id", (F.col("d.place") - F.col("q.place")).alias("shift"), F.col("q.place").alias("place"), pairs.alias("pairs"))
    aligned = lines.groupBy("doc_id", "item_id", "shift").agg(F.collect_set(F.struct("place", "pairs")).alias("held")).withColumn("pairs", F.expr("array_distinct(flatten(held.pairs))"))
    clashing = aligned.withColumn("clashing", F.expr("filter(pairs.asked, a -> size(filter(pairs, p -> p.asked = a)) > 1)"))
    consistent = clashing.withColumn("met", F.expr("size(array_distinct(filter(held, w -> not arrays_overlap(w.pairs.asked, clashing)).place))")).join(sizes, "item_id")
    found = consistent.select("doc_id", "item_id", (F.col("met") / F.col("windows")).alias("share"), F.forall("pairs", lambda x: x["asked"] == x["found"]).alias("same_values"))
    best = found.where(F.col("share") >= least_share).groupBy("doc_id", "item_id").agg(F.max(F.struct("share", "same_values")).alias("best"))
    return best.select("doc_id", "item_id", "best.share", "best.same_values")
