"""Language identification from character n-grams.

A text's features are its one- to three-letter sequences, hashed to a fixed
number of buckets, as shares of the text's sequences times their inverse
document frequency.  A sparse multinomial logistic regression is trained
with follow-the-regularised-leader under an elastic-net penalty, and its
probabilities are calibrated with one temperature on rows kept aside.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.samples import drawn_per_label
from tidemark.llm.words import map_slices

BUCKETS = 1 << 16
_SCALE = 30.0


@lru_cache(1)
def _letters() -> np.ndarray:
    """The lower-case form of each letter's code point, 0 for everything else."""
    codes = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        letter = chr(code)
        if letter.isalpha():
            codes[code] = ord(letter.lower()[0])
    return codes


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all texts' n-grams, each one's text number, and the texts' letter counts."""
    values = [x or "" for x in texts.to_pylist()]
    codes = _letters()[np.frombuffer("".join(values).encode("utf-32-le", "surrogatepass"), np.uint32)]
    text = np.repeat(np.arange(len(values)), [len(x) for x in values])
    letters = np.bincount(text[codes > 0], minlength=len(values))
    buckets, owners = [], []
    code = codes.astype(np.uint32)
    for n in (1, 2, 3):
        if len(codes) < n:
            break
        if n > 1:
            code = code[:-1] * np.uint32(0x9E3779B1) + codes[n - 1 :]
        whole = (text[: len(code)] == text[n - 1 :]) & (codes[: len(code)] + codes[n - 1 :] > 0)
        hashed = (code[whole] ^ (code[whole] >> np.uint32(15))) * np.uint32(0x85EBCA6B) + np.uint32(n)
        buckets.append(hashed >> np.uint32(16))
        owners.append(text[: len(code)][whole])
    if not buckets:
        return np.zeros(0, np.uint32), np.zeros(0, np.int64), letters
    return np.concatenate(buckets), np.concatenate(owners), letters


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def probabilities(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text the languages' probabilities, and whether it has a letter."""
        buckets, owners, letters = ngrams(texts)
        counts = np.maximum(np.bincount(owners, minlength=len(texts)), 1)
        scores = np.column_stack([np.bincount(owners, w[buckets], minlength=len(texts)) / counts for w in self.weights]) + self.bias
        return _softmax(scores / self.temperature), letters > 0


def _softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(-1, keepdims=True))
    return odds / odds.sum(-1, keepdims=True)


def _document_frequencies(rows: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each bucket occurs, over all rows; the table's size is fixed."""

    def run(batches):
        found, rows = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                buckets, owners, _ = ngrams(part.column("text"))
                seen = np.zeros((part.num_rows, BUCKETS), bool)
                seen[owners, buckets] = True
                found[:BUCKETS] += seen.sum(0)
                found[BUCKETS] += part.num_rows
        held = np.flatnonzero(found)
        yield pa.record_batch({"bucket": pa.array(held.astype(np.int32)), "n": pa.array(found[held])})

    sums = rows.mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(BUCKETS + 1, np.int64)
    found[sums.column("bucket").to_numpy()] = sums.column("n").to_numpy()
    return found[:BUCKETS], int(found[BUCKETS])


def _vectors(sample: DataFrame) -> list[tuple[str, np.ndarray, np.ndarray]]:
    def run(batch):
        buckets, owners, _ = ngrams(batch.column("text"))
        pairs, counts = np.unique(owners * BUCKETS + buckets, return_counts=True)
        begin = np.searchsorted(pairs, np.arange(batch.num_rows + 1) * BUCKETS).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(begin), pa.array(x.astype(np.int32))) for x in (pairs % BUCKETS, counts)]
        return pa.record_batch([batch.column("doc_id"), batch.column("lang"), *lists], names=["doc_id", "lang", "buckets", "counts"])

    found = map_slices(sample, run, "doc_id long, lang string, buckets array<int>, counts array<int>").orderBy(F.xxhash64("doc_id"), "doc_id").toArrow()
    return [(lang, np.array(b.values, np.int64), np.array(c.values, np.float64)) for lang, b, c in zip(found.column("lang").to_pylist(), found.column("buckets"), found.column("counts")) if len(b)]


def train_language_model(rows: DataFrame, each: int = 1000, epochs: int = 3, alpha: float = 0.3, beta: float = 1.0, lasso: float = 1e-4, ridge: float = 1e-3) -> LanguageModel | None:
    """Train on (doc_id, text, lang) rows with a language.

    Document frequencies cover all rows; the weights are fitted to about
    ``each`` rows of every language, or all it has, a fifth of which sets the
    temperature.  The biases then follow the languages' true shares.  Returns
    None when no row has both letters and a language.
    """
    rows = rows.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").where("lang is not null and text is not null")
    held, documents = _document_frequencies(rows)
    idf = np.log((documents + 1) / (held + 1)) + 1
    drawn, totals = drawn_per_label(rows, "lang", each)
    examples = _vectors(rows.join(F.broadcast(drawn.select("doc_id")), "doc_id"))
    if not examples:
        return None
    languages = sorted({x[0] for x in examples})
    number = {x: i for i, x in enumerate(languages)}
    examples = [(number[lang], b, _SCALE * idf[b] * c / c.sum()) for lang, b, c in examples]
    aside, fitted = examples[::5], [x for i, x in enumerate(examples) if i % 5] or examples
    z, n = np.zeros((2, len(languages), BUCKETS + 1))

    def weights(at):
        kept = np.sign(z[:, at]) * np.maximum(np.abs(z[:, at]) - lasso, 0)
        return -kept / ((beta + np.sqrt(n[:, at])) / alpha + ridge)

    for _ in range(epochs):
        for lang, buckets, values in fitted:
            at, x = np.append(buckets, BUCKETS), np.append(values, 1.0)
            w = weights(at)
            missed = _softmax(w @ x)
            missed[lang] -= 1
            slope = missed[:, None] * x
            z[:, at] += slope - (np.sqrt(n[:, at] + slope**2) - np.sqrt(n[:, at])) / alpha * w
            n[:, at] += slope**2
    final = weights(np.arange(BUCKETS + 1))
    scores = np.array([final[:, b] @ x + final[:, BUCKETS] for _, b, x in aside])
    truth = np.array([x[0] for x in aside])
    steps = np.geomspace(0.05, 5, 40)
    loss = [-np.log(_softmax(scores / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in steps]
    temperature = float(steps[int(np.argmin(loss))])
    fitted_to = np.bincount([x[0] for x in fitted], minlength=len(languages)) + 1
    shares = np.array([totals[x] for x in languages]) / fitted_to
    return LanguageModel(languages, final[:, :BUCKETS] * idf * _SCALE, final[:, BUCKETS] + temperature * np.log(shares / shares.mean()), temperature)


def identify_language(documents: DataFrame, model: LanguageModel | None, unknown: str = "und") -> DataFrame:
    """(doc_id, lang_pred, score) for every row; ``unknown`` with score 0 for texts without a letter."""

    def run(batch):
        texts = batch.column("text")
        if model is None:
            names, best = [unknown] * len(texts), np.zeros(len(texts))
        else:
            chances, known = model.probabilities(texts)
            names = [model.languages[i] if ok else unknown for i, ok in zip(chances.argmax(1), known)]
            best = np.where(known, chances.max(1), 0.0)
        return pa.record_batch([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(best)], names=["doc_id", "lang_pred", "score"])

    return map_slices(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), run, "doc_id long, lang_pred string, score double")
