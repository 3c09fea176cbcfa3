"""Toxicity scores from a weighted lexicon.

The lexicon holds word stems with the log-odds of seeing them in a text
labelled toxic.  Texts and stems are folded first: lower case, look-alike
letters of other alphabets and digits that stand for letters become plain
letters, so ``1d1оt`` meets ``idiot``.  An Aho-Corasick automaton finds all
stems in one pass.  Hits inside an exception phrase (two neighbouring words
that clean texts use) don't count.  The summed weight, alone and per length
of text, gives a probability through a logistic curve.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tidemark.llm.samples import fold, labelled_sample
from tidemark.llm.shared import written
from tidemark.llm.words import map_slices, text_slices

# Letters of the Cyrillic and Greek alphabets that look like Latin ones, then digits and signs used as letters.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "к": "k", "м": "m", "т": "t", "в": "b", "н": "h",
    "α": "a", "ε": "e", "ο": "o", "ρ": "p", "υ": "u", "ι": "i", "κ": "k", "ν": "v", "τ": "t",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_TABLE = str.maketrans(LOOK_ALIKES)
_TO_FOLD = re.compile("[" + "".join(LOOK_ALIKES) + "]")
_WORD = re.compile(r"[^\W\d_]+")
_STEM_LENGTHS = range(4, 11)
# A worker holds the counts of about so many terms before it hands them on.
_COUNTED_TERMS = 1 << 16


def folded(text: str) -> str:
    text = text.lower()
    return text.translate(_TABLE) if _TO_FOLD.search(text) else text


@dataclass
class Lexicon:
    """Stems and whole words (closed by a space) with weights, exception phrases, and the logistic curve."""

    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    curve: tuple[float, ...] = (-3.0, 1.0, 1.0)

    def automaton(self):
        import ahocorasick

        found = ahocorasick.Automaton()
        for stem, weight in self.weights.items():
            found.add_word(stem.rstrip(), (len(stem.rstrip()), stem.endswith(" "), weight))
        if self.weights:
            found.make_automaton()
        return found

    def hits(self, text: str, automaton) -> dict[int, float]:
        """The heaviest hit at each position of a folded text where one begins a word."""
        found: dict[int, float] = {}
        if not self.weights:
            return found
        for end, (length, whole, weight) in automaton.iter(text):
            begin = end - length + 1
            if (begin and text[begin - 1].isalpha()) or (whole and text[end + 1 : end + 2].isalpha()):
                continue
            if weight > found.get(begin, 0.0) and not (self.exceptions and self.exceptions & set(phrases(text, begin))):
                found[begin] = weight
        return found

    def features(self, text: str | None, automaton) -> tuple[float, float]:
        """Summed weight, and summed weight per hundred words' length."""
        text = folded(text or "")
        total = sum(self.hits(text, automaton).values())
        return float(np.log1p(total)), float(np.log1p(600 * total / (len(text) + 60)))

    def probability(self, features: np.ndarray) -> np.ndarray:
        base, *slopes = self.curve
        return 1 / (1 + np.exp(-np.clip(base + features @ np.array(slopes), -30, 30)))


def phrases(text: str, begin: int) -> list[str]:
    """The word that begins here with the word before it, and with the word after it."""
    here = _WORD.search(text, begin)
    before = _WORD.findall(text[max(0, begin - 40) : begin])
    after = _WORD.search(text, here.end()) if here else None
    return ([f"{before[-1]} {here[0]}"] if before and here else []) + ([f"{here[0]} {after[0]}"] if after else [])


def _term_counts(batches, terms, label: str) -> Iterator[pa.RecordBatch]:
    """(term, toxic, clean): in how many texts terms occur, in parts of about ``_COUNTED_TERMS``, which may repeat a term."""
    toxic, clean = Counter(), Counter()

    def part():
        names = list(toxic.keys() | clean.keys())
        return pa.record_batch({"term": pa.array(names, pa.string()), "toxic": pa.array([toxic[x] for x in names], pa.int64()), "clean": pa.array([clean[x] for x in names], pa.int64())})

    for batch in (piece for whole in batches for piece in text_slices(whole)):
        for text, mark in zip(batch.column("text").to_pylist(), batch.column(label).to_pylist()):
            (toxic if mark == 1 else clean).update(terms(text or ""))
            if len(toxic) + len(clean) >= _COUNTED_TERMS:
                yield part()
                toxic.clear()
                clean.clear()
    yield part()


def _counted(rows: DataFrame, terms, label: str) -> DataFrame:
    """In how many toxic and clean texts each term occurs; Spark adds up each task's own first."""
    found = rows.mapInArrow(lambda batches: _term_counts(batches, terms, label), "term string, toxic long, clean long")
    return found.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _stems(text: str) -> set[str]:
    found = set()
    for word in set(_WORD.findall(folded(text))):
        found.add(word + " ")
        found.update(word[:n] for n in _STEM_LENGTHS if n <= len(word))
    return found


def learn_lexicon(sample: DataFrame, label: str = "toxic", size: int = 5000, least: int = 5, toxic_share: float | None = None) -> Lexicon:
    """Learn stems, exception phrases and the curve from (text, label) rows.

    Keeps at most ``size`` stems and whole words, each seen in ``least`` toxic
    texts and at least eight times as often in toxic as in clean ones; words of
    up to three letters count only whole.  A stem that only repeats a shorter
    one is left out.  Without a toxic row it is empty.  ``toxic_share`` is the
    share of toxic texts where the lexicon will be used, if it isn't that of
    the rows.
    """
    totals = {row[0]: row[1] for row in sample.groupBy(label).count().collect()}
    toxic, clean = totals.get(1, 0), sum(n for mark, n in totals.items() if mark != 1)
    if not toxic:
        return Lexicon({})
    # How much rarer toxic texts are in use than in the rows, next to clean ones.
    rarer = 1.0 if toxic_share is None or not clean else toxic_share / max(1 - toxic_share, 1e-9) * clean / toxic
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1.0)) - F.log((F.col("clean") + 0.5) / (clean + 1.0))
    stems = _counted(sample, _stems, label).where(F.col("toxic") >= least).withColumn("odds", odds).where("odds > 2.08").orderBy(F.desc(F.col("odds") * F.sqrt("toxic")), "term").limit(size).collect()
    found = {row["term"]: row for row in stems}
    weights = {}
    for term in sorted(found, key=lambda x: (len(x.rstrip()), x)):
        shorter = [found[term[:n]] for n in _STEM_LENGTHS if n < len(term) and term[:n] in weights]
        if not any(row["odds"] >= found[term]["odds"] - 0.7 for row in shorter):
            weights[term] = float(found[term]["odds"])
    lexicon = Lexicon(weights)

    def near_hits(text):
        text = folded(text)
        automaton = near_hits.__dict__.setdefault("automaton", None) or lexicon.automaton()
        near_hits.automaton = automaton
        return {phrase for begin in lexicon.hits(text, automaton) for phrase in phrases(text, begin)}

    used = _counted(sample, near_hits, label).where((F.col("clean") >= 3) & (F.col("clean") > 20 * rarer * F.col("toxic"))).orderBy(F.desc("clean"), "term").limit(size)
    lexicon.exceptions = {row["term"] for row in used.collect()}
    seen = _featured(sample, lexicon, label).toArrow()
    base, *slopes = _fitted(np.column_stack([seen.column("total"), seen.column("dense")]), np.array(seen.column("label")) == 1)
    lexicon.curve = (base + float(np.log(rarer)), *slopes)
    return lexicon


def _featured(rows: DataFrame, lexicon: Lexicon, label: str) -> DataFrame:
    def run(batches):
        automaton = lexicon.automaton()
        for batch in batches:
            found = np.array([lexicon.features(x, automaton) for x in batch.column("text").to_pylist()]).reshape(-1, 2)
            yield pa.record_batch({"total": pa.array(found[:, 0]), "dense": pa.array(found[:, 1]), "label": batch.column(label).cast(pa.int32())})

    return rows.mapInArrow(run, "total double, dense double, label int")


def _fitted(features: np.ndarray, marks: np.ndarray, penalty: float = 1.0) -> tuple[float, ...]:
    """Logistic regression by Newton's steps with a small ridge penalty."""
    rows = np.column_stack([np.ones(len(features)), features])
    curve = np.zeros(rows.shape[1])
    ridge = np.diag([1e-3, *[penalty] * features.shape[1]])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ curve, -30, 30)))
        slope = rows.T @ (marks - p) - ridge @ curve
        curve = curve + np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge, slope)
    return tuple(float(x) for x in curve)


def score_toxicity(documents: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """Every row of ``documents`` with ``score`` and ``predicted`` added, replacing columns of those names.

    Null and empty texts score as texts without a hit.
    """
    others = [c for c in documents.columns if c not in ("score", "predicted")]
    automaton = {}

    def run(batch):
        found = automaton.setdefault("it", None) or lexicon.automaton()
        automaton["it"] = found
        features = np.array([lexicon.features(x, found) for x in batch.column("text").to_pylist()]).reshape(-1, 2)
        scores = lexicon.probability(features)
        return pa.record_batch([*[batch.column(c) for c in others], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], names=[*others, "score", "predicted"])

    kept = documents.select(*[F.col(f"`{c}`") for c in others])
    kinds = StructType([*kept.schema.fields, StructField("score", DoubleType()), StructField("predicted", IntegerType())])
    return map_slices(kept, run, kinds)


def lexicon_from_labels(documents: DataFrame, labels: DataFrame, each: int = 10_000) -> Lexicon:
    """Learn from about ``each`` toxic and as many clean labelled documents outside the held-out fold (2 of 4), or all there are."""
    sample, counts = labelled_sample(documents, labels.where(fold("doc_id", 4) != 2), "toxic", each)
    return learn_lexicon(written(sample, "toxicity-sample"), toxic_share=counts.get(1, 0) / max(sum(counts.values()), 1))
