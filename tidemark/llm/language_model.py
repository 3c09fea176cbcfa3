"""A gated recurrent language model that scores complete documents.

A word's probability is that of its class given all words before it, times
the word's within the class.  The most frequent words and the end of text are
classes of their own; other words share a class by how they begin.  A gated
recurrent network predicts the class.  Within a class the softmax has one
learned value per word, the logarithm of its smoothed count, so the
vocabulary stays a distributed table that may grow with the corpus.

Training is truncated backpropagation in numpy.  Every partition trains on
its own documents from common weights, which are then averaged; scoring
carries a document's state from window to window up to its end.
"""

from __future__ import annotations

from heapq import heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.shared import written
from tidemark.llm.words import Words, map_slices, mix, text_slices

CLASSES = 128
_SINGLE = 63
_HIDDEN = 32
_WINDOW = 32
_STREAMS = 128
_PART = 512
_SCORED_TOGETHER = 256
_EVERY_CLASS = np.ones(CLASSES, np.float32)
_SLICE = 7 << 20
_PRIOR = 0.1
# Counts of the most frequent words travel with the tasks; all others are joined.
_CARRIED = 1 << 18
END = np.uint64(0x1234567887654321)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end mark after each text, a class by the word's beginning, and where each text starts."""
    words = Words(texts)
    size = words.end - words.start
    letters = np.zeros(len(size), np.uint32)
    for i in range(3) if len(size) else ():
        letters |= (np.take(words.data, words.start + i, mode="clip") * (size > i)).astype(np.uint32) << np.uint32(8 * i)
    begins = _SINGLE + 1 + (mix(letters.astype(np.uint64)) % np.uint64(CLASSES - _SINGLE - 1)).astype(np.int64)
    return np.insert(words.hashes, words.first[1:], END), np.insert(begins, words.first[1:], 0), words.first + np.arange(len(words.first))


def count_words(documents: DataFrame) -> DataFrame:
    """(word, begins, n): occurrences of every word, and of the end mark, over whole texts."""

    def run(batches):
        for batch in (part for whole in batches for part in text_slices(whole, most=_SLICE)):
            tokens, begins, _ = _tokens(batch.column("text"))
            words, sample, counts = np.unique(tokens, return_index=True, return_counts=True)
            yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(begins[sample].astype(np.int32)), pa.array(counts)], names=["word", "begins", "n"])

    return documents.select("text").mapInArrow(run, "word long, begins int, n long").groupBy("word", "begins").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Totals of a count table, its most frequent words, and each class's share."""

    def __init__(self, counts: DataFrame):
        totals = counts.agg(F.sum("n"), F.count("*")).first()
        self.tokens, self.words = int(totals[0] or 0), int(totals[1])
        top = counts.orderBy(F.desc("n"), "word").limit(_CARRIED).toArrow()
        words, begins, n = (top.column(c).to_numpy() for c in ("word", "begins", "n"))
        single = words.view(np.uint64) != END
        own = np.where(single, np.cumsum(single), 0)
        classes = np.where(own <= _SINGLE, own, begins)
        order = np.argsort(words.view(np.uint64))
        self.hashes, self.counts, self.classes = words.view(np.uint64)[order], n[order], classes[order].astype(np.int64)
        own_class = self.classes <= _SINGLE
        self.common, self.common_classes = self.hashes[own_class], self.classes[own_class]
        by_class = counts.groupBy("begins").agg(F.sum("n"), F.count("*")).collect()
        held = np.zeros((2, CLASSES))
        for number, total, distinct in by_class:
            held[:, number] = total, distinct
        for number, before, total in zip(classes[own <= _SINGLE], begins[own <= _SINGLE], n[own <= _SINGLE]):
            if number != before:
                held[:, before] -= total, 1
                held[:, number] = total, 1
        shared = np.arange(CLASSES) > _SINGLE
        self.mass = held[0] + _PRIOR * held[1] + _PRIOR * shared + 1e-9

    def classify(self, tokens: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Each token's class; only the few words with a class of their own need a search."""
        if not len(self.common):
            return begins
        at = np.minimum(np.searchsorted(self.common, tokens), len(self.common) - 1)
        return np.where(self.common[at] == tokens, self.common_classes[at], begins)

    def look_up(self, tokens: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's class, and its count or -1 where the count table must be asked."""
        if not len(self.hashes):
            return begins, np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.hashes, tokens), len(self.hashes) - 1)
        found = self.hashes[at] == tokens
        return np.where(found, self.classes[at], begins), np.where(found, self.counts[at], -1)


class Network:
    """The gated recurrent network over classes; ``state`` is a row per text.

    Large arrays are written in place from window to window: asking the system
    for fresh memory takes longer than filling it.  So what ``unroll`` and
    ``odds`` return holds until their next call.
    """

    def __init__(self, shapes: dict[str, np.ndarray]):
        self.values = shapes
        self._room: dict[str, np.ndarray] = {}

    def _array(self, name: str, *shape: int) -> np.ndarray:
        """An array of this shape, in the memory that the name had before; its contents are left over."""
        size = int(np.prod(shape))
        if name not in self._room or len(self._room[name]) < size:
            self._room[name] = np.empty(size, np.float32)
        return self._room[name][:size].reshape(shape)

    @classmethod
    def fresh(cls, mass: np.ndarray, seed: int = 7) -> Network:
        draw = np.random.default_rng(seed)
        share = np.log(mass / mass.sum() + 1e-7)
        return cls({
            "inputs": draw.normal(0, 0.3, (CLASSES, 2 * _HIDDEN)).astype(np.float32), "recurrent": draw.normal(0, 0.15, (_HIDDEN, 2 * _HIDDEN)).astype(np.float32),
            "outputs": draw.normal(0, 0.05, (_HIDDEN, CLASSES)).astype(np.float32), "bias": share.astype(np.float32),
        })

    def halves(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        """The weights that feed the gate and those that feed the proposed value."""
        return np.ascontiguousarray(self.values[name][:, :_HIDDEN]), np.ascontiguousarray(self.values[name][:, _HIDDEN:])

    def unroll(self, state: np.ndarray, given: np.ndarray, begins: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """States before and after each step of (step, lane) classes, gates and proposed values; texts that begin start from zeros."""
        (to_gate, to_value), (gate_inputs, value_inputs) = self.halves("recurrent"), self.halves("inputs")
        gates, values, before, after = (self._array(name, *given.shape, _HIDDEN) for name in ("gates", "values", "before", "after"))
        np.take(gate_inputs, given, 0, gates, "clip")
        np.take(value_inputs, given, 0, values, "clip")
        for t, (held, gate, value, reached) in enumerate(zip(before, gates, values, after)):
            held[:] = state
            if begins is not None:
                held[begins[t]] = 0
            gate += held @ to_gate
            value += held @ to_value
            # The logistic function of x is (1 + tanh(x / 2)) / 2.
            gate *= 0.5
            np.tanh(gate, out=gate)
            gate += 1
            gate *= 0.5
            np.tanh(value, out=value)
            np.subtract(value, held, out=reached)
            reached *= gate
            reached += held
            state = reached
        return before, after, gates, values

    def odds(self, states: np.ndarray) -> np.ndarray:
        """Each class's odds after each state, not yet divided by their sum."""
        scores = np.matmul(states, self.values["outputs"], out=self._array("odds", len(states), CLASSES))
        scores += self.values["bias"]
        return np.exp(scores, out=scores)

    def log_chances(self, states: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """The logarithm of each wanted class's probability after its state."""
        found, rows = self.values["bias"][wanted], np.ascontiguousarray(self.values["outputs"].T)
        for begin in range(0, len(states), _PART):
            part = slice(begin, begin + _PART)
            found[part] += np.einsum("ij,ij->i", states[part], rows[wanted[part]]) - np.log(self.odds(states[part]) @ _EVERY_CLASS)
        return found

    def slopes(self, state: np.ndarray, given: np.ndarray, wanted: np.ndarray, real: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        """State after a window of (step, lane) classes, and the loss's slope per token; ``real`` marks true tokens, ``begins`` texts' first ones."""
        before, after, gates, values = self.unroll(state, given, begins)
        state, shape = after[-1].copy(), after.shape
        after, wanted, weight = after.reshape(-1, _HIDDEN), wanted.ravel(), real.ravel() / np.float32(max(real.sum(), 1))
        outputs, bias, back = np.zeros_like(self.values["outputs"]), np.zeros_like(self.values["bias"]), self._array("back", *after.shape)
        # The odds of all classes are the largest arrays; in parts they stay in the processor's cache.
        for begin in range(0, len(after), _PART):
            part = slice(begin, begin + _PART)
            odds = self.odds(after[part])
            odds *= (weight[part] / odds.sum(-1))[:, None]
            odds[np.arange(len(odds)), wanted[part]] -= weight[part]
            outputs += after[part].T @ odds
            bias += odds.sum(0)
            np.matmul(odds, self.values["outputs"].T, out=back[part])
        back = back.reshape(shape)
        # How the gate and the proposed value move the next state, for all steps at once.
        kept, to_gate, to_value = np.subtract(1, gates, out=self._array("kept", *shape)), np.subtract(values, before, out=self._array("to_gate", *shape)), values
        to_gate *= gates
        to_gate *= kept
        to_value *= values
        np.subtract(1, to_value, out=to_value)
        to_value *= gates
        from_gate, from_value = (half.T.copy() for half in self.halves("recurrent"))
        later = np.zeros(shape[1:], np.float32)
        for t in range(len(given) - 1, -1, -1):
            later += back[t]
            to_gate[t] *= later
            to_value[t] *= later
            later *= kept[t]
            later += to_gate[t] @ from_gate
            later += to_value[t] @ from_value
            later[begins[t]] = 0
        order = np.argsort(given, axis=None, kind="stable")
        classes, begin = np.unique(given.ravel()[order], return_index=True)
        inputs, recurrent = np.zeros_like(self.values["inputs"]), np.empty_like(self.values["recurrent"])
        for half, moves in enumerate((to_gate.reshape(-1, _HIDDEN), to_value.reshape(-1, _HIDDEN))):
            columns = slice(half * _HIDDEN, (half + 1) * _HIDDEN)
            inputs[classes, columns] = np.add.reduceat(np.take(moves, order, 0, self._array("sorted", *moves.shape), "clip"), begin)
            recurrent[:, columns] = before.reshape(-1, _HIDDEN).T @ moves
        return state, {"outputs": outputs, "bias": bias, "inputs": inputs, "recurrent": recurrent}


def _in_steps(classes: np.ndarray, start: np.ndarray):
    """Windows of steps over some texts of similar length at a time: (texts still open, inputs, targets, true tokens)."""
    lengths = np.diff(start)
    by_length = np.argsort(-lengths, kind="stable")
    for first in range(0, len(lengths), _SCORED_TOGETHER):
        order = by_length[first : first + _SCORED_TOGETHER]
        sizes = lengths[order]
        for begin in range(0, int(sizes[0]), _WINDOW):
            open_ = int(np.searchsorted(-sizes, -begin, "left"))
            steps = np.arange(begin, min(begin + _WINDOW, int(sizes[0])))
            at = start[order[:open_]][None, :] + steps[:, None]
            real = steps[:, None] < sizes[None, :open_]
            wanted = classes[np.where(real, at, 0)]
            given = np.where(steps[:, None] == 0, 0, classes[np.where(real & (steps[:, None] > 0), at - 1, 0)])
            yield order[:open_], given, wanted, real


def _in_lanes(classes: np.ndarray, start: np.ndarray):
    """Windows of steps over lanes that hold whole texts one after another: (inputs, targets, true tokens, texts' first tokens)."""
    lengths = np.diff(start)
    if not len(lengths):
        return
    # As many lanes as the longest text leaves busy.
    count = int(np.clip(lengths.sum() // lengths.max(), 1, _STREAMS))
    ends = [(0, lane) for lane in range(count)]
    lane, place = np.empty((2, len(lengths)), np.int64)
    for text in np.argsort(-lengths, kind="stable"):
        place[text], lane[text] = ends[0]
        heapreplace(ends, (int(place[text] + lengths[text]), int(lane[text])))
    wanted = np.full((max(ends)[0], count), -1, np.int16)
    given, begins = np.zeros_like(wanted), np.zeros(wanted.shape, bool)
    text = np.repeat(np.arange(len(lengths)), lengths)
    at = place[text] + np.arange(len(text)) - start[text], lane[text]
    wanted[at] = classes
    before = np.concatenate(([0], classes[:-1]))
    before[start[:-1]] = 0
    given[at] = before
    begins[place, lane] = True
    for begin in range(0, len(wanted), _WINDOW):
        part = slice(begin, begin + _WINDOW)
        yield given[part], np.maximum(wanted[part], 0), wanted[part] >= 0, begins[part]


def train(documents: DataFrame, vocabulary: Vocabulary, rounds: int = 2, rate: float = 0.02) -> Network:
    """Average the networks that the partitions train side by side, each on all of its documents.

    The weights are averaged by Spark, so the driver gets one row per weight however many partitions there are.
    """
    network = Network.fresh(vocabulary.mass)
    context = documents.sparkSession.sparkContext
    carried = context.broadcast(vocabulary)
    names = list(network.values)
    for _ in range(rounds):
        current = network.values

        def run(batches, current=current):
            own, seen = Network({k: v.copy() for k, v in current.items()}), 0
            squares = {k: np.full_like(v, 1e-6) for k, v in current.items()}
            for batch in (part for whole in batches for part in text_slices(whole, most=_SLICE)):
                tokens, begins, start = _tokens(batch.column("text"))
                classes = carried.value.classify(tokens, begins)
                state = np.zeros((1, _HIDDEN), np.float32)
                for given, wanted, real, begins in _in_lanes(classes, start):
                    state, slopes = own.slopes(state, given, wanted, real, begins)
                    weight = min(1.0, real.sum() / 512)
                    for k, slope in slopes.items():
                        squares[k] = 0.99 * squares[k] + 0.01 * slope**2
                        own.values[k] -= rate * weight * np.clip(slope / np.sqrt(squares[k] + 1e-10), -3, 3)
                seen += len(tokens)
            if seen:
                weights = np.concatenate([own.values[k].ravel() for k in names]).astype(np.float64)
                yield pa.record_batch({"place": pa.array(np.arange(len(weights))), "total": pa.array(weights * seen), "seen": pa.array(np.full(len(weights), seen))})

        trained = documents.select("text").mapInArrow(run, "place long, total double, seen long")
        means = trained.groupBy("place").agg((F.sum("total") / F.sum("seen")).alias("mean")).orderBy("place").toArrow().column("mean").to_numpy()
        if len(means):
            ends = np.cumsum([current[k].size for k in names])
            network = Network({k: part.reshape(current[k].shape).astype(np.float32) for k, part in zip(names, np.split(means, ends[:-1]))})
        rate /= 2
    return network


def score_documents(documents: DataFrame, learns: Column) -> DataFrame:
    """Score every row's whole text, learning from the rows that ``learns`` selects.

    Returns ``doc_id``, ``n_tokens`` (words and the end), ``n_known`` (met in
    training), ``train_tokens``, ``base_score`` (smoothed word frequencies
    alone) and ``score`` (the model), both base-10 logarithms of the text's
    probability.  Null texts are empty and hold the end alone; a null
    ``doc_id`` is left out; repeated ids are scored row by row.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    counts = written(count_words(rows.where(learns)), "word-counts")
    vocabulary = Vocabulary(counts)
    network = train(rows.where(learns), vocabulary)
    carried = documents.sparkSession.sparkContext.broadcast((vocabulary, network))

    def run(batch):
        vocabulary, network = carried.value
        tokens, begins, start = _tokens(batch.column("text"))
        classes, found = vocabulary.look_up(tokens, begins)
        text = np.repeat(np.arange(batch.num_rows), np.diff(start))
        known = found >= 0
        within = np.bincount(text, np.where(known, np.log10(np.maximum(found, 0) + _PRIOR), 0.0), batch.num_rows)
        gained = -np.bincount(text, np.log10(vocabulary.mass)[classes], batch.num_rows)
        state = np.zeros((batch.num_rows, _HIDDEN), np.float32)
        for texts, given, wanted, real in _in_steps(classes, start):
            after = network.unroll(state[texts], given)[1]
            state[texts] = after[-1]
            chosen = network.log_chances(after.reshape(-1, _HIDDEN), wanted.ravel()).reshape(wanted.shape)
            gained[texts] += (chosen * real).sum(0, dtype=np.float64) / np.log(10)
        pairs = np.unique(np.column_stack((text[~known].astype(np.uint64), tokens[~known])), axis=0, return_counts=True) if (~known).any() else (np.zeros((0, 2), np.uint64), np.zeros(0, np.int64))
        ends = np.searchsorted(pairs[0][:, 0], np.arange(batch.num_rows + 1)).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array(ends), pa.array(x)) for x in (np.ascontiguousarray(pairs[0][:, 1]).view(np.int64), pairs[1].astype(np.int32))]
        return pa.record_batch([batch.column("doc_id"), pa.array(np.diff(start)), pa.array(np.bincount(text[known], minlength=batch.num_rows)), pa.array(within), pa.array(gained), *lists],
                               names=["doc_id", "n_tokens", "n_known", "within", "gained", "rare", "times"])

    scored = written(map_slices(rows, run, "doc_id long, n_tokens long, n_known long, within double, gained double, rare array<long>, times array<int>", most=_SLICE).withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("word")).select("row", F.col("word.rare").alias("word"), F.col("word.times").alias("times"))
    met = rare.join(counts.select("word", "n"), "word", "left")
    sums = met.groupBy("row").agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + _PRIOR)).alias("rare_within"), F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"))
    within = F.col("within") + F.coalesce("rare_within", F.lit(0.0))
    total = float(np.log10(vocabulary.tokens + _PRIOR * (vocabulary.words + 1)))
    return scored.select("row", "doc_id", "n_tokens", "n_known", "within", "gained").join(sums, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (within - F.col("n_tokens") * total).alias("base_score"), (within + F.col("gained")).alias("score"))
