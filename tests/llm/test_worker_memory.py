"""What a Python worker holds while it works on many texts; all words are made up for the tests."""

import os
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from tidemark.llm import toxicity
from tidemark.llm.language_model import CLASSES, Network
from tidemark.llm.token_shards import Encoder


def test_term_counts_are_handed_on_in_bounded_parts(monkeypatch):
    monkeypatch.setattr(toxicity, "_COUNTED_TERMS", 100)
    texts = [f"w{i} w{i % 7} w{i // 3}" for i in range(1000)] + [None, ""]
    marks = [i % 2 for i in range(len(texts))]
    parts = list(toxicity._term_counts([pa.record_batch({"text": texts, "toxic": marks})], lambda text: set(text.split()), "toxic"))
    assert len(parts) > 1 and max(part.num_rows for part in parts) <= 103
    found = {"toxic": Counter(), "clean": Counter()}
    for part in parts:
        for row in part.to_pylist():
            found["toxic"][row["term"]] += row["toxic"]
            found["clean"][row["term"]] += row["clean"]
    for name, mark in (("toxic", 1), ("clean", 0)):
        assert +found[name] == Counter(w for text, own in zip(texts, marks) if own == mark for w in set((text or "").split()))


def test_an_encoder_keeps_known_words_in_little_memory():
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1)
    texts = [pa.array([" ".join(f"ab{i}" for i in range(begin, begin + 10_000))]) for begin in range(0, 50_000, 5_000)]
    encoder.encode(pa.array(["tables that all texts share"]))
    tracemalloc.start()
    first = [encoder.encode(text)[0] for text in texts]
    held = tracemalloc.get_traced_memory()[0] - sum(ids.nbytes for ids in first)
    tracemalloc.stop()
    assert held < 80 * 55_000
    for text, ids in zip(texts, first):
        assert ids.tolist() == [*encoder.tokenizer.encode(text[0].as_py(), add_special_tokens=False).ids, 1]


def test_training_windows_share_their_memory():
    draw = np.random.default_rng(5)
    given, wanted = draw.integers(0, CLASSES, (2, 32, 128))
    real, begins = np.ones(given.shape, bool), np.zeros(given.shape, bool)
    network = Network.fresh(np.ones(CLASSES))
    state, first = network.slopes(np.zeros((1, 32), np.float32), given, wanted, real, begins)
    tracemalloc.start()
    again, second = network.slopes(np.zeros((1, 32), np.float32), given, wanted, real, begins)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1_000_000
    assert (state == again).all() and all((first[k] == second[k]).all() for k in first)
