"""Periodic runs against a search through all stretches. All texts are made up for the test."""

import random
import re
import time

import numpy as np

from tidemark.llm.periodic_runs import CommonWords, periodic_runs


def runs_by_search(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed_by_search(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_and_collapsed_texts_equal_a_full_search(spark):
    draw = random.Random(4)
    texts = [None, "", " \n ", "one", "a a a a a", "a a a a a a", "A a " * 5, "é b " * 9]
    for _ in range(500):
        words = []
        while len(words) < draw.choice([3, 20, 90]):
            part = draw.choices("abcd"[: draw.randint(1, 4)], k=draw.randint(1, 7))
            words += part * draw.randint(1, 9)
        texts.append(draw.choice([" ", "\t", " \n"]).join(words) + draw.choice(["", " "]))
    texts += ["same " * 3000, " ".join(map(str, range(5000))), " ".join(map(str, range(700))) + " x y z" * 700, texts[-1], texts[-1]]
    rows = [(i if i % 9 else None, text, "x") for i, text in enumerate(texts)]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string")).collect()
    got = sorted((r.doc_id or -1, [tuple(x) for x in r.runs], r.collapsed) for r in got)
    expected = []
    for doc_id, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = runs_by_search(words)
        expected.append((doc_id or -1, runs, collapsed_by_search(words, runs)))
    assert got == sorted(expected)


def test_common_words_equal_direct_comparison():
    draw = np.random.default_rng(2)
    for size, letters in ((1, 1), (5, 1), (40, 1), (400, 2), (400, 1)):
        words = np.append(draw.integers(1, letters + 1, size), 9).astype(np.uint64)
        common = CommonWords(words)
        i, j = (x.ravel() for x in np.meshgrid(np.arange(size + 1), np.arange(size + 1)))
        i, j = i[i != j], j[i != j]
        expected = [next(k for k in range(size + 1) if words[a + k] != words[b + k]) for a, b in zip(i.tolist(), j.tolist())]
        assert common(i, j).tolist() == expected


def test_long_repetitive_texts_take_seconds(spark):
    began = time.monotonic()
    table = spark.createDataFrame([(1, "again " * 300_000), (2, "a b c " * 100_000)], "doc_id long, text string")
    assert {(r.doc_id, r.runs[0].length, r.collapsed) for r in periodic_runs(table).collect()} == {(1, 300_000, "again"), (2, 300_000, "a b c")}
    assert periodic_runs(table.limit(0)).count() == 0
    assert time.monotonic() - began < 60
