"""Periodic runs against a scan of every period. All texts are made up for the tests."""

import random

import numpy as np

from larder.llm import runs


def brute_force(words):
    numbers, found = np.unique(np.array(words, object), return_inverse=True)[1] if words else np.zeros(0), {}
    for period in range(len(words) // 4, 0, -1):
        equal = np.concatenate([[False], numbers[period:] == numbers[:-period], [False]])
        edges = np.flatnonzero(equal[1:] != equal[:-1]).tolist()
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start + period >= max(6, 4 * period):
                found[start, end - start + period] = period
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _repetitive(rng, size):
    kinds, words = rng.choice([1, 2, 3, 30]), []
    while len(words) < size:
        words += [rng.randrange(kinds) for _ in range(rng.randint(1, 9))] * rng.choice([1, 1, 3, 5, 8])
    return words


def test_runs_of_random_sequences():
    rng = random.Random(3)
    for _ in range(1500):
        words = _repetitive(rng, rng.randint(1, 90))
        assert [tuple(r) for r in runs.find_runs(np.array(words)).tolist()] == brute_force(words)


def test_collapsed_texts(spark, monkeypatch):
    rng = random.Random(4)
    texts = [" ".join(f"w{w}é" for w in _repetitive(rng, rng.randint(1, 120))) for _ in range(150)]
    texts += [None, "", " \t\n", "a", "a a a a a a", "a a a a a", "ha  ha\nha ha ha\tha ", "b " * 20_000, *texts[:3]]
    rows = [(i % 155, t, "clashing") for i, t in enumerate(texts)] + [(None, "x y " * 5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    want = []
    for doc_id, text, _ in rows:
        words = (text or "").encode().split()
        found = brute_force(words)
        gone = {i for s, n, p in found for i in range(s + p, s + n)}
        want.append((doc_id, found, b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in runs.collapse(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert runs.collapse(docs.limit(0)).count() == 0
