"""Groups of similar texts against a comparison of all pairs. All texts are made up for the tests."""

import random

from larder.llm import jaccard


def brute_force(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        n = min(size, len(words))
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and group[i] != group[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                group = [group[i] if g == group[j] else g for g in group]
    ids = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in set(group)}
    return sorted((r[0], len(s), ids[g]) for r, s, g in zip(rows, sets, group))


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


def test_groups_equal_all_pairs(spark):
    rng = random.Random(6)
    word = lambda: rng.choice(["The", "of", "stone"]) if rng.random() < 0.2 else f"w{rng.randrange(400)}"
    texts = [None, "", " \n", "one", "ONE", "a b c", "a  b\tc", "a b c d", "a b c d e"]
    passage = [word() for _ in range(60)]
    for _ in range(12):  # groups of near copies, some of them drifting apart step by step
        copy = base = [word() for _ in range(rng.randint(5, 150))]
        for _ in range(rng.randint(2, 14)):
            copy = _edited(rng, copy if rng.random() < 0.5 else base, rng.randint(0, 4))
            texts.append("  ".join(copy))
    texts += [" ".join([*passage, *(word() for _ in range(rng.randint(0, 12)))]) for _ in range(40)]
    texts += texts[:20] + ["long " + " ".join(f"v{i}" for i in range(20_000))]
    rows = [(i, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 7) for r in rows], "doc_id long, text string, n long").repartition(3)
    found = jaccard.similar_groups(docs, 4, 85).collect()
    assert sorted(map(tuple, found)) == brute_force(rows, 4, 85)


def test_rows_without_id_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e"), (None, "f g"), (None, None)], "doc_id long, text string")
    found = [tuple(r) for r in jaccard.similar_groups(docs).collect()]
    assert sorted(found, key=str) == sorted([(None, 2, 4), (4, 2, 4), (4, 2, 4), (None, 1, None), (None, 0, None)], key=str)
    assert jaccard.similar_groups(docs.limit(0)).count() == 0


def test_stars_that_cannot_link_are_not_joined(spark, monkeypatch):
    kept, stored = {}, jaccard.stored
    monkeypatch.setattr(jaccard, "stored", lambda df, name: kept.setdefault(name, stored(df, name)))
    shared = " ".join(f"s{i}" for i in range(40))
    rows = [(i, f"{shared} " + " ".join(f"w{i}x{j}" for j in range(40))) for i in range(12)]
    found = jaccard.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.component_id for r in found) == list(range(12))
    assert kept["stars-to-compare"].count() == 0
