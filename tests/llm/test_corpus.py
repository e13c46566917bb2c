"""Corpus operators against brute-force versions, round trips and held-out accuracy.

All texts are made up for the tests, some deliberately broken.
"""

import os
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from larder.llm import chunks, language, mixing, neighbours, ngrams, pages, pieces, quality, repeats, simhash
from larder.llm.common import each_row

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
RANDOM = random.Random(5)
WORDS = {"en": "the of and to river stone wanders quietly under old bridges while people watch".split(),
         "de": "der die und nicht fluss steine wandern leise unter alten brücken während menschen".split()}


def _sentence(lang, n):
    return " ".join(RANDOM.choice(WORDS[lang]) + RANDOM.choice(["", "", "s", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    shared = _sentence("en", 60)
    found = [(i, _sentence(lang := "de" if i % 3 == 0 else "en", RANDOM.randint(40, 200)), lang, f"s{i % 4}", 1) for i in range(60)]
    found += [(100 + i, found[i][1], "en", "hot", 1) for i in range(5)]  # copies
    found += [(200 + i, f"{_sentence('en', 30)}\n{shared}\n{_sentence('en', 30)}", "en", "hot", 1) for i in range(6)]
    return found + [(300, None, None, None, None), (301, "", "en", None, 0), (302, "?! 12 \n\t", "en", "s0", 8),
                    (303, "a b a b a b a b a b", "en", "s0", 19), (304, "ünï 日本🙂 " * 30, None, "s1", 0), (305, "x" * 5000, "en", "s1", 5000)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_fingerprint_groups(docs, rows, empty):
    prints = {r[0]: simhash.fingerprint(r[1], 3) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:  # spread the smallest id along links
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == group
    assert simhash.keep_one_per_group(docs).count() == len(set(group.values()))
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_keys_of_fingerprints_are_not_broadcast(spark):
    prints = spark.range(100).select(F.xxhash64("id").alias("fingerprint"))
    plan = simhash.near_fingerprints(prints, 3)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fuzzy_keys_find_all_near_fingerprints():
    base = np.random.default_rng(1).integers(0, 1 << 63, 300, np.int64)
    for bits in (1, 2, 3):
        other = base.copy()
        for i in range(len(base)):
            for bit in RANDOM.sample(range(63), bits):
                other[i] ^= 1 << bit
        keys = [[set() for _ in base] for _ in range(4)]
        for at, prints in ((0, base), (2, other)):
            for side, (key, row) in enumerate(simhash.fuzzy_keys(prints)):
                for k, r in zip(key.tolist(), row):
                    keys[at + side][r].add(k)
        assert all(a & d or c & b for a, b, c, d in zip(*keys))


def test_quality_counts(docs, rows):
    def count(text):
        text = text or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)

    found = quality.apply_rules(quality.text_counts(docs)).collect()
    texts = {r[0]: r[1] for r in rows}
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == count(texts[r.doc_id])
        assert r.passes == (not r.failed_rules)
    assert not next(r for r in found if r.doc_id == 300).passes


def test_languages_of_held_out_texts(docs):
    model = language.train(docs.where("doc_id % 2 = 0"), MODEL)
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert all(found[i].lang_pred == found[i].lang for i in range(1, 60, 2))
    assert [found[i].lang_pred for i in (300, 301, 302)] == ["und"] * 3
    assert all(0 <= r.score <= 1 for r in found.values())


def test_languages_without_anything_to_learn(docs, empty):
    assert language.identify(empty, language.train(empty, MODEL)).count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert {r.lang_pred for r in language.identify(docs, language.train(unlabelled, MODEL)).collect()} == {"und"}


def test_pieces_equal_the_library(docs):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for r in pieces.decode(pieces.encode(docs, MODEL), MODEL).collect():
        ids = library.encode(r.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(r.tokens, "<u4").tolist() == ids and r.decoded == library.decode(ids)
    own = pieces.PieceTokenizer(open(MODEL, "rb").read())
    for _ in range(3000):
        text = "".join(RANDOM.choice(["a", "th", "ing", " ", "  ", "\n", "é", "▁", "日", "🙂", "\0", "==", " " * 15]) for _ in range(RANDOM.randint(0, 25)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)
        ids = [RANDOM.randrange(3, 600) for _ in range(5)]
        assert own.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids)


def test_short_words_are_merged_together(monkeypatch):
    own, library = pieces.PieceTokenizer(open(MODEL, "rb").read()), sentencepiece.SentencePieceProcessor(model_file=MODEL)
    alone = []
    monkeypatch.setattr(own, "cover", lambda word, cover=own.cover: alone.append(word) or cover(word))
    # made-up words
    texts = [" ".join("".join(RANDOM.choice(["an", "th", "er", "i", "on", "ss", "a", "é"]) for _ in range(RANDOM.randint(1, 9))) for _ in range(400)) for _ in range(5)]
    texts += ["", "a\0 b\0\0", "日" * 40]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in own.encode_all(texts)] == library.encode(texts, add_bos=True, add_eos=True)
    assert all(len(word) > 16 or not word.isascii() or "\0" in word for word in alone)


def test_language_model_scores(docs, rows, empty):
    known = Counter(w for r in rows if r[0] % 5 for w in [*(r[1] or "").encode().lower().split(), 0])
    total = sum(known.values())
    found = {r.doc_id: r for r in ngrams.score(docs, docs.where("doc_id % 5 != 0")).collect()}
    for i, text, *_ in rows:
        words, r = [*(text or "").encode().lower().split(), 0], found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in known for w in words), total)
        assert r.base_score == pytest.approx(sum(np.log10((known[w] + 1) / (total + len(known) + 1)) for w in words))
        assert np.isfinite(r.score) and r.score <= 0
    usual, jumbled = (ngrams.score(docs.sparkSession.createDataFrame([(1, t)], "doc_id long, text string"), docs).first().score
                      for t in ("the river wanders under old bridges", "eht revir srednaw rednu dlo segdirb"))
    assert usual > jumbled
    assert ngrams.score(empty, docs).count() == 0


def test_rare_words_have_context_in_a_large_corpus(spark, monkeypatch):
    rng = random.Random(8)
    texts = [" ".join(rng.choices(WORDS["en"], k=500)) for _ in range(400)] + ["blue lantern"] * 4 + ["blue moss", "old lantern"]
    training = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    lines = [["", *t.split(), ""] for t in texts]
    words, pairs = Counter(w for line in lines for w in line[1:]), Counter(p for line in lines for p in zip(line, line[1:]))
    whole = sum(words.values()) + len(words)

    def log(state, word):
        arcs = [n for (s, _), n in pairs.items() if s == state and n >= 3]
        spare, n = words[state] - sum(arcs) + len(arcs), pairs[state, word]
        return np.log10(((n if n >= 3 else 0) + spare * words[word] / whole) / (words[state] + len(arcs)))

    asked = ["blue lantern", "lantern blue", "the blue river of stone", "old lantern", ""]
    want = [sum(log(*p) for p in zip(["", *t.split()], [*t.split(), ""])) for t in asked]
    docs = spark.createDataFrame([*enumerate(asked), (9, "blue lanterns of zzyzx")], "doc_id long, text string")
    found = {r.doc_id: r.score for r in ngrams.score(docs, training).collect()}
    assert [found[i] for i in range(len(asked))] == pytest.approx(want)
    monkeypatch.setattr(ngrams, "CACHED", 5)  # nearly all arcs are joined
    assert {r.doc_id: r.score for r in ngrams.score(docs, training).collect()} == pytest.approx(found)


def test_exact_repeats_equal_brute_force(docs, rows):
    seen, want = set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        drop = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                drop[at:at + 100] = b"\1" * 100
            seen.add(data[at:at + 100])
        want[i] = len(data), sum(drop), bytes(c for c, d in zip(data, drop) if not d)
    found = repeats.remove_earlier_strings(docs).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in found} == want


def test_shared_passages_stay_in_the_first_document(docs, rows):
    found = {r.doc_id: r for r in chunks.remove_repeats(docs).collect()}
    passage = rows[65][1].split("\n")[1]
    assert passage in found[200].text and all(passage not in found[i].text for i in range(201, 206))
    assert all(found[i].text == rows[i][1] for i in range(60))
    assert found[300].text is None and found[301].text == ""


def test_chunks_of_a_very_frequent_passage_are_matched_in_parts(spark):
    passage = _sentence("en", 40)
    texts = spark.createDataFrame([(i, f"{i} {_sentence('de', 20)}\n{passage}\n{i}") for i in range(700)], "doc_id long, text string").coalesce(1)
    again = chunks._repeated_chunks(texts, 128)
    plan = again._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Join" not in plan  # chunks are exchanged in packed parts, not as rows
    shared = {d for d, n in Counter(r.digest for r in again.collect()).items() if n == 699}
    assert shared and all(r.first_id == 0 for r in again.where(F.col("digest").isin(*shared)).collect())
    kept = [r.doc_id for r in chunks.remove_repeats(texts).collect() if passage in r.text]
    assert kept == [0]


def test_short_passages_go_from_end_to_end(spark):
    rng = random.Random(11)
    made_up = lambda n: "".join(rng.choices("abcdefghij klmnopqrstuvwxyz", k=n))
    rows, want = [], {}
    for i in range(60):
        size = (127, 128, 200)[i % 3]
        passage, before, after = made_up(size - 3) + "é" + made_up(1), "日" + made_up(90), made_up(90)
        rows += [(i, f"{made_up(50)}[{passage}]{made_up(50)}"), (100 + i, f"{before}({passage}){after}")]
        want[100 + i] = f"{before}({passage if size < 128 else ''}){after}"
    found = {r.doc_id: r.text for r in chunks.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {**{i: t for i, t in rows if i < 100}, **want}


def test_mixture_meets_its_margins(spark, docs, empty):
    cells = spark.createDataFrame([("a", "x", 900), ("a", "y", 50), ("b", "x", 30), ("b", "y", 20)], "s string, l string, tokens long")
    share = lambda c, *v: spark.createDataFrame(list(zip(*[iter(v)] * 2)), f"{c} string, share double")
    got = mixing.rake(cells, {"s": share("s", "a", 0.5, "b", 0.5), "l": share("l", "x", 0.7, "y", 0.3)}, tolerance=1e-3)
    for column, want in (("s", {"a": 0.5, "b": 0.5}), ("l", {"x": 0.7, "y": 0.3})):
        assert {r[0]: r[1] for r in got.groupBy(column).agg(F.sum("weight")).collect()} == pytest.approx(want, abs=2e-3)
    mixed = mixing.mix(docs)
    assert mixed.count() == docs.count() and mixed.where("not probability between 0 and 1").count() == 0
    assert mixing.mix(empty).count() == 0
    found = mixing.shares(mixed).collect()
    assert {r.margin for r in found} == {"source", "lang", "topic"}
    taken = mixed.agg(F.sum(F.col("n_tokens") * F.col("probability")) / F.sum("n_tokens")).first()[0]
    assert taken == pytest.approx(0.5, abs=0.02)


def test_scarce_values_leave_their_share_to_others(spark):
    cells = spark.createDataFrame([("a", 9000), ("b", 900), ("c", 90), ("d", 10)], "s string, tokens long")
    got = {r.s: r.share for r in mixing.tempered(cells, "s", 0.3, size=0.5).collect()}
    most = {"a": 1.71, "b": 0.171, "c": 0.0171, "d": 0.0019}
    assert sum(got.values()) == pytest.approx(1) and all(got[k] <= most[k] + 1e-9 for k in most)
    assert [got[k] for k in "bcd"] == pytest.approx([most[k] for k in "bcd"])


def test_neighbours_recall_and_odd_vectors(spark):
    data = np.random.default_rng(3).normal(size=(800, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, data[0].tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    hits = sum(r.vec_id in np.argsort(-(unit @ unit[r.query_id]))[:7] for r in found)
    assert len(found) == 16 * 5 and hits >= 0.9 * len(found)
    assert next(r for r in found if r.query_id == 0 and r.rank == 1).vec_id == 903
    assert neighbours.nearest(vectors.limit(0), vectors, 5).count() == 0


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><div class='cookie-notice'>We use cookies.</div>"
            "<article><h1>Title {0}</h1><p>First &amp; best,\n  line.<p><b>Second<br>line.</b></p><form>Mail: <input></form></article>"
            "<div class='comments'><p>I disagree with all of it, at length.</p></div><footer>(c)</footer></body></html>")
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(5)] + [(9, None, None), (10, "bad", "<p>only <b>this")]
    found = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Title {i}\nFirst & best, line.\nSecond line." for i in range(5)}, 9: "", 10: "only this"}


def test_wrappers_of_the_main_text_are_not_skipped():
    story = "<h1>Title</h1><p>The river, at last, rose over its old bank.</p><p>Nobody was there to watch it.</p>"
    side = "<div class='sidebar'>Read more, now.</div><div id='site-nav'>Home, news.</div><button>Send.</button>"
    want = ["Title", "The river, at last, rose over its old bank.", "Nobody was there to watch it."]
    for wrapper in ("div class='content has-sidebar'", "div class=no-sidebar", "form action='/'", "div class='sidebar'", "form><div class='widget'", "div id='comments'"):
        assert [text for _, text, _ in pages.blocks(f"<body><{wrapper}>{story}{side}</body>")] == want
    replies = f"<div class='comments'><p>{'I disagree, at length. ' * 20}</p></div>"
    assert [text for _, text, _ in pages.blocks(f"<body><article>{story}</article>{replies}</body>")] == want
    assert [text for _, text, _ in pages.blocks("<body><article>" + "word " * 20 + "</article><footer>(c) The paper, in the old town.</footer></body>")] == [("word " * 20).strip()]


def test_title_and_lead_stay_with_a_long_body(spark):
    body = "The river rose over its old bank. " * 40
    page = ("<body><{0}><h1>Title</h1><p>A short lead.</p><div class='body'><p>" + body + "</p></div></{0}>"
            "<div class='stories'><a href='/1'>Another story, from today.</a> <a href='/2'>One more, from yesterday.</a></div></body>")
    rows = [(i, f"http://{tag}.example/{i}", page.format(tag)) for i, tag in enumerate(["article", "div", "article", "div"])]
    found = pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text for r in found] == [f"Title\nA short lead.\n{body.strip()}"] * 4


def test_names_of_what_stands_beside_an_article():
    names = ("reader-comments article-comments user-comments comment-thread related-posts related-articles share-buttons ad-slot page-footer "
             "newsletter-form post-navigation").split()
    beside = "".join(f"<div class='{n}'>Not this, at all.</div>" for n in names)
    page = f"<article><header><h1>Title</h1><p>A lead.</p></header><p>{'The river rose, again. ' * 40}</p>{beside}</article>"
    assert [text for _, text, _ in pages.blocks(page)] == ["Title", "A lead.", ("The river rose, again. " * 40).strip()]
    assert [text for _, text, _ in pages.blocks("<div class='article-header'><h1>Title</h1></div><div class='post'>Text.</div>")] == ["Title", "Text."]


def test_pages_of_a_host_vote_out_what_repeats(spark):
    """The boxes have names that say nothing; only other pages of the host show that they are not the article's."""
    page = ("<body><article><h1>Story {0}</h1><p>{1}</p><div class='k'>{2}</div><div class='q'><p>Every reader, old or new, is welcome here.</p></div>"
            "<div class='z'><a href='/{0}'>Read on, in story {0}</a></div></article></body>")
    stories = [(_sentence("en", 60) + ".", _sentence("en", 9) + ".") for _ in range(6)]
    rows = [(i, "http://many.example/x", page.format(i, *s)) for i, s in enumerate(stories)]
    rows += [(10 + i, "http://copies.example/x", page.format(7, *stories[0])) for i in range(5)]  # copies repeat as a whole
    found = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == f"Story {i}\n{a}\n{b}" for i, (a, b) in enumerate(stories))
    assert all(found[10 + i] == f"Story 7\n{stories[0][0]}\n{stories[0][1]}\nEvery reader, old or new, is welcome here." for i in range(5))


def test_filtered_results_are_computed_once(docs):
    def runs(frame, function):
        return frame._jdf.queryExecution().executedPlan().toString().count(f"ArrowEvalPython [{function}(")

    languages = language.identify(docs, language.train(docs, MODEL))
    assert runs(languages.where("lang_pred != 'und'"), "predict") == 1
    assert runs(chunks.remove_repeats(docs).where("length(text) > 0"), "cut") == 1


def test_few_rows_of_a_batch_are_python_objects_at_once():
    column = pa.array([f"{i} " * 2000 for i in range(4000)])
    tracemalloc.start()
    packed = each_row(str.encode, pa.binary(), column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert packed.cast(pa.string()).equals(column)
    assert peak < column.nbytes / 4
    assert len(each_row(str.encode, pa.binary(), column[:0])) == 0
