"""Language-model scores from weighted backoff arcs over words and their spelling.

The state after a token is that token; a text starts in the state that its end leads to. A state has
arcs for the words that often follow it; its failure arc goes to the state without history, which has
an arc for each word seen in training. Any other word fails once more, and is spelled by n-grams of
bytes, learned from rare words, with failure arcs of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import HashTable, SpanHash, lower_ascii, stored, utf8_blocks, word_spans

#: Bytes in the longest n-gram; packed into the lower 56 bits of a key, so at most 7.
ORDER = 6
#: Times that a pair must occur to have an arc. Spelling is learned from words that occur less often.
KNOWN_AFTER = 3
#: Most words, and most pairs, whose arcs go to every task; the texts' other ones are joined with the stored arcs.
CACHED = 1 << 16
#: The filter of the other pairs has 64 times two to this power bits.
_FILTER_BITS = 19
#: Tokens or symbols counted at a time.
_COUNTED = 1 << 21
_SPACE, _END = 32, 10
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(ORDER + 1)], np.uint64)
#: Marks the key of a history among those of n-grams.
_HISTORY = 1 << 56


class _Tokens:
    """Tokens of a block: the words in lower case, and one end per text."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray):
        self._data = np.maximum(lower_ascii(data), 1)  # 0 stands for no history
        start, end, text = word_spans(self._data, offsets)
        ends = np.arange(len(offsets) - 1)
        order = np.argsort(np.concatenate([text, ends]), kind="stable")
        #: Hash of each token, 0 for an end, and the text that it is in
        self.keys = np.concatenate([SpanHash(self._data)(start, end), np.zeros(len(ends), np.uint64)])[order]
        self.text = np.concatenate([text, ends])[order]
        self._start, self._size = np.concatenate([start, 0 * ends])[order], np.concatenate([end - start, 0 * ends])[order]

    def states(self) -> np.ndarray:
        """The token before each one; before the first of a text, an end."""
        return np.append(np.uint64(0), self.keys[:-1])

    def words(self, chosen: np.ndarray) -> pa.Array:
        """The chosen tokens as strings, an end as an empty one."""
        start, size = self._start[chosen], self._size[chosen]
        offsets = np.append(0, np.cumsum(size))
        data = self._data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
        return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())


def _pair(state: np.ndarray, word: np.ndarray) -> np.ndarray:
    return (state << np.uint64(1) | state >> np.uint64(63)) ^ word


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _word_counts(docs: DataFrame) -> DataFrame:
    """``(key, word, n)``: how often each token occurs in ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, words = np.zeros(0, np.uint64), np.zeros(0, np.int64), pa.array([], pa.string())
        for batch in batches:
            for _, offsets, data in utf8_blocks(batch.column(0)):
                tokens = _Tokens(offsets, data)
                found, at, times = np.unique(tokens.keys, return_index=True, return_counts=True)
                words = pa.concat_arrays([words, tokens.words(at)])
                keys, at, where = np.unique(np.concatenate([keys, found]), return_index=True, return_inverse=True)
                n, words = np.bincount(where, np.concatenate([n, times]), len(keys)).astype(np.int64), words.take(pa.array(at))
                if len(keys) > 1 << 19 or words.nbytes > 1 << 26:
                    yield pa.RecordBatch.from_arrays([_long(keys), words, pa.array(n)], ["key", "word", "n"])
                    keys, n, words = keys[:0], n[:0], words[:0]
        yield pa.RecordBatch.from_arrays([_long(keys), words, pa.array(n)], ["key", "word", "n"])

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "key long, word string, n long").groupBy("key", "word").agg(F.sum("n").alias("n"))


def _pair_counts(docs: DataFrame) -> DataFrame:
    """``(pair, state, n)``: how often each token follows each state in ``docs``."""

    def counted(states: list[np.ndarray], words: list[np.ndarray]) -> pa.RecordBatch:
        state = np.concatenate([np.zeros(0, np.uint64), *states])
        pair, at, n = np.unique(_pair(state, np.concatenate([state[:0], *words])), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([_long(pair), _long(state[at]), pa.array(n)], ["pair", "state", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states, words = [], []
        for batch in batches:
            for _, offsets, data in utf8_blocks(batch.column(0)):
                tokens = _Tokens(offsets, data)
                states.append(tokens.states())
                words.append(tokens.keys)
                if sum(map(len, words)) > _COUNTED:
                    yield counted(states, words)
                    states, words = [], []
        yield counted(states, words)

    return docs.select(F.col("text").cast("string")).mapInArrow(run, "pair long, state long, n long").groupBy("pair", "state").agg(F.sum("n").alias("n"))


def spelling(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each symbol of a block of words as the last byte of an n-gram, and the word that it is in.

    A word is spelled with a space after it, an end as a symbol of its own. The n-grams reach back
    to the space before the word.
    """
    size = np.diff(offsets) + 1
    first, word = offsets[:-1] + np.arange(len(size)), np.repeat(np.arange(len(size)), size)
    symbols = np.full(len(word), _SPACE, np.uint8)
    symbols[np.arange(len(data)) + np.repeat(np.arange(len(size)), size - 1)] = data
    symbols[first[size == 1]] = _END
    grams = symbols.astype(np.uint64)
    before = np.append(np.uint8(_SPACE), np.where(symbols == _END, _SPACE, symbols))
    for back in range(1, ORDER):
        grams[back - 1:] |= before[:max(0, len(before) - back)].astype(np.uint64) << np.uint64(8 * back)
    for at in range(ORDER - 2):
        grams[first[size > at] + at] &= _MASKS[at + 2]
    return grams, word


def _spelling_arcs(words: DataFrame) -> DataFrame:
    """``(key, n, kinds)`` of each n-gram in ``words(word, n)``, and of each history with its number of different symbols."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            times = batch.column(1).to_numpy()
            for first, offsets, data in utf8_blocks(batch.column(0)):
                grams, word = spelling(offsets, data)
                n = times[first + word]
                for size in range(1, ORDER + 1):
                    there = grams > _MASKS[size - 1]
                    found, where = np.unique(grams[there] & _MASKS[size], return_inverse=True)
                    yield pa.RecordBatch.from_arrays([_long(found), pa.array(np.bincount(where, n[there], len(found)).astype(np.int64))], ["key", "n"])

    grams = stored(words.select("word", "n").mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")), "spelling-counts")
    histories = grams.groupBy((F.shiftright("key", 8) + F.lit(_HISTORY)).alias("key")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    return grams.withColumn("kinds", F.lit(0).cast("long")).unionByName(histories)


def _spelled(words: DataFrame, arcs: DataFrame) -> DataFrame:
    """``(key, spelled)``: log10 probability of the spelling of each of ``words(key, word)``.

    Witten-Bell smoothing: each n-gram's probability leans on that of the one without its oldest symbol.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in utf8_blocks(batch.column(1)):
                grams, word = spelling(offsets, data)
                order = np.lexsort((grams, word))
                grams, word = grams[order], word[order]
                new = np.flatnonzero(np.append(True, (grams[1:] != grams[:-1]) | (word[1:] != word[:-1]))[:len(word)])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + word[new])), _long(grams[new]), pa.array(np.diff(np.append(new, len(word))))], ["key", "gram", "times"])

    symbols = stored(words.select("key", "word").mapInArrow(run, "key long, gram long, times long"), "spelled-words")
    looks = []
    for size in range(1, ORDER + 1):
        gram = F.col("gram").bitwiseAND(F.lit(int(_MASKS[size])))
        for key in (gram, F.shiftright(gram, 8) + F.lit(_HISTORY)):
            looks.append(F.when(F.col("gram") > int(_MASKS[size - 1]), F.struct(F.lit(size).alias("size"), key.alias("key"))))
    sought = symbols.select("gram").distinct().select("gram", F.explode(F.array_compact(F.array(*looks))).alias("_look")).select("gram", "_look.*")
    short = F.col("key").bitwiseAND(F.lit(_HISTORY - 1)) < 1 << 16  # few by nature, and sought by all
    met = sought.where(short).join(F.broadcast(arcs.where(short)), "key").unionByName(sought.where(~short).join(arcs.where(~short), "key"))

    def total(size: int, history: bool, column: str, without: int) -> Column:
        return F.coalesce(F.sum(F.when((F.col("size") == size) & ((F.col("key") >= _HISTORY) == F.lit(history)), F.col(column))), F.lit(without))

    sums = [total(size, *what).alias(f"{name}{size}") for size in range(1, ORDER + 1)
            for name, what in (("n", (False, "n", 0)), ("all", (True, "n", 0)), ("kinds", (True, "kinds", 1)))]
    prob = F.lit(1 / 256)
    for size in range(1, ORDER + 1):
        prob = (F.col(f"n{size}") + F.col(f"kinds{size}") * prob) / (F.col(f"all{size}") + F.col(f"kinds{size}"))
    known = met.groupBy("gram").agg(*sums).select("gram", F.log10(prob).alias("log"))
    return symbols.join(known, "gram", "left").groupBy("key").agg(F.sum(F.col("times") * F.coalesce("log", F.lit(-np.log10(256)))).alias("spelled"))


class _Cache:
    """The most frequent rows of a table of arcs, for look-up in bulk."""

    def __init__(self, arcs: DataFrame, key: str, *values: str):
        sizes = arcs.groupBy("n").count().toPandas().sort_values("n", ascending=False)
        fits = sizes["n"][sizes["count"].cumsum() <= CACHED]
        #: Rows with a smaller ``n`` are left out
        self.least = int(fits.min()) if len(fits) else 1 << 62
        self.complete = len(fits) == len(sizes)
        rows = arcs.where(F.col("n") >= self.least).select(key, *values).toPandas()
        self.find = HashTable(rows[key].to_numpy(np.int64).view(np.uint64))
        #: Each value by row, and 0 for row -1
        self.values = [np.append(rows[v].to_numpy(float), 0) for v in values]


def _filter(pairs: DataFrame) -> np.ndarray:
    """Bits that are set for all of ``pairs`` and few others, while there are not very many."""
    slot = F.shiftrightunsigned("pair", 64 - _FILTER_BITS).alias("slot")
    rows = pairs.groupBy(slot).agg(F.expr("bit_or(shiftleft(1L, cast(pair & 63 as int)))").alias("bits")).toPandas()
    out = np.zeros(1 << _FILTER_BITS, np.uint64)
    out[rows["slot"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _lists(values: pa.Array, text: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(n + 1)).astype(np.int32)), values)


def score(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score the texts of ``docs(doc_id, text, ...)`` by a model of the texts of ``training``.

    Returns the columns of ``docs`` but ``text`` with ``n_tokens`` (words and one end),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10 probability
    under add-one smoothed token counts) and ``score`` (under the backoff arcs). Null texts count as
    empty, in training too; without any training row nothing is known.

    Every word is a state, and what has an arc does not depend on the size of the corpus. The most
    frequent arcs go to every task, which saves most look-ups; all others are joined with the texts.
    """
    spark = docs.sparkSession.sparkContext
    counts = stored(_word_counts(training), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    whole = float(max(1, tokens + distinct))
    follow = stored(_pair_counts(training).where(F.col("n") >= KNOWN_AFTER), "pair-counts")
    # a state's failure arc has what its other arcs leave, and one more for each of them
    states = follow.groupBy(F.col("state").alias("key")).agg(F.sum("n").alias("kept"), F.count("*").alias("kinds"))
    kinds = F.coalesce("kinds", F.lit(0))
    spare = F.col("n") - F.coalesce("kept", F.lit(0)) + kinds
    # a token in a text is read once and left once, so both weights are one
    words = stored(counts.drop("word").join(states, "key", "left").select(
        "key", "n", spare.alias("spare"), (F.log10(F.col("n") / whole) + F.log10(spare / (F.col("n") + kinds))).alias("weight"), F.log10(F.col("n") + 1).alias("counted")), "word-arcs")
    often = words.where(F.col("n") >= KNOWN_AFTER)
    word = F.col("pair").bitwiseXOR(F.shiftleft("state", 1).bitwiseOR(F.shiftrightunsigned("state", 63)))
    pairs = follow.join(often.select(F.col("key").alias("state"), "spare"), "state").withColumn("key", word).join(often.select("key", F.col("n").alias("alone")), "key")
    # what an arc gives beyond the failure arc and the word without history
    pairs = stored(pairs.select("pair", "n", F.log10(1 + F.col("n") * whole / (F.col("spare") * F.col("alone").cast("double"))).alias("gain")), "pair-arcs")
    word_cache, pair_cache = _Cache(words, "key", "weight", "counted"), _Cache(pairs, "pair", "gain")
    other_pairs = pairs.where(F.col("n") < pair_cache.least)
    shared = spark.broadcast((word_cache, pair_cache, None if pair_cache.complete else _filter(other_pairs)))

    kept = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    texts = docs.select(*kept, F.monotonically_increasing_id().alias("_row"), F.col("text").cast("string").alias("_text"))
    added = "_tokens long, _known long, _base double, _score double, _keys array<long>, _words array<string>, _pairs array<long>"
    names = [part.split()[0] for part in added.split(", ")]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, others = shared.value
        for batch in batches:
            for first, offsets, data in utf8_blocks(batch.column(batch.num_columns - 1)):
                block, n = _Tokens(offsets, data), len(offsets) - 1
                pair = _pair(block.states(), block.keys)
                word, arc = words.find(block.keys), pairs.find(pair)
                rare, left = np.flatnonzero(word < 0), np.zeros(0, np.int64)
                if others is not None:
                    left = np.flatnonzero(arc < 0)
                    bits = others[(pair[left] >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)]
                    left = left[bits >> (pair[left] & np.uint64(63)) & np.uint64(1) == 1]
                total = lambda values: pa.array(np.bincount(block.text, values, n))
                columns = [pa.array(np.bincount(block.text, minlength=n)), pa.array(np.bincount(block.text[word >= 0], minlength=n)),
                           total(words.values[1][word]), total(words.values[0][word] + pairs.values[0][arc]),
                           _lists(_long(block.keys[rare]), block.text[rare], n), _lists(block.words(rare), block.text[rare], n), _lists(_long(pair[left]), block.text[left], n)]
                yield pa.RecordBatch.from_arrays([*batch.slice(first, n).columns[:-1], *columns], [*batch.schema.names[:-1], *names])

    schema = texts.drop("_text").schema
    for field in docs.sparkSession.createDataFrame([], added).schema:
        schema = schema.add(field)
    walked = stored(texts.mapInArrow(walk, schema), "walked-texts")
    rare = walked.select("_row", F.explode(F.arrays_zip(F.col("_keys").alias("key"), F.col("_words").alias("word"))).alias("_word")).select("_row", "_word.*")
    other_words = words.where(F.col("n") < word_cache.least).select("key", "weight", "counted", F.lit(1).alias("known"))
    new = stored(rare.join(other_words, "key", "left_anti").select("key", "word").distinct(), "new-words")
    rest = float(np.log10(distinct / whole)) if tokens else 0.0
    spelled = _spelled(new, _spelling_arcs(counts.where(F.col("n") < KNOWN_AFTER)))
    spelled = spelled.select("key", (F.col("spelled") + rest).alias("weight"), F.lit(0.0).alias("counted"), F.lit(0).alias("known"))
    more = rare.select("_row", "key").join(other_words.unionByName(spelled), "key").select("_row", "weight", "counted", "known")
    if not pair_cache.complete:
        gains = walked.select("_row", F.explode("_pairs").alias("pair")).join(other_pairs, "pair")
        more = more.unionByName(gains.select("_row", F.col("gain").alias("weight"), F.lit(0.0).alias("counted"), F.lit(0).alias("known")))
    more = more.groupBy("_row").agg(F.sum("weight").alias("_more"), F.sum("counted").alias("_more_base"), F.sum("known").alias("_more_known"))
    return walked.join(more, "_row", "left").select(
        *kept, F.col("_tokens").alias("n_tokens"), (F.col("_known") + F.coalesce("_more_known", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("_base") + F.coalesce("_more_base", F.lit(0.0)) - F.col("_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        (F.col("_score") + F.coalesce("_more", F.lit(0.0))).alias("score"))
