"""Language identification by piece unigrams, summed over every segmentation of each word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import HashTable, SpanHash, lower_ascii, utf8_blocks, word_spans

#: Label of texts without any letter.
UNDETERMINED = "und"
#: Longest piece and longest word in bytes; longer words are cut, and the parts scored apart.
PIECE_BYTES, WORD_BYTES = 16, 24
#: Words whose scores a worker remembers from one block of texts to the next.
KNOWN_WORDS = 1 << 18
_ROUNDS = 4


def vocabulary(model_file: str) -> list[bytes]:
    """Lower-case pieces of a sentencepiece vocabulary, with a space for its word mark, and all single bytes."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = {bytes([b]) for b in range(256)}
    for i in range(model.vocab_size()):
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)):
            pieces.add(model.id_to_piece(i).replace("▁", " ").lower().encode())
    return sorted(p for p in pieces if len(p) <= PIECE_BYTES)


def _extend(hashes: np.ndarray, byte: np.ndarray) -> np.ndarray:
    return (hashes ^ (byte.astype(np.uint64) + np.uint64(1))) * np.uint64(0x9FB21C651E98DF25) ^ (hashes >> np.uint64(29))


class Lattice:
    """All ways to cut words into vocabulary pieces."""

    def __init__(self, pieces: list[bytes]):
        hashes = []
        for piece in pieces:
            h = np.ones(1, np.uint64)
            for byte in piece:
                h = _extend(h, np.array([byte]))
            hashes.append(h)
        self._table, self.size = HashTable(np.concatenate(hashes)), len(pieces)

    def edges(self, words: np.ndarray) -> dict[tuple[int, int], np.ndarray]:
        """Piece number of each byte range (-1: none) for words of one length, one per row."""
        length, out = words.shape[1], {}
        for start in range(length):
            h = np.ones(len(words), np.uint64)
            for end in range(start + 1, min(length, start + PIECE_BYTES) + 1):
                h = _extend(h, words[:, end - 1])
                out[start, end] = self._table(h)
        return out

    @staticmethod
    def forward(edges: dict[tuple[int, int], np.ndarray], prob: np.ndarray, length: int) -> list[np.ndarray]:
        """Probability of each prefix, summed over its segmentations; ``prob`` ends with a row of zeros."""
        reach = [np.ones((len(edges[0, 1]), prob.shape[1]))]
        for end in range(1, length + 1):
            reach.append(sum(reach[start] * prob[edges[start, end]] for start in range(max(0, end - PIECE_BYTES), end)))
        return reach

    def expected(self, words: np.ndarray, weight: np.ndarray, prob: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over the segmentations of ``words``, ``weight`` (word, language) times each."""
        length, edges = words.shape[1], self.edges(words)
        reach = self.forward(edges, prob, length)
        rest: list = [None] * length + [weight / reach[length]]
        used = np.zeros((self.size + 1, prob.shape[1]))
        for start in range(length - 1, -1, -1):
            rest[start] = 0
            for end in range(start + 1, min(length, start + PIECE_BYTES) + 1):
                piece = edges[start, end]
                onward = prob[piece] * rest[end]
                rest[start] = rest[start] + onward
                for language in range(prob.shape[1]):
                    used[:, language] += np.bincount(np.where(piece < 0, self.size, piece), reach[start][:, language] * onward[:, language], self.size + 1)
        return used[:-1]


class _Words:
    """Distinct words of a block of texts, and where each occurs."""

    def __init__(self, offsets: np.ndarray, data: np.ndarray):
        self._data = lower_ascii(data)
        start, end, text = word_spans(self._data, offsets)
        if len(start) and (end - start).max() > WORD_BYTES:
            parts = -(-(end - start) // WORD_BYTES)
            within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            start, end, text = np.repeat(start, parts) + within * WORD_BYTES, np.repeat(end, parts), np.repeat(text, parts)
            end = np.minimum(end, start + WORD_BYTES)
        #: Hash of each distinct word; for each occurrence its word's number and its text's
        self.hashes, first, self.number = np.unique(SpanHash(self._data)(start, end), return_index=True, return_inverse=True)
        self.text, self._start, self._length = text, start[first], (end - start)[first]

    def by_length(self, which: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The words with numbers ``which`` as rows of bytes after a space, one length at a time."""
        for length in np.unique(self._length[which]):
            same = which[self._length[which] == length]
            for at in range(0, len(same), 1 << 14):
                part = same[at:at + (1 << 14)]
                body = self._data[self._start[part][:, None] + np.arange(length)]
                yield part, np.concatenate([np.full((len(part), 1), 32, np.uint8), body], axis=1)


class LanguageModel:
    """Piece probabilities per language."""

    def __init__(self, pieces: list[bytes], languages: list[str], prob: np.ndarray):
        self.languages, self.lattice = languages, Lattice(pieces)
        self.prob = np.vstack([prob, np.zeros(len(languages))])
        self._known, self._scores = np.zeros(0, np.uint64), np.zeros((0, len(languages)))

    @classmethod
    def fit(cls, words: pd.DataFrame, pieces: list[bytes]) -> LanguageModel:
        """Expectation maximisation over ``words(lang, word, n)``."""
        languages = sorted(words.lang.unique())
        lattice, prob = Lattice(pieces), np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
        prob[-1] = 0
        counts = words.pivot_table(index="word", columns="lang", values="n", aggfunc="sum", fill_value=0)[languages]
        lengths = counts.index.map(len)
        groups = [(np.array([list(b" " + w) for w in counts.index[lengths == n]], np.uint8), counts[lengths == n].to_numpy(float)) for n in sorted(set(lengths))]
        for _ in range(_ROUNDS):
            used = sum(lattice.expected(*group, prob) for group in groups)
            used += 0.5 / len(pieces) + 1e-4 * used.mean(axis=1, keepdims=True)  # every piece stays possible
            prob[:-1] = used / used.sum(axis=0)
        return cls(pieces, languages, prob[:-1])

    def log_likelihoods(self, offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Natural log probability of each text of a block in each language."""
        words = _Words(offsets, data)
        at = np.searchsorted(self._known, words.hashes)
        new = np.flatnonzero(np.append(self._known, np.uint64(0))[at] != words.hashes)
        scores = np.append(self._scores, np.zeros((1, len(self.languages))), axis=0)[at]
        for which, spelled in words.by_length(new):
            scores[which] = np.log(self.lattice.forward(self.lattice.edges(spelled), self.prob, spelled.shape[1])[-1])
        if len(self._known) + len(new) > KNOWN_WORDS:
            self._known, self._scores = words.hashes, scores
        else:
            self._known, self._scores = np.insert(self._known, at[new], words.hashes[new]), np.insert(self._scores, at[new], scores[new], axis=0)
        return np.stack([np.bincount(words.text, scores[words.number, i], len(offsets) - 1) for i in range(len(self.languages))], axis=1)


def train(labelled: DataFrame, model_file: str, rows_per_language: int = 500) -> LanguageModel | None:
    """Fit on about ``rows_per_language`` texts of each language in ``labelled(text, lang)``.

    Rows are taken by a hash of the text, so the sample spreads over the whole table; rows with
    a null text or language are left out. Only the sample's word counts reach the driver.
    Without any such row there is no model (None).
    """
    labelled = labelled.where("text is not null and lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not rows:
        return None
    share = F.create_map(*(F.lit(x) for lang, n in rows.items() for x in (lang, min(1.0, rows_per_language / n))))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(share, F.col("lang")) * (1 << 20))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(1).to_numpy(zero_copy_only=False)
            for first, offsets, data in utf8_blocks(batch.column(0)):
                words = _Words(offsets, data)
                spelled = np.empty(len(words.hashes), object)
                for which, rows in words.by_length(np.arange(len(spelled))):
                    spelled[which] = [row.tobytes()[1:] for row in rows]
                counts = pd.DataFrame({"lang": langs[first + words.text], "word": spelled[words.number]}).value_counts().rename("n").reset_index()
                yield pa.RecordBatch.from_pandas(counts, preserve_index=False, schema=pa.schema({"lang": pa.string(), "word": pa.binary(), "n": pa.int64()}))

    words = sample.mapInArrow(run, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas()
    words["word"] = words["word"].map(bytes)
    missing = [lang for lang in rows if lang not in set(words.lang)]
    words = pd.concat([words, pd.DataFrame({"lang": missing, "word": [b"?"] * len(missing), "n": 1})])
    return LanguageModel.fit(words, vocabulary(model_file))


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the chosen language's share of the total probability.

    Only ``text`` is looked at. Null texts and texts without a letter get ``und`` and score 0.
    Columns named ``lang_pred`` or ``score`` are replaced. Without a model every text gets ``und``.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)
    letters = F.coalesce(F.col("text").cast("string").rlike(r"\p{L}"), F.lit(False))

    @F.arrow_udf("lang_pred string, score double")
    def predict(text: pa.Array) -> pa.Array:
        model, best, scores = shared.value, [np.zeros(0, np.int64)], [np.zeros(0)]
        for _, offsets, data in utf8_blocks(text):
            logs = model.log_likelihoods(offsets, data)
            odds = np.exp(logs - logs.max(axis=1, keepdims=True))
            best.append(logs.argmax(axis=1))
            scores.append(odds.max(axis=1) / odds.sum(axis=1))
        languages = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best)))
        return pa.StructArray.from_arrays([languages, pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    # Spark would run a deterministic function a second time for a filter on its result
    predict = predict.asNondeterministic()
    found = docs.withColumn("_guess", predict(F.col("text").cast("string"))).withColumn("_letters", letters)
    return found.withColumns({
        "lang_pred": F.when(F.col("_letters"), F.col("_guess.lang_pred")).otherwise(UNDETERMINED),
        "score": F.when(F.col("_letters"), F.col("_guess.score")).otherwise(0.0),
    }).drop("_guess", "_letters")
