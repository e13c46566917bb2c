"""Exact removal of byte strings that occur earlier in the corpus, by prefix-free parsing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.common import SpanHash, each_row, stored, utf8_blocks

#: Bytes of a trigger. Two equal strings have the same triggers, as these depend on content alone.
_TRIGGER = 40


class Parse:
    """Phrases of a block of texts, cut at rolling-hash triggers.

    The trigger of a string of ``length`` bytes is the smallest hash of any ``_TRIGGER`` bytes in
    it. Neighbouring strings with one trigger form a phrase, which covers their bytes.
    """

    def __init__(self, offsets: np.ndarray, data: np.ndarray, length: int):
        self._length, count, trigger = length, len(data) - length + 1, min(_TRIGGER, length)
        if count <= 0:
            self.strings = self.first = self.last = self.text = np.zeros(0, np.int64)
            self.trigger = np.zeros(0, np.uint64)
            return
        self._hash = SpanHash(data)
        low, width, span = self._hash(slice(0, len(data) - trigger + 1), slice(trigger, None)), 1, length - trigger + 1
        while 2 * width <= span:
            low, width = np.minimum(low[:-width], low[width:]), 2 * width
        low = np.minimum(low[:count], low[span - width:][:count])
        inside = np.zeros(len(data) + 1, np.int8)  # strings that lie within one text
        long = offsets[1:] - offsets[:-1] >= length
        np.add.at(inside, offsets[:-1][long], 1)
        np.add.at(inside, offsets[1:][long] - length + 1, -1)
        #: Starts of all strings, and the first and last string of each phrase with its trigger and text
        self.strings = np.flatnonzero(np.cumsum(inside, dtype=np.int8)[:count])
        low = low[self.strings]
        text = np.searchsorted(offsets, self.strings, "right") - 1
        new = np.append(True, (low[1:] != low[:-1]) | (text[1:] != text[:-1]))[:len(low)]
        self.first = np.flatnonzero(new)
        self.last = np.append(self.first[1:], len(low))[:len(self.first)] - 1
        self.trigger, self.text = low[self.first], text[self.first]

    def phrase_hashes(self) -> np.ndarray:
        """Hash of the bytes that each phrase covers."""
        return self._hash(self.strings[self.first], self.strings[self.last] + self._length)

    def string_hashes(self) -> np.ndarray:
        """Hash of each string."""
        return self._hash(self.strings, self.strings + self._length) if len(self.strings) else self.trigger


def _phrases(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, data in utf8_blocks(batch.column(1)):
                parse = Parse(offsets, data, length)
                if len(parse.first):
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(first + parse.text)), pa.array(parse.trigger.view(np.int64)), pa.array(parse.phrase_hashes().view(np.int64))], ["doc_id", "trigger", "phrase"])

    return docs.mapInArrow(run, "doc_id long, trigger long, phrase long")


def _strings(marked: DataFrame, length: int) -> DataFrame:
    """Hashes of the strings in the phrases that ``partly`` lists, once per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, packed, partly in zip(batch.column(0), batch.column(1), batch.column(2)):
                data = np.frombuffer(zstandard.decompress(packed.as_py()), np.uint8)
                parse = Parse(np.array([0, len(data)]), data, length)
                chosen = np.isin(parse.phrase_hashes().view(np.int64), partly.values.to_numpy())
                hashes = np.unique(parse.string_hashes()[np.repeat(chosen, parse.last - parse.first + 1)]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(hashes), doc_id.as_py(), np.int64)), pa.array(hashes)], ["doc_id", "string"])

    return marked.mapInArrow(run, "doc_id long, string long")


def pack(column: str) -> Column:
    """The texts of a column compressed, for shuffles."""
    @F.arrow_udf("binary")
    def run(text: pa.Array) -> pa.Array:
        return each_row(lambda t: None if t is None else zstandard.compress(t.encode(), 3), pa.binary(), text)

    return run(F.col(column).cast("string"))


def earlier_strings(docs: DataFrame, length: int) -> DataFrame:
    """Which strings of ``length`` bytes in ``docs(doc_id, text)`` a document of smaller ``doc_id`` has.

    Returns ``doc_id`` with the hashes of phrases in which all strings are such (``whole``) and of
    single strings (``single``); either can be null.

    Phrases stand in for the strings in them. A trigger in one document alone ends the matter; where
    phrases are equal, their strings are too, and all but the first document's go. Only where equal
    triggers stand in different phrases, at the ends of shared passages, are single strings compared,
    once for each distinct phrase. All comparisons are of 64-bit hashes, and minima alone are grouped, so a passage
    that very many documents share is counted in parallel.
    """
    packed = docs.select("doc_id", pack("text").alias("packed"))
    phrases = _phrases(docs.where("doc_id is not null"), length)
    shared = phrases.groupBy("trigger").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), (F.min("phrase") == F.max("phrase")).alias("equal"))
    shared = shared.where("first_id < last_id").drop("last_id")
    met = stored(phrases.join(shared, "trigger").where("not equal or doc_id > first_id").select("doc_id", "phrase", "equal"), "shared-phrases")
    owner = met.where("not equal").groupBy("phrase").agg(F.min("doc_id").alias("owner"))
    again = F.col("equal") | (F.col("doc_id") > F.col("owner"))
    marks = stored(met.join(owner, "phrase", "left").groupBy("doc_id").agg(
        F.collect_set(F.when(again, F.col("phrase"))).alias("whole"),
        F.collect_set(F.when(~again, F.col("phrase"))).alias("partly")), "phrase-marks")
    strings = stored(_strings(packed.join(marks.where("size(partly) > 0").select("doc_id", "partly"), "doc_id"), length), "strings")
    earlier = strings.groupBy("string").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")).where("first_id < last_id")
    single = strings.join(earlier, "string").where("doc_id > first_id").groupBy("doc_id").agg(F.collect_set("string").alias("single"))
    return marks.select("doc_id", "whole").join(single, "doc_id", "left")


def repeated_bytes(data: np.ndarray, whole: np.ndarray | None, single: np.ndarray | None, length: int) -> np.ndarray:
    """Which bytes of a text lie in a string that it has before or that ``earlier_strings`` found."""
    parse = Parse(np.array([0, len(data)]), data, length)
    own = parse.string_hashes().view(np.int64)
    again = np.ones(len(own), bool)
    again[np.unique(own, return_index=True)[1]] = False
    if whole is not None and len(own):
        again |= np.repeat(np.isin(parse.phrase_hashes().view(np.int64), whole), parse.last - parse.first + 1)
    if single is not None:
        again |= np.isin(own, single)
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, parse.strings[again], 1)
    np.add.at(change, parse.strings[again] + length, -1)
    return np.cumsum(change)[:-1] > 0


def remove_earlier_strings(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts earlier.

    Earlier means in a document of smaller ``doc_id``, or further to the front of the same one.
    Takes ``doc_id`` and ``text``, other columns are left out; returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the bytes left over, as a
    binary since a cut may divide a character. Null texts count as empty. Rows without a
    ``doc_id`` are compared with themselves only, and so are rows that share one with each other.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(packed: pd.Series, whole: pd.Series, single: pd.Series) -> pd.DataFrame:
        rows = []
        for text, phrases, strings in zip(packed, whole, single):
            data = np.frombuffer(zstandard.decompress(text), np.uint8)
            drop = repeated_bytes(data, phrases, strings, length)
            rows.append((len(data), int(drop.sum()), int((np.diff(np.append(0, drop.astype(np.int8))) == 1).sum()), data[~drop].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    found = docs.select("doc_id", pack("text").alias("packed")).join(earlier_strings(docs, length), "doc_id", "left")
    return found.select("doc_id", cut("packed", "whole", "single").alias("_cut")).select("doc_id", "_cut.*")
