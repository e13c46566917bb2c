"""Near-duplicate documents by SimHash fingerprints, found with Golay-code fuzzy hashing."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import stored
from larder.llm.components import connected_components

#: Largest number of differing bits that the fuzzy keys are built to find.
MAX_BITS = 3
#: Shingles counted at a time, which bounds memory for very long texts.
_STEP = 1 << 15


def fingerprint(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of the text's word shingles, each counted as often as it occurs.

    A-Z is lower-cased and words are runs without ASCII white space. A bit is set if it is set
    in more than half of the shingles' XXH64 values. Without words the fingerprint is 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(itertools.islice(words, i, None) for i in range(size))))
    total, ones = len(words) - size + 1, np.zeros(64, np.int64)
    while part := [xxhash.xxh64_intdigest(s, 42) for s in itertools.islice(shingles, _STEP)]:
        ones += np.unpackbits(np.array(part, ">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, fingerprint)`` of every row; the fingerprint is a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fingerprint long")


@functools.cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check bits of each 12-bit message, and per syndrome the error patterns of up to 4 bits.

    The binary Golay code (23, 12) is perfect: each 23-bit word lies within 3 bits of exactly
    one codeword, and within 4 bits of either that one alone or of six.
    """
    generator = 0b101011100011
    checks = np.zeros(4096, np.int64)
    for message in range(4096):
        rest = message << 11
        for bit in range(22, 10, -1):
            if rest >> bit & 1:
                rest ^= generator << (bit - 11)
        checks[message] = rest
    patterns: dict[int, list[int]] = {}
    for weight in range(5):
        for bits in itertools.combinations(range(23), weight):
            error = sum(1 << b for b in bits)
            patterns.setdefault(int(checks[error >> 11]) ^ (error & 2047), []).append(error)
    table = np.array([patterns[s] + patterns[s][:1] * (6 - len(patterns[s])) for s in range(2048)], np.int64)
    return checks, table, np.array([len(patterns[s]) for s in range(2048)])


def fuzzy_keys(prints: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Keys under which fingerprints are filed and looked up, as ``(key, row)`` pairs of arrays.

    The fingerprint is cut into segments A (23 bits), B (23) and C (18). A segment with at most
    one error has the other's nearest codeword among the codewords within 4 bits of it; with two
    errors both share one of those. Three errors over three segments leave either a segment
    exact, or one error in each and so one half of C exact:

    * C exact: A or B has at most one error;
    * A exact: B has at most two errors, and the same with A and B exchanged;
    * one error in each: nearest codewords of A and B, with either half of C.

    Every key fixes 30 or more bits, so few unrelated fingerprints meet under one.
    """
    checks, table, count = _golay_tables()
    x = prints.view(np.uint64)
    a, b = (x >> np.uint64(41)).astype(np.int64), (x >> np.uint64(18)).astype(np.int64) & (1 << 23) - 1
    c = x.astype(np.int64) & (1 << 18) - 1
    rows = np.arange(len(x))

    def near(word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        syndrome = checks[word >> 11] ^ (word & 2047)
        several = np.arange(6) < count[syndrome][:, None]
        return ((word[:, None] ^ table[syndrome]) >> 11)[several], np.repeat(rows, count[syndrome])

    (near_a, row_a), (near_b, row_b) = near(a), near(b)
    first = np.searchsorted(row_a, rows), np.searchsorted(row_b, rows)
    best_a, best_b = near_a[first[0]], near_b[first[1]]
    filed = [(c << 12 | best_a, rows), (c << 12 | best_b, rows), (a[row_b] << 12 | near_b, row_b), (b[row_a] << 12 | near_a, row_a)]
    sought = [(c[row_a] << 12 | near_a, row_a), (c[row_b] << 12 | near_b, row_b), *filed[2:]]
    # one error each: the two A differ in parity, so one parity is filed and the other looks up
    odd = np.bitwise_count(a) % 2 == 1
    per_b = np.bincount(row_b, minlength=len(x))
    keep = ~odd[row_a]
    again = np.where(keep, per_b[row_a], 0)
    pair_row = np.repeat(row_a, again)
    within = np.arange(len(pair_row)) - np.repeat(np.cumsum(again) - again, again)
    pair = np.repeat(near_a, again) << 12 | near_b[first[1][pair_row] + within]
    for half in (c >> 9, c & 511):
        filed.append(((half << 24 | best_a << 12 | best_b)[odd], rows[odd]))
        sought.append((half[pair_row] << 24 | pair, pair_row))
    return tuple(tuple(map(np.concatenate, zip(*((key << 3 | kind, row) for kind, (key, row) in enumerate(side))))) for side in (filed, sought))


def _keyed(prints: DataFrame, side: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for at in range(0, len(values), 4096):
                part = values[at:at + 4096]
                key, row = fuzzy_keys(part)[side]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[row])], ["key", "fingerprint"])

    return prints.select("fingerprint").mapInArrow(run, "key long, fingerprint long")


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)`` of the distinct fingerprints in ``prints`` that differ in 1 to ``max_bits`` bits.

    Pairs can come more than once. A fingerprint has at most 43,744 others within 3 bits, so
    the links of a group stay in proportion to its distinct fingerprints however large it is.
    A fingerprint has dozens of keys, which Spark does not see in the size of its table, so the
    join is told to sort both sides rather than to send one of them through the driver.
    """
    if not 0 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must lie between 0 and {MAX_BITS}")
    filed = _keyed(prints, 0).withColumnRenamed("fingerprint", "a")
    sought = _keyed(prints, 1).withColumnRenamed("fingerprint", "b")
    return filed.hint("merge").join(sought, "key").where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)).select("a", "b")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``fingerprint`` (signed long) and ``component_id``, the smallest ``doc_id``
    of the group. Null and blank texts have fingerprint 0 and are linked like any other; rows
    with a null ``doc_id`` take part, and a group without any id has a null ``component_id``.

    Copies collapse to one row per fingerprint before any search, so a large group of copies
    costs no more than one document.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(near_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = stored(groups.join(distinct, "fingerprint"), "linked-fingerprints")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(smallest, "component").select("fingerprint", "component_id")
    labels = distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id"))
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is the smallest of its group; all columns stay.

    Rows without a ``doc_id`` are kept, as they can't be told apart from their group.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    dropped = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
