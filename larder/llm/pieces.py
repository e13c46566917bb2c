"""Sentencepiece BPE encoding by backtracking over vocabulary matches, and decoding."""

from __future__ import annotations

import codecs
import functools
import heapq
import re

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import HashTable, each_row, utf8_blocks

#: About how many bytes of token pairs a worker remembers before it starts afresh.
REMEMBERED_BYTES = 24 << 20
#: What a remembered entry takes beside its text.
_ENTRY_BYTES = 200

#: Characters of a word that is merged together with others; longer ones are covered by backtracking.
_SHORT = 16
#: Bytes of text of which each word is encoded once.
_BLOCK_BYTES = 1 << 21
#: Words whose ids a worker remembers from one block to the next.
_KNOWN_WORDS = 1 << 17
#: Short words that are merged at a time.
_MERGED = 1 << 13
_NEVER = np.iinfo(np.int32).max

codecs.register_error("each-byte", lambda error: ("�" * (error.end - error.start), error.end))


class Remembered(dict):
    """Results by key, forgotten together once they take more than ``REMEMBERED_BYTES``."""

    _left = REMEMBERED_BYTES

    def keep(self, key, value, size: int):
        self._left -= size + _ENTRY_BYTES
        if self._left < 0:
            self.clear()
            self._left = REMEMBERED_BYTES - size - _ENTRY_BYTES
        self[key] = value
        return value


class PieceTokenizer:
    """Encodes as sentencepiece does for BPE models with identity normalisation and byte fallback.

    A sequence of pieces is the BPE encoding of a text exactly if each two neighbours are the
    encoding of their joined text. So a word is covered from the left by its longest matching
    pieces; where a piece does not go with the one before, a shorter one is tried, and positions
    from which the rest cannot be covered are marked and never tried again. That is for long words;
    the many short ones of a block of texts are merged by the definition, all at once.
    """

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = source.vocab_size()
        self.begin, self.end = source.bos_id(), source.eos_id()
        self._bytes = [b""] * size
        self._byte_ids = [source.unk_id()] * 256
        self._packed: dict[str, bytes] = {}
        self._order: dict[str, tuple[float, int]] = {}
        for i in range(size):
            piece = source.id_to_piece(i)
            if source.is_byte(i):
                self._byte_ids[int(piece[1:-1], 16)], self._bytes[i] = i, bytes([int(piece[1:-1], 16)])
            elif source.is_unknown(i):
                self._bytes[i] = " ⁇ ".encode()
            elif not source.is_control(i):
                piece = piece.replace("▁", " ")
                self._packed[piece], self._bytes[i], self._order[piece] = np.uint32(i).tobytes(), piece.encode(), -source.get_score(i)
        if any(c not in self._packed for piece in self._packed for c in piece):
            raise ValueError("every character of a piece must be a piece itself")
        self._matches = ahocorasick.Automaton()
        for piece in self._packed:
            self._matches.add_word(piece, (len(piece) - 1, piece))
        self._matches.make_automaton()
        # the longest shorter piece with which each piece begins
        self._shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self._packed), None) for p in self._packed}
        alone = "".join(c for c in "\n\r\t" if not any(c in piece for piece in self._packed if len(piece) > 1))
        # no piece has a space after another character, so words with the spaces before them are encoded apart
        self._words = re.compile(f" *[^ {alone}]+| +|[{alone}]" if alone else " *[^ ]+| +")
        self._pairs = Remembered()
        self._ids: dict[str, bytes] = {}
        self._table_of_joins()

    def _table_of_joins(self) -> None:
        """For short words: the id of each character, and what each pair of pieces joins to, with its rank."""
        self._size = size = len(self._bytes)
        letters = [(ord(piece), np.frombuffer(packed, "<u4")[0]) for piece, packed in self._packed.items() if len(piece) == 1]
        self._letters = np.full(max(code for code, _ in letters) + 2, size, np.int32)
        self._letters[[code for code, _ in letters]] = [i for _, i in letters]
        number = {piece: int(np.frombuffer(packed, "<u4")[0]) for piece, packed in self._packed.items()}
        joins = [(number[p[:n]] * size + number[p[n:]], number[p], self._order[p]) for p in number for n in range(1, len(p)) if p[:n] in number and p[n:] in number]
        pairs, joined, order = (np.array(column) for column in zip(*joins)) if joins else np.zeros((3, 0))
        self._join = HashTable(pairs.astype(np.uint64))
        self._joined = joined.astype(np.int32)
        # the last one stands for pairs that do not join
        self._ranks = np.append(np.unique(order, return_inverse=True)[1], _NEVER).astype(np.int32)

    def merge(self, text: str) -> list[str]:
        """BPE by its definition: join the best-ranked neighbours, leftmost first, until none can be joined."""
        parts: list[str | None] = list(text)
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        heap: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            right = after[left]
            if left >= 0 and right < len(parts) and (joined := parts[left] + parts[right]) in self._order:
                heapq.heappush(heap, (self._order[joined], left, joined))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, left, joined = heapq.heappop(heap)
            if parts[left] is None or (right := after[left]) >= len(parts) or parts[left] + parts[right] != joined:
                continue
            parts[left], parts[right], after[left] = joined, None, after[right]
            if after[left] < len(parts):
                before[after[left]] = left
            offer(left)
            if before[left] >= 0:
                offer(before[left])
        return [p for p in parts if p is not None]

    def _fit(self, left: str, right: str) -> bool:
        fits = self._pairs.get((left, right))
        if fits is None:
            fits = self._pairs.keep((left, right), self.merge(left + right) == [left, right], len(left) + len(right))
        return fits

    def cover(self, word: str) -> list[str]:
        """Pieces of a word, found by backtracking; characters outside the vocabulary stay alone."""
        longest = list(word)
        for last, (back, piece) in self._matches.iter(word):  # by ascending end, so the longest comes last
            longest[last - back] = piece
        chosen: list[str] = []
        at, failed, piece = 0, 0, longest[0]
        while True:
            end = at + len(piece)
            if not failed >> end & 1 and (not chosen or self._fit(chosen[-1], piece)):
                chosen.append(piece)
                if end == len(word):
                    return chosen
                at, piece = end, longest[end]
                continue
            while (shorter := self._shorter.get(piece)) is None:
                failed |= 1 << at
                piece = chosen.pop()
                at -= len(piece)
            piece = shorter

    def _word_ids(self, word: str) -> bytes:
        # runs of spaces have equally ranked pieces, which only merging itself puts in order
        pieces = self.merge(word) if word.startswith("  ") else self.cover(word)
        return b"".join([self._packed.get(p) or np.array([self._byte_ids[b] for b in p.encode()], "<u4").tobytes() for p in pieces])

    def _merge_short(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words of up to ``_SHORT`` characters, all merged at once; those with characters outside the vocabulary are left out."""
        width = max(2, *map(len, words))
        codes = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
        length = np.fromiter(map(len, words), np.int64, len(words))
        inside = np.arange(width) < length[:, None]
        ids = np.where(inside, self._letters[np.minimum(codes, len(self._letters) - 1)], self._size)
        row = np.flatnonzero(~((ids == self._size) & inside).any(1))
        done, left, length = ids[row], ids[row], length[row]
        names, at = [words[i] for i in row.tolist()], np.arange(len(row))

        def joins(first: np.ndarray, second: np.ndarray) -> np.ndarray:
            found = self._join((first.astype(np.int64) * self._size + second).astype(np.uint64))
            return np.where((first < self._size) & (second < self._size), found, -1)

        found = joins(left[:, :-1].ravel(), left[:, 1:].ravel()).reshape(len(left), width - 1)
        columns = np.arange(width)
        while len(at):
            # each word joins its best-ranked neighbours, the leftmost of equal ones
            best = self._ranks[found].argmin(1)
            join = found[np.arange(len(at)), best]
            ended = join < 0
            done[at[ended]] = left[ended]
            at, left, found, best, join = at[~ended], left[~ended], found[~ended], best[~ended], join[~ended]
            length[at] -= 1
            rows = np.arange(len(at))
            shifted = np.minimum(columns + (columns > best[:, None]), width - 1)
            left = np.take_along_axis(left, shifted, 1)
            left[:, -1] = self._size
            left[rows, best] = self._joined[join]
            found = np.take_along_axis(found, np.minimum(shifted[:, :-1], width - 2), 1)
            found[:, -1] = -1
            inner = np.minimum(best, width - 2)
            found[rows, inner] = joins(left[rows, inner], left[rows, inner + 1])
            before = np.flatnonzero(best > 0)
            found[before, best[before] - 1] = joins(left[before, best[before] - 1], left[before, best[before]])
        packed = done[columns < length[:, None]].astype("<u4").tobytes()
        ends = (4 * np.cumsum(length)).tolist()
        return {name: packed[start:end] for name, start, end in zip(names, [0, *ends], ends)}

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text between the begin and end ids, as little-endian unsigned 32-bit integers."""
        split = [self._words.findall(" " + text.replace("▁", " ")) if text else [] for text in texts]
        words = set().union(*split)
        if len(self._ids) + len(words - self._ids.keys()) > _KNOWN_WORDS:
            self._ids = {w: self._ids[w] for w in words & self._ids.keys()}
        ids = self._ids
        short = sorted((w for w in words - ids.keys() if len(w) <= _SHORT), key=len)
        for at in range(0, len(short), _MERGED):
            ids |= self._merge_short(short[at:at + _MERGED])
        ids.update([(w, self._word_ids(w)) for w in words - ids.keys()])
        begin, end = np.uint32(self.begin).tobytes(), np.uint32(self.end).tobytes()
        return [b"".join([begin, *map(ids.__getitem__, found), end]) for found in split]

    def encode(self, text: str) -> bytes:
        """Ids of one text."""
        return self.encode_all([text])[0]

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; bytes that are not UTF-8 become replacement characters."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        text = b"".join(map(self._bytes.__getitem__, numbers))
        if next(filter(self._bytes.__getitem__, numbers), None) not in self._byte_ids:  # the space put before each text
            text = text.removeprefix(b" ")
        return text.decode("utf-8", "each-byte")


@functools.lru_cache(1)
def _tokenizer(model: bytes) -> PieceTokenizer:
    return PieceTokenizer(model)


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``tokens``: the ids of ``text`` as little-endian unsigned 32-bit integers in a binary.

    Begin and end ids are included. Null texts count as empty. A column named ``tokens`` is
    replaced. The model file is read where the job is started and sent to the workers.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf("binary")
    def ids(text: pa.Array) -> pa.Array:
        encode_all, parts = _tokenizer(model).encode_all, [pa.array([], pa.binary())]
        for first, offsets, _ in utf8_blocks(text, _BLOCK_BYTES):
            parts.append(pa.array(encode_all(text.slice(first, len(offsets) - 1).to_pylist()), pa.binary()))
        return pa.concat_arrays(parts)

    return docs.withColumn("tokens", ids(F.coalesce(F.col("text").cast("string"), F.lit(""))))


def decode(encoded: DataFrame, model_file: str) -> DataFrame:
    """Add ``decoded``: the text of the packed ids in ``tokens``; null tokens give an empty text."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.arrow_udf("string")
    def text(tokens: pa.Array) -> pa.Array:
        return each_row(_tokenizer(model).decode, pa.string(), tokens)

    return encoded.withColumn("decoded", text(F.coalesce("tokens", F.lit(b""))))
