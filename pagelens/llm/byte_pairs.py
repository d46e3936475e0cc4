"""Byte-level BPE encoding and decoding by a table of token ranks."""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens._workers import ship_package
from pagelens.llm.common import Remembered, text_runs

#: How texts fall into words before merging; merges never cross a word's end.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_NONE = np.int32(np.iinfo(np.int32).max)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Matrices hold about this many symbols; words of more bytes than the widest matrix have an agenda each.
_CELLS, _WIDEST = 1 << 19, 1024


class PairTable:
    """Tokens that two adjacent tokens merge to, found by hashing the pair.

    A pair lies at its hash or in the next free places after it, so a look-up of
    many pairs is one array read, repeated for the few that aren't there yet.
    """

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        bits = max(4, int(np.ceil(np.log2(max(len(left), 1)))) + 2)
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys, self.values = np.full(1 << bits, -1, np.int64), np.full(1 << bits, _NONE, np.int32)
        keys, at = self._places(left, right)
        waiting = np.arange(len(keys))
        while len(waiting):
            free = waiting[self.keys[at[waiting]] == -1]
            places, first = np.unique(at[free], return_index=True)
            self.keys[places], self.values[places] = keys[free[first]], merged[free[first]]
            waiting = waiting[self.keys[at[waiting]] != keys[waiting]]
            at[waiting] = (at[waiting] + 1) & self.mask

    def _places(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        return keys, (keys.astype(np.uint64) * _MULTIPLIER >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair; the largest integer if the pair has none."""
        keys, at = self._places(left, right)
        found = self.values[at]
        missed = np.flatnonzero((self.keys[at] != keys) & (found != _NONE))
        found[missed] = _NONE
        while len(missed):
            at[missed] = (at[missed] + 1) & self.mask
            seen = self.keys[at[missed]]
            hit = missed[seen == keys[missed]]
            found[hit] = self.values[at[hit]]
            missed = missed[(seen != keys[missed]) & (seen != -1)]
        return found


class BytePairCoder:
    """Encodes and decodes with the ranks of a ``.tiktoken`` file.

    A word that is a token as a whole becomes that token. In every other word
    the adjacent pair whose merged token has the lowest rank is merged, the
    leftmost of equals, until no pair merges. Words of like length are the rows
    of one padded matrix, and every round merges one pair of each row.
    """

    def __init__(self, rank_file: str, pattern: str = PATTERN):
        with open(rank_file, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = [
            (self.ranks[token[:cut]], self.ranks[token[cut:]], rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in self.ranks and token[cut:] in self.ranks
        ]
        self.merged = PairTable(*np.array(pairs, np.int32).reshape(-1, 3).T)
        self.words = regex.compile(pattern).findall
        self.known = Remembered(self._answers)

    def _answers(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian unsigned 32-bit integers."""
        raw = [word.encode() for word in words]
        out = [rank.to_bytes(4, "little") if (rank := self.ranks.get(word)) is not None else b"" for word in raw]
        rest = sorted((i for i, ids in enumerate(out) if not ids), key=lambda i: len(raw[i]))
        lengths = np.array([len(raw[i]) for i in rest], np.int64)
        start = 0
        while start < len(rest):
            if lengths[start] > _WIDEST:
                out[rest[start]] = self.merge_long(raw[rest[start]])
                start += 1
                continue
            widest = min(_WIDEST, int(lengths[start]) * 5 // 4 + 1)
            end = min(int(np.searchsorted(lengths, widest, "right")), start + max(1, _CELLS // widest))
            for i, ids in zip(rest[start:end], self.merge_rows([raw[i] for i in rest[start:end]])):
                out[i] = ids
            start = end
        return out

    def merge_rows(self, words: list[bytes]) -> list[bytes]:
        """The ids of words of like length, merged side by side."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        width = int(lengths.max())
        filled = np.arange(width) < lengths[:, None]
        ids = np.full((len(words), width), -1, np.int32)
        ids[filled] = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        best = np.full((len(words), width), _NONE, np.int32)  # what each symbol and the one after it merge to
        inner = filled[:, 1:]
        best[:, :-1][inner] = self.merged(ids[:, :-1][inner], ids[:, 1:][inner])
        rows, out = np.arange(len(words)), [b""] * len(words)
        while len(rows):
            at = best.argmin(axis=1)
            token = best[np.arange(len(rows)), at]
            done = token == _NONE
            for i in np.flatnonzero(done):
                out[rows[i]] = ids[i, : lengths[i]].astype("<u4").tobytes()
            rows, at, token, lengths = rows[~done], at[~done], token[~done], lengths[~done] - 1
            if not len(rows):
                break
            # Each row closes the gap that its merge left, and all rows together lose the columns nobody fills.
            width = int(lengths.max())
            column = np.arange(width)
            source = np.minimum(column + (column > at[:, None]), ids.shape[1] - 1)
            ids = np.take_along_axis(ids[~done], source, axis=1)
            best = np.take_along_axis(best[~done], source, axis=1)
            row = np.arange(len(rows))
            ids[row, at] = token
            best[row, lengths - 1] = _NONE
            for left in (at - 1, at):
                r = row[(left >= 0) & (left + 1 < lengths)]
                best[r, left[r]] = self.merged(ids[r, left[r]], ids[r, left[r] + 1])
        return out

    def merge_long(self, word: bytes) -> bytes:
        """The ids of one long word; its pairs wait in a heap, so the work grows little faster than the word."""
        ids = self.of_byte[np.frombuffer(word, np.uint8)].tolist()
        ends, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        token_of, rank_of = self.tokens, self.ranks
        pairs = self.merged(np.array(ids[:-1], np.int32), np.array(ids[1:], np.int32)).tolist()
        agenda = [(rank, i, i + 1, i + 2) for i, rank in enumerate(pairs) if rank != _NONE]
        heapq.heapify(agenda)
        while agenda:
            rank, left, right, end = heapq.heappop(agenda)
            if ids[left] < 0 or ends[left] != right or right >= len(ids) or ids[right] < 0 or ends[right] != end:
                continue
            ids[left], ids[right], ends[left] = rank, -1, end
            if end < len(ids):
                before[end] = left
            for a in (before[left], left):
                b = ends[a] if a >= 0 else len(ids)
                if b < len(ids) and (new := rank_of.get(token_of[ids[a]] + token_of[ids[b]])) is not None:
                    heapq.heappush(agenda, (new, a, b, ends[b]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def encode_packed(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        for run in text_runs(texts):
            yield from map(b"".join, self.known([self.words(text) for text in run]))

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        return np.frombuffer(next(self.encode_packed([text])), "<u4").tolist()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a list of ids; an id outside the vocabulary is an error."""
        return b"".join(map(self.tokens.__getitem__, ids))

    def digests(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Of each text: number of ids, SHA-256 of the packed ids, and SHA-256 of the decoded bytes."""
        for packed in self.encode_packed(texts):
            decoded = self.decode(np.frombuffer(packed, "<u4").tolist())
            yield len(packed) // 4, hashlib.sha256(packed).hexdigest(), hashlib.sha256(decoded).hexdigest()


@functools.cache
def byte_pair_coder(rank_file: str, pattern: str = PATTERN) -> BytePairCoder:
    """The coder of a rank file, kept as long as the process lives."""
    return BytePairCoder(rank_file, pattern)


def encode_byte_pairs(docs: DataFrame, rank_file: str, text: str = "text", ids: str = "token_ids", pattern: str = PATTERN) -> DataFrame:
    """``docs`` with a column of each text's ids; null and empty texts have no ids.

    The rank file must lie at the same path on every worker.
    """
    ship_package()

    @F.pandas_udf("array<int>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = byte_pair_coder(rank_file, pattern)
        for texts in batches:
            yield pd.Series([np.frombuffer(i, "<i4") for i in coder.encode_packed([t or "" for t in texts])], dtype=object)

    return docs.withColumn(ids, of(F.col(text)))


def decode_byte_pairs(rows: DataFrame, rank_file: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``rows`` with the text of each list of ids; null gives an empty text, bytes that aren't UTF-8 give U+FFFD."""
    ship_package()

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = byte_pair_coder(rank_file)
        for lists in batches:
            yield pd.Series([coder.decode([] if i is None else i).decode("utf-8", "replace") for i in lists], dtype=object)

    return rows.withColumn(text, of(F.col(ids)))


def byte_pair_digests(docs: DataFrame, rank_file: str, text: str = "text", doc_id: str = "doc_id", pattern: str = PATTERN) -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, without shipping the ids.

    A null text counts as empty: no ids, and the digests of nothing. Repeated
    rows stay, and columns other than the two named ones are left out.
    """
    ship_package()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = byte_pair_coder(rank_file, pattern)
        for texts in batches:
            rows = list(coder.digests([t or "" for t in texts]))
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(doc_id).alias("doc_id"), of(F.col(text)).alias("d")).select("doc_id", "d.*")
