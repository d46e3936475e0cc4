"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies."""

from __future__ import annotations

import functools
import hashlib
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens._workers import ship_package
from pagelens.llm.common import Remembered, text_runs

_NORMAL, _UNKNOWN, _USER_DEFINED, _UNUSED, _BYTE = 1, 2, 4, 5, 6
_SPACE = "▁"
#: Parts up to this many characters are merged side by side, so many at a time; longer ones have a heap each.
_SHORT, _AT_ONCE = 64, 1 << 15


class PieceCoder:
    """Encodes and decodes with a SentencePiece BPE model by its merge rule.

    Adjacent symbol pairs that form a piece wait in an agenda, ordered by the
    piece's score and then by place. The best pair is merged until none is
    left; symbols outside the vocabulary become byte pieces. Handles models
    with identity normalisation, a leading space, byte fallback, and pieces
    that hold spaces only at their start, and refuses others.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        with open(model_file, "rb") as f:
            spec.ParseFromString(f.read())
        norm, train = spec.normalizer_spec, spec.trainer_spec
        kinds = {p.type for p in spec.pieces}
        plain = norm.add_dummy_prefix and not norm.remove_extra_whitespaces and not norm.precompiled_charsmap
        if train.model_type != train.BPE or not plain or not train.byte_fallback or kinds & {_USER_DEFINED, _UNUSED}:
            raise ValueError("this model's type or normalisation is not supported")
        self.library = SentencePieceProcessor(model_file=model_file)
        self.names = [p.piece for p in spec.pieces]
        self.ids = {p.piece: i for i, p in enumerate(spec.pieces) if p.type == _NORMAL}
        self.scores = [p.score for p in spec.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == _BYTE}
        self.surface = {str(i): p.replace(_SPACE, " ").encode() for i, p in enumerate(self.names)}
        self.surface |= {str(i): bytes([b]) for b, i in self.bytes.items()}
        if any(_SPACE in p.lstrip(_SPACE) or "\n" in p for p in self.ids):
            raise ValueError("this model's pieces reach over spaces or line ends")
        signs = re.escape("".join(self._signs()))
        #: No piece reaches over these parts' ends, so merges stay within them.
        self.parts = re.compile(f"{_SPACE}*(?:[^{_SPACE}\n{signs}]+|[{signs}]+)|{_SPACE}+|\n").findall
        self.known = Remembered(self._answers)
        self._tables()

    def _signs(self) -> list[str]:
        """Characters other than letters and digits that no piece joins to any but each other."""
        signs = {c for p in self.ids for c in p if not c.isalnum()} - {_SPACE}
        while mixed := {c for p in self.ids if set(p) - signs - {_SPACE} for c in p if c in signs}:
            signs -= mixed
        return sorted(signs)

    def _tables(self) -> None:
        """Lookup arrays of :meth:`merge_many`: characters to symbols, and pairs of symbols to what they merge to."""
        self.symbols = np.arange(0x110000, dtype=np.int64) + len(self.names)  # characters without a piece come after all pieces
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = i
        order = np.argsort(-np.array(self.scores, np.float32), kind="stable")
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        pairs = sorted(
            (self.ids[p[:k]] << 32 | self.ids[p[k:]], i)
            for p, i in self.ids.items()
            for k in range(1, len(p))
            if p[:k] in self.ids and p[k:] in self.ids
        )
        self.pairs, self.merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()
        self.written = [str(i) for i in range(len(self.names))]

    def merge_many(self, parts: list[str]) -> list[str]:
        """Ids of each part, joined by commas: the merge rule applied to all parts side by side.

        Every round takes the best pair of each part's agenda, the leftmost of
        equals, until no part has one.
        """
        lengths = np.fromiter(map(len, parts), np.int64, len(parts))
        symbol = self.symbols[np.frombuffer("".join(parts).encode("utf-32-le", "surrogatepass"), "<u4")]
        part = np.repeat(np.arange(len(parts)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        none = np.int64(1) << 40

        def look_up(left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Agenda place and product of the pairs that start at ``left``."""
            right = np.minimum(left + 1, len(symbol) - 1)
            key = symbol[left] << 32 | symbol[right]
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            fits = (self.pairs[at] == key) & (part[left] == part[right]) & (left < right)
            return np.where(fits, self.rank[self.merged[at]], none), self.merged[at]

        place, product = look_up(np.arange(len(symbol)))
        while len(symbol):
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            sizes = np.diff(starts, append=len(part))
            best = np.minimum.reduceat(place << 22 | np.arange(len(place)), starts)
            more = best < none << 22
            open_ = np.repeat(more, sizes)
            done.append((part[~open_], symbol[~open_]))
            chosen = best[more] & ((1 << 22) - 1)
            symbol[chosen] = product[chosen]
            open_[chosen + 1] = False
            new = (np.cumsum(open_) - 1)[chosen]
            symbol, part, place, product = symbol[open_], part[open_], place[open_], product[open_]
            changed = np.concatenate([new, new[new > 0] - 1])
            place[changed], product[changed] = look_up(changed)
        owner, symbol = (np.concatenate(x) for x in zip(*done))
        symbol = symbol[np.argsort(owner, kind="stable")]
        ends = np.cumsum(np.bincount(owner, minlength=len(parts))).tolist()
        words = [self.written[i] if i < len(self.names) else self._in_bytes(i) for i in symbol.tolist()]
        return [",".join(words[a:b]) for a, b in zip([0, *ends], ends)]

    def _in_bytes(self, symbol: int) -> str:
        return ",".join(str(self.bytes[b]) for b in chr(symbol - len(self.names)).encode())

    def merge(self, part: str) -> list[int]:
        """Ids of one part of a text, in which spaces are written U+2581, from an agenda kept as a heap."""
        symbols = list(part)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        agenda: list[tuple[float, int, int, str]] = []

        def offer(left: int, right: int) -> None:
            if left >= 0 and right < len(symbols) and (i := self.ids.get(pair := symbols[left] + symbols[right])) is not None:
                heapq.heappush(agenda, (-self.scores[i], left, right, pair))

        for i in range(len(symbols) - 1):
            offer(i, i + 1)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[right] < len(symbols):
                before[after[right]] = left
            offer(before[left], left)
            offer(left, after[left])
        out: list[int] = []
        for s in symbols:
            if s in self.ids:
                out.append(self.ids[s])
            elif s:
                out.extend(self.bytes[b] for b in s.encode())
        return out

    def _answers(self, parts: list[str]) -> list[str]:
        """Ids of parts not seen before, as text; checked against the library."""
        short = [p for p in parts if len(p) <= _SHORT]
        found = {}
        for i in range(0, len(short), _AT_ONCE):
            found.update(zip(short[i : i + _AT_ONCE], self.merge_many(short[i : i + _AT_ONCE])))
        found |= {p: ",".join(map(str, self.merge(p))) for p in parts if len(p) > _SHORT}
        # The line end keeps the library's own leading space, and so the first two ids, apart from the part.
        for part, theirs in zip(parts, self.library.encode(["\n" + p for p in parts], num_threads=1)):
            if found[part] != str(theirs[2:])[1:-1].replace(" ", ""):
                raise ValueError(f"ids of {part!r} differ from the library's: {found[part]} and {theirs[2:]}")
        return [found[p] for p in parts]

    def encode_written(self, texts: list[str]) -> Iterator[str]:
        """The ids of each text, joined by commas."""
        for run in text_runs(texts):
            coded = self.known([self.parts(_SPACE + t.replace(" ", _SPACE)) if t else [] for t in run])
            yield from map(",".join, coded)

    def encode(self, text: str) -> list[int]:
        """The ids of a text."""
        return [int(i) for i in next(self.encode_written([text])).split(",") if i]

    def decode(self, ids: list[int]) -> str:
        """The text of ids; the leading space that encoding adds is taken off."""
        return self.decode_written(",".join(map(str, ids)))

    def decode_written(self, ids: str) -> str:
        """The text of ids joined by commas."""
        raw = b"".join(map(self.surface.__getitem__, ids.split(","))) if ids else b""
        return raw.decode("utf-8", "replace").removeprefix(" ")

    def digests(self, texts: list[str]) -> Iterator[tuple[int, str, str]]:
        """Of each text: number of ids, SHA-256 of the ids joined by commas, and SHA-256 of the decoded text."""
        for ids in self.encode_written(texts):
            yield (ids.count(",") + 1 if ids else 0), _sha(ids), _sha(self.decode_written(ids))


@functools.cache
def piece_coder(model_file: str) -> PieceCoder:
    """The coder of a model file, kept as long as the process lives."""
    return PieceCoder(model_file)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """``docs`` with a column of each text's ids; a null text has no ids.

    The model file must lie at the same path on every worker.
    """
    ship_package()

    @F.pandas_udf("array<int>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = piece_coder(model_file)
        for texts in batches:
            written = coder.encode_written([t or "" for t in texts])
            yield pd.Series([np.array(ids.split(",") if ids else [], np.int32) for ids in written])

    return docs.withColumn(ids, of(F.col(text)))


def decode_pieces(rows: DataFrame, model_file: str, ids: str = "piece_ids", text: str = "text") -> DataFrame:
    """``rows`` with the text of each list of ids; null gives an empty text."""
    ship_package()

    @F.pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = piece_coder(model_file)
        for lists in batches:
            yield pd.Series([coder.decode([] if x is None else list(x)) for x in lists])

    return rows.withColumn(text, of(F.col(ids)))


def piece_digests(docs: DataFrame, model_file: str, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256``, without shipping the ids.

    A null text counts as empty: no ids, and the digests of the empty text.
    """
    ship_package()

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = piece_coder(model_file)
        for texts in batches:
            rows = coder.digests([t or "" for t in texts])
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(doc_id).alias("doc_id"), of(F.col(text)).alias("d")).select("doc_id", "d.*")
