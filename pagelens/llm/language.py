"""Language identification with averaged hashed subword embeddings."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelens._workers import ship_package

_BUCKETS = 1 << 16
_PAD = b"\x20" * 4
#: What the mean log frequency of a text's subwords may lack by chance, times the root of their number.
_LEEWAY = 6.0


def subwords(text: str) -> np.ndarray:
    """Buckets of the lower-cased text's subwords: runs of 2, 3 and 4 bytes, white space as one space."""
    raw = _PAD + b" ".join(text.lower().encode("utf-8", "replace").split()) + _PAD
    byte = np.frombuffer(raw, np.uint8).astype(np.uint32)
    four = byte[3:] | byte[2:-1] << 8 | byte[1:-2] << 16 | byte[:-3] << 24
    kinds = [four & np.uint32((1 << 8 * n) - 1) for n in (2, 3, 4)]
    return np.concatenate([(k * np.uint32(2654435761) + np.uint32(n * 40503)) >> 16 for n, k in enumerate(kinds)])


def packed_counts(text: str) -> bytes:
    """A text's distinct :func:`subwords` in 2 bytes each, then how often each occurs in 4."""
    bucket, n = np.unique(subwords(text), return_counts=True)
    return n.astype(np.uint32).tobytes() + bucket.astype(np.uint16).tobytes()


def unpacked_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of :func:`packed_counts`, without a copy."""
    size = len(packed) // 6
    return np.frombuffer(packed, np.uint16, size, 4 * size), np.frombuffer(packed, np.uint32, size)


@dataclass
class LanguageModel:
    """Class scores of a text: the mean of its subwords' embeddings, times the output layer, plus a bias.

    ``table`` holds each bucket's embedding already multiplied by the output
    layer, which gives the same scores. ``temperature`` calibrates the
    probabilities and ``least`` is the confidence under which a text is rejected.

    ``usual`` holds each bucket's log frequency per language. A text whose
    subwords have a mean under ``familiar`` in every language is in none of
    them and rejected too, however clearly it is nearest to one; short texts
    have leeway for chance.
    """

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    usual: np.ndarray
    familiar: float = -np.inf
    temperature: float = 1.0
    least: float = 0.0

    def __post_init__(self):
        self.both = np.concatenate([self.table, self.usual], axis=1)

    def scores(self, text: str) -> tuple[np.ndarray, bool]:
        """Class scores, and whether the text looks like one in a known language."""
        found, total = subwords(text), np.zeros(2 * len(self.languages))
        for i in range(0, len(found), 1 << 18):
            total += self.both[found[i : i + (1 << 18)]].sum(axis=0, dtype=np.float64)
        score, usual = np.split(total / len(found), 2)
        return score + self.bias, bool(usual.max() + _LEEWAY / len(found) ** 0.5 >= self.familiar)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence and whether to reject the text; ``und`` for a text without letters."""
        if not text or not any(map(str.isalpha, text)):
            return "und", 0.0, True
        scores, familiar = self.scores(text)
        p = softmax(scores / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best]), bool(p[best] < self.least) or not familiar


def familiarity(counted: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, languages: int, held: np.ndarray, rejected: float) -> tuple[np.ndarray, float]:
    """Log frequencies of subwords per language, and the mean under which a text is in none of them.

    Each held text stands for its own language, and against all others for one
    that was never learnt. The limit lies between the two kinds, nearer to the
    known ones as other languages may be closer relatives, and never where more
    than a share ``rejected`` of held texts in a known language is under it.
    """
    seen = np.full((_BUCKETS, languages), 0.5)
    for (bucket, n), label in zip((counted[i] for i in np.flatnonzero(~held)), labels[~held]):
        seen[bucket, label] += n
    usual = np.log(seen / seen.sum(axis=0)).astype(np.float32)
    if not held.any():
        return usual, -np.inf
    means = np.array([n @ usual[bucket] / n.sum() for bucket, n in (counted[i] for i in np.flatnonzero(held))])
    own = np.arange(languages) == labels[held][:, None]
    clean = float(np.quantile(means[own], rejected))
    if languages < 2:
        return usual, clean
    foreign = float(np.quantile(np.where(own, -np.inf, means).max(axis=1), 0.99))
    return usual, min(clean, (3 * clean + foreign) / 4)


def softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(counted: list[tuple[np.ndarray, np.ndarray]], labels: list[str], width: int = 16, steps: int = 24_000, rate: float = 0.5, rejected: float = 0.001, seed: int = 7) -> LanguageModel:
    """Learns embeddings and the output layer by stochastic gradient descent, one text at a time.

    A text is its distinct :func:`subwords` and how often each occurs.
    Every fifth text is held back: on those, the temperature with the best
    likelihood is chosen, and the confidence that only a share ``rejected`` of
    rightly recognised texts stay under. :func:`familiarity` sets the limit for
    texts in other languages.
    """
    languages = sorted(set(labels)) or ["und"]
    numbers = np.array([languages.index(y) for y in labels], np.int64)
    usual, familiar = familiarity(counted, numbers, len(languages), np.arange(len(counted)) % 5 == 4, rejected)
    if len(languages) < 2:
        return LanguageModel(languages, np.zeros((_BUCKETS, 1), np.float32), np.zeros(1), usual, familiar)
    rng = np.random.default_rng(seed)
    embedding = rng.uniform(-1, 1, (_BUCKETS, width)).astype(np.float32) / width
    output = rng.normal(0, width**-0.5, (width, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    rows = [(b, (n / n.sum()).astype(np.float32), y) for (b, n), y in zip(counted, numbers)]
    held = [r for i, r in enumerate(rows) if i % 5 == 4] or rows
    learnt = [r for i, r in enumerate(rows) if i % 5 != 4]
    epochs = -(-steps // max(1, len(learnt)))
    steps = epochs * len(learnt)
    for step, i in enumerate(np.concatenate([rng.permutation(len(learnt)) for _ in range(epochs)])):
        bucket, share, label = learnt[i]
        hidden = share @ embedding[bucket]
        error = softmax(hidden @ output + bias)
        error[label] -= 1
        now = rate * (1 - step / steps)
        back = output @ error
        output -= now * np.outer(hidden, error)
        bias -= now * 0.1 * error
        # Over the squared shares, a step moves this text's mean embedding by the same amount however long it is.
        embedding[bucket] -= now * np.outer(share, back) / (share @ share)
    table = (embedding @ output).astype(np.float32)
    scores = np.array([share @ table[bucket] + bias for bucket, share, _ in held])
    right = np.array([label for _, _, label in held])
    choices = np.geomspace(0.02, 20, 60)
    loss = [-np.log(softmax(scores / t)[np.arange(len(right)), right] + 1e-12).mean() for t in choices]
    temperature = float(choices[int(np.argmin(loss))])
    sure = softmax(scores / temperature)
    best = sure.max(axis=1)[sure.argmax(axis=1) == right]
    # Never above one and a half times an even guess, however sure the model is of most texts.
    least = min(1.5 / len(languages), float(np.quantile(best, rejected))) if len(best) else 0.0
    return LanguageModel(languages, table, bias, usual, familiar, temperature, least)


def fit_languages(docs: DataFrame, labelled: Column, text: str = "text", lang: str = "lang", doc_id: str = "doc_id", most: int = 4000) -> LanguageModel:
    """A model of the rows that ``labelled`` selects and that have a text and a language.

    Learns from whole texts of about ``most`` rows, picked by the hash of id and
    text, as many for each language as far as there are, so rare ones are learnt
    too. Tasks count the subwords; only the picked rows' counts reach the driver,
    at most one for each of the 65,536 buckets a row. Prediction has no such bounds.
    """
    ship_package()

    @F.pandas_udf("binary")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([packed_counts(t) for t in texts], dtype=object)

    known = docs.where(labelled & F.col(text).isNotNull() & F.col(lang).isNotNull())
    sizes = {r[0]: r[1] for r in known.groupBy(F.col(lang).alias("l")).count().collect()}
    share = F.lit(0.0)
    for name, n in sizes.items():
        share = F.when(F.col(lang) == name, min(1.0, most / len(sizes) / n)).otherwise(share)
    picked = F.pmod(F.xxhash64(doc_id, text), F.lit(1 << 30)) < share * (1 << 30)
    rows = known.where(picked).select(F.xxhash64(doc_id, text).alias("h"), F.col(lang).alias("l"), counted(F.col(text)).alias("c")).collect()
    rows.sort(key=lambda r: (r.h, r.l))
    return train([unpacked_counts(r.c) for r in rows], [r.l for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``rejected``.

    Whole texts are read. A null text or one without a letter is ``und``, with
    score 0, and rejected. Columns of these names are replaced; all rows stay.
    """
    ship_package()
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.predict(t) for t in texts], columns=["lang_pred", "score", "rejected"])

    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score", "rejected")]
    return docs.select(F.struct(*others).alias("row"), of(F.col(text)).alias("found")).select("row.*", "found.*")
