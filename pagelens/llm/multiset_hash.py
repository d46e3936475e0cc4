"""Order-independent document fingerprints that can be added to and subtracted from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: 64 counters of 32 bits for likeness, two to a word, and four 32-bit sums for equality.
_WORDS, _PAIR = 32, (1 << 32) | 1
_LOW = (1 << 32) - 1


def fingerprint_sums(rows: DataFrame, keys: list[str], text: str) -> DataFrame:
    """One row per key: ``fingerprint``, an array of longs, each the sum over all paragraphs modulo a power of two.

    A paragraph's vector is wide: four sums take its hash, and 64 counters the
    bits of the hashes of its word pairs. As the sums are over paragraphs,
    their order doesn't matter, and the fingerprint of a text with a paragraph
    more or less is the old one plus or minus that paragraph's own.
    """
    paragraphs = rows.select(*keys, F.explode(F.split(text, "\n")).alias("p"))
    words = F.split("p", " ")
    neighbours = F.arrays_zip(words.alias("a"), F.slice(words, 2, F.size(words)).alias("b"))
    hashes = [F.xxhash64("p", F.lit(1)).alias("one"), F.xxhash64("p", F.lit(2)).alias("two")]
    pairs = paragraphs.select(*keys, *hashes, F.posexplode(neighbours).alias("at", "w")).select(
        *keys, "at", "one", "two", F.xxhash64("w.a", "w.b").alias("h")
    )
    exact = [F.when(F.col("at") == 0, x) for x in _halves("one") + _halves("two")]
    lanes = [F.shiftrightunsigned("h", k).bitwiseAND(F.lit(_PAIR)) for k in range(_WORDS)]
    sums = [F.sum(x) for x in exact + lanes] + [F.count("*")]
    return pairs.groupBy(*keys).agg(F.array(*[F.coalesce(s, F.lit(0)) for s in sums[:4]], *sums[4:]).alias("fingerprint")).select(
        *keys, F.transform("fingerprint", lambda x, i: F.when(i < 4, x.bitwiseAND(F.lit(_LOW))).otherwise(x)).alias("fingerprint")
    )


def _halves(hashed: str) -> list[Column]:
    return [F.col(hashed).bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(hashed, 32)]


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint of two texts' paragraphs together, or with ``sign=-1`` of ``a`` without those of ``b``."""
    both = F.arrays_zip(a.alias("a"), b.alias("b"))
    total = lambda x: x["a"] + sign * x["b"]
    return F.transform(both, lambda x, i: F.when(i < 4, total(x).bitwiseAND(F.lit(_LOW))).otherwise(total(x)))


def written(fingerprint: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.hex(x))), "-")


def likeness(a: Column, b: Column) -> Column:
    """Likeness of two fingerprints' texts, 0 to 1: the cosine of their counters, which estimates that of their word pairs."""

    def centred(f: Column) -> list[Column]:
        n = f[4 + _WORDS]
        words = [f[4 + k] for k in range(_WORDS)]
        return [(2 * half - n).cast("double") for w in words for half in (w.bitwiseAND(F.lit(_LOW)), F.shiftrightunsigned(w, 32))]

    x, y = centred(a), centred(b)
    dot = lambda p, q: reduce(Column.__add__, [i * j for i, j in zip(p, q)])
    size = F.sqrt(dot(x, x) * dot(y, y))
    cosine = F.when(size > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(x, y) / size))).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(cosine)
