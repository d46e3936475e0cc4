"""Near copies by SimHash, compared as bit planes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from pagelens._workers import ship_package
from pagelens.llm.common import joined_groups, stored
from pagelens.llm.components import connected_components, forest

_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Shingles whose bits are counted at a time.
_AT_ONCE = 1 << 16
#: Rows of one key that one comparison block takes; more are dealt to several blocks.
BLOCK_ROWS = 8192


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of the text's word shingles, repeats included.

    A to Z are lower-cased; words are runs without white space (space, U+0009
    to U+000D). With fewer than ``shingle`` words the whole sequence is one
    shingle; without words the fingerprint is 0. A bit is 1 if it is set in
    over half of the shingles' XXH64 hashes (seed 42).
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(p, 42) for p in parts), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _AT_ONCE):
        part = hashes[i : i + _AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint` of a string column, as a signed long."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return of(text)


def planes(values: np.ndarray) -> np.ndarray:
    """Bit planes: row ``b`` holds bit ``b`` of every value, packed eight values a byte."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.packbits(bits.T, axis=1, bitorder="little")


def within(bits: np.ndarray, step: int, wanted: np.ndarray, radius: int) -> np.ndarray:
    """Which rows ``i`` and ``i + step`` differ in at most ``radius`` bits, where ``wanted``. ``bits``: their planes.

    Distances of all pairs are counted at once: each plane of differences is
    added to binary counters by carry-save steps, themselves bit planes. A pair
    drops out once its count passes the radius, and the other planes are
    skipped when no pair is left.
    """
    alive = np.packbits(wanted, bitorder="little")
    whole, part = divmod(step, 8)
    start = (1 << radius.bit_length()) - 1 - radius
    counters = [np.full(len(alive), 255 * (start >> k & 1), np.uint8) for k in range(radius.bit_length())]
    for b, plane in enumerate(bits):
        ahead = np.append(plane[whole:], np.uint8(0))
        carry = (plane[: len(alive)] ^ (ahead[:-1] >> part | ahead[1:] << (8 - part))[: len(alive)])
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        alive &= ~carry
        if b % 8 == 7 and not alive.any():
            break
    return np.unpackbits(alive, count=len(wanted), bitorder="little").astype(bool)


def block_links(keys: np.ndarray, values: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest that joins all rows with equal keys (adjacent) whose values differ in at most ``radius`` bits."""
    _, group, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    sizes = sizes[group]
    u = v = np.empty(0, np.int64)
    rows, bits = np.arange(len(keys)), planes(values)
    for step in range(1, int(sizes.max(initial=1))):
        if (longer := sizes[rows] > step).mean() < 0.7:
            rows = rows[longer]
            bits = planes(values[rows])
        near = np.flatnonzero(within(bits, step, keys[rows[step:]] == keys[rows[:-step]], radius))
        u, v = np.concatenate([u, rows[near + step]]), np.concatenate([v, rows[near]])
        if len(u) > 1 << 20:
            u, v = forest(u, v)
    return forest(u, v)


def near_copy_components(docs: DataFrame, doc_id: str, fingerprint_col: str, radius: int = 3, blocks: int = 5) -> DataFrame:
    """Component of each row: the smallest id reachable over fingerprints at most ``radius`` bits apart.

    Returns the distinct fingerprints with ``component_id``. Exact: of
    ``blocks`` bit ranges, two fingerprints within the radius agree in at least
    ``blocks - radius``, so they meet under one of the keys made of that many
    ranges. Equal fingerprints are merged first. Keys with very many different
    fingerprints are dealt to pairs of chunks, each a bounded block.
    """
    one = stored(docs.groupBy(F.col(fingerprint_col).alias("f")).agg(F.min(doc_id).alias("id")), "fingerprints")
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [
        sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen)
        for chosen in combinations(range(blocks), blocks - radius)
    ]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in masks]
    keyed = one.select(
        F.posexplode(F.array(*[F.col("f").bitwiseAND(F.lit(m)) for m in signed])).alias("way", "part"), "f"
    ).select(F.xxhash64("way", "part").alias("key"), "f")
    chunks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    several = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key", chunks.alias("chunks"))
    own = F.pmod(F.xxhash64("f"), F.col("chunks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    tiles = (
        keyed.join(several, "key")
        .select("key", "f", own.alias("own"), other.alias("other"))
        .select(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"), "f")
    )

    def links(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in joined_groups(frames, "key"):
            values = frame["f"].to_numpy()
            u, v = block_links(frame["key"].to_numpy(), values.view(np.uint64), radius)
            yield pd.DataFrame({"u": values[u], "v": values[v]})

    found = tiles.repartition("key").sortWithinPartitions("key").mapInPandas(links, "u long, v long")
    root = F.coalesce("component_id", "f").alias("root")
    member = one.join(connected_components(found).withColumnRenamed("id", "f"), "f", "left").select("f", "id", root)
    least = member.groupBy("root").agg(F.min("id").alias("component_id"))
    return member.join(least, "root").select(F.col("f").alias(fingerprint_col), "component_id")


def simhash_components(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every row.

    Null and blank texts have fingerprint 0 and link like any other. Rows with
    a null id stay; a component of such rows only has a null ``component_id``.
    Repeated rows come back as often as they came. Other columns are not used.
    """
    ship_package()
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), fingerprints(F.col(text), shingle).alias("f")), "simhashes")
    found = near_copy_components(rows, "doc_id", "f", radius)
    return rows.join(found, "f").select(
        "doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id"
    )
