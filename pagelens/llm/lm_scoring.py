"""Scores texts with a language model that mixes hashed-context bit predictors.

A text is a row of words. Each word is a row of yes/no decisions down a binary
code, and every decision is predicted by mixed contexts: the words' frequencies
and the word before (:mod:`pagelens.llm.next_words`). Words without a code are
spelt, letter by letter and bit by bit, after the letters before them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelens._workers import ship_package
from pagelens.llm.common import shuffles_removed, stored
from pagelens.llm.mixing import Mixer
from pagelens.llm.next_words import PAIR_COUNTS, WordCodes, each_pair, frequent_rows, gather_pairs, list_costs, pairs_of

#: Context lengths in bytes, one predictor each; a symbol and the longest context fit in one 64-bit gram.
ORDERS = (1, 2, 3, 4, 5)
_GRAM = 1 + max(ORDERS)
#: Slots of each letter predictor's table (a power of two), and slots that travel in one row.
_SLOT_BITS, _ROW_SLOTS = 21, 1 << 16
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_END, _PAD = b"\n", b"\n" * (_GRAM - 1)
#: Bytes of text read at a time.
_CHUNK = 1 << 23


def words_of(text: str | None) -> list[bytes]:
    """Words of a text: A to Z lower-cased, runs without white space (space, U+0009 to U+000D)."""
    return (text or "").encode("utf-8", "replace").translate(_FOLD).split()


def grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte of the words (a space follows each) with the word's bytes before it, and where each word starts."""
    raw = np.frombuffer(_PAD + (b" " + _PAD).join(words) + b" " + bytes(8 - _GRAM), np.uint8)
    packed = np.ndarray((len(raw) - 7,), ">u8", raw.data, 0, (1,)).astype(np.uint64) >> np.uint64(8 * (8 - _GRAM))
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    at = np.arange(sizes.sum()) + np.repeat(np.arange(len(words)) * len(_PAD), sizes)
    return packed[at], np.cumsum(sizes) - sizes


def slots(gram: np.ndarray, level: int) -> list[np.ndarray]:
    """Slot of each predictor for bit ``level`` (0: the highest) of the grams' last byte, from its context and higher bits."""
    node = (gram & np.uint64(255) | np.uint64(256)) >> np.uint64(8 - level)
    out = []
    for n in ORDERS:
        context = gram >> np.uint64(8) & np.uint64((1 << 8 * n) - 1)
        mixed = (context * np.uint64(0x9E3779B97F4A7C15) + node * np.uint64(0xC2B2AE3D27D4EB4F)) ^ context >> np.uint64(17)
        out.append((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - _SLOT_BITS))
    return out


class Speller(Mixer):
    """Predicts the bits of a word's letters; ``tables`` holds each predictor's log odds of a 1 in every slot."""

    def __init__(self, tables: np.ndarray):
        super().__init__(gates=8 * (len(ORDERS) + 1), start=[0.3] * len(ORDERS), nodes=256)
        self.tables = tables

    def _level(self, gram: np.ndarray, level: int) -> tuple[np.ndarray, ...]:
        """Inputs, gate, higher bits and the bit itself at ``level`` of each gram's last byte."""
        inputs = np.stack([t[s] for t, s in zip(self.tables, slots(gram, level))]).astype(np.float32) / 16
        node = (gram & np.uint64(255) | np.uint64(256)) >> np.uint64(8 - level)
        bit = gram >> np.uint64(7 - level) & np.uint64(1)
        return inputs, 8 * (inputs != 0).sum(axis=0) + level, node.astype(np.int64), bit.astype(np.int64)

    def learn_grams(self, gram: np.ndarray, count: np.ndarray, rate: float) -> None:
        """One online step on grams that occurred ``count`` times."""
        for level in range(8):
            self.learn(*self._level(gram, level), count, rate)

    def costs(self, gram: np.ndarray) -> np.ndarray:
        """Log10 probability of each gram's last byte after the others."""
        return sum(self.cost(*self._level(gram, level)) for level in range(8))


class GramCosts:
    """Costs of grams under a finished model, kept in a table of fixed size; a gram has one cost wherever it occurs."""

    def __init__(self, mixer: Speller, bits: int = 21):
        self.mixer, self.shift = mixer, np.uint64(64 - bits)
        self.keys, self.values = np.full(1 << bits, np.uint64(2**64 - 1)), np.zeros(1 << bits)

    def __call__(self, gram: np.ndarray) -> np.ndarray:
        place = gram * np.uint64(0x9E3779B97F4A7C15) >> self.shift
        out = self.values[place]
        new = np.flatnonzero(self.keys[place] != gram)
        if len(new):
            distinct, which = np.unique(gram[new], return_inverse=True)
            cost = np.concatenate([self.mixer.costs(distinct[i : i + 65536]) for i in range(0, len(distinct), 65536)])
            out[new] = cost[which]
            place = distinct * np.uint64(0x9E3779B97F4A7C15) >> self.shift
            self.keys[place] = distinct
            self.values[place] = cost
            kept = self.keys[place] == distinct  # of grams that share a place, one stays, with its own cost
            self.values[place[kept]] = cost[kept]
        return out


def read_words(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """The words of :func:`words_of` and an end for every text, for some texts at a time.

    Gives the distinct words, the place among these of each word and end in
    the texts' order, and how many belong to each text.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    for same in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(sizes // _CHUNK)) + 1):
        if len(same):
            part = pc.ascii_lower(pc.fill_null(texts.slice(same[0], len(same)), ""))
            lists = pc.ascii_split_whitespace(pc.binary_join_element_wise(part, "", " "))  # the space adds an empty word, which becomes the end
            found = lists.flatten().dictionary_encode()
            place, n = found.indices.to_numpy(), pc.list_value_length(lists).to_numpy()
            kept = place != pc.index(found.dictionary, "").as_py()
            kept[np.cumsum(n) - 1] = True
            words = found.dictionary.cast(pa.binary())
            yield pc.if_else(pc.equal(pc.binary_length(words), 0), _END, words), place[kept], np.add.reduceat(kept, np.cumsum(n) - n, dtype=np.int64)


def _word_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and the end occur, summed over many texts before they leave the task."""
    waiting: list[pa.Table] = []

    def summed() -> list[pa.RecordBatch]:
        whole = pa.concat_tables(waiting).group_by("word", use_threads=False).aggregate([("n", "sum")])
        waiting.clear()
        return whole.select(["word", "n_sum"]).rename_columns(["word", "n"]).to_batches()

    for batch in batches:
        for words, place, _ in read_words(batch.column("text")):
            waiting.append(pa.table({"word": words, "n": np.bincount(place, minlength=len(words))}))
            if sum(map(len, waiting)) > 1_500_000:
                yield from summed()
    if waiting:
        yield from summed()


def _letter_counts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Grams of distinct words; an eighth of the words tune the speller, the others fill its tables (``fit``)."""
    for frame in frames:
        tune = np.fromiter((xxhash.xxh32_intdigest(w) % 8 == 0 for w in frame["word"]), bool, len(frame))
        gram, starts = grams(list(frame["word"]))
        fit = np.repeat(~tune, np.diff(starts, append=len(gram)))
        distinct, which = np.unique(gram, return_inverse=True)
        fitted = np.bincount(which, fit, len(distinct)).astype(np.int64)
        yield pd.DataFrame({"gram": distinct.view(np.int64), "fit": fitted, "n": np.bincount(which)})


def _slot_counts(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Zeros and ones seen per predictor and slot, in the counting words and in all."""
    waiting: list[pd.DataFrame] = []

    def counted() -> Iterator[pd.DataFrame]:
        rows = pd.concat(waiting)
        waiting.clear()
        gram, fit, all_ = rows["gram"].to_numpy().view(np.uint64), rows["fit"].to_numpy(), rows["n"].to_numpy()
        levels = [slots(gram, level) for level in range(8)]
        bits = [gram >> np.uint64(7 - level) & np.uint64(1) for level in range(8)]
        for k in range(len(ORDERS)):
            places = np.concatenate([found[k] << np.uint64(1) | bit for found, bit in zip(levels, bits)]).astype(np.int64)
            sums = [np.bincount(places, np.tile(x, 8), 2 << _SLOT_BITS).reshape(-1, 2) for x in (fit, all_)]
            slot = np.flatnonzero(sums[1].any(axis=1))
            (fit0, fit1), (n0, n1) = (x[slot].astype(np.int64).T for x in sums)
            yield pd.DataFrame({"slot": slot + (k << _SLOT_BITS), "fit0": fit0, "fit1": fit1, "n0": n0, "n1": n1})

    for frame in frames:
        waiting.append(frame)
        if sum(map(len, waiting)) > 1_000_000:
            yield from counted()
    if waiting:
        yield from counted()


def _log_odds(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """One row of predictor slots: log odds times 16 as bytes, from the counting words and from all."""
    at = rows["slot"].to_numpy() % _ROW_SLOTS
    out = []
    for zero, one in (("fit0", "fit1"), ("n0", "n1")):
        odds = np.zeros(_ROW_SLOTS, np.int8)
        seen = rows[zero].to_numpy() + rows[one].to_numpy() > 0
        value = np.rint(16 * np.log((rows[one] + 0.3) / (rows[zero] + 0.3))).to_numpy()
        odds[at[seen]] = np.clip(np.where(value == 0, 1, value), -127, 127)[seen]
        out.append(odds.tobytes())
    return pd.DataFrame({"part": [key[0]], "fit": [out[0]], "n": [out[1]]})


def train_speller(counts: DataFrame) -> Speller:
    """A speller from the gram counts of a corpus (``gram``, ``fit``: in counting words, ``n``: in all).

    Zeros and ones are summed for all grams. Weights and refinement are learnt
    online from the words that tune them, against predictors that haven't seen
    those, by up to 32 tasks whose results are averaged. Tables have a fixed
    size, so what reaches the driver and the workers doesn't grow.
    """
    spark = counts.sparkSession
    names = ["fit0", "fit1", "n0", "n1"]
    found = counts.mapInPandas(_slot_counts, "slot long, " + ", ".join(f"{n} long" for n in names))
    by_part = found.withColumn("part", F.floor(F.col("slot") / _ROW_SLOTS)).repartition("part")
    sums = by_part.groupBy("part", "slot").agg(*[F.sum(n).alias(n) for n in names])
    parts = sums.groupBy("part").applyInPandas(_log_odds, "part long, fit binary, n binary").toPandas()
    tables = np.zeros((2, len(ORDERS) << _SLOT_BITS), np.int8)
    for part, *both in parts.itertuples(index=False):
        for table, odds in zip(tables, both):
            table[part * _ROW_SLOTS : (part + 1) * _ROW_SLOTS] = np.frombuffer(odds, np.int8)
    fit, final = tables.reshape(2, len(ORDERS), -1)
    shared = spark.sparkContext.broadcast(fit)

    def tune(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        speller, step, total = Speller(shared.value), 0, 0
        for frame in frames:
            order = np.random.default_rng(len(frame)).permutation(len(frame))
            gram, n = frame["gram"].to_numpy().view(np.uint64)[order], (frame["n"] - frame["fit"]).to_numpy()[order]
            for i in range(0, len(gram), 2048):
                speller.learn_grams(gram[i : i + 2048], n[i : i + 2048], 0.15 / (1 + step / 50) ** 0.5)
                step += 1
            total += int(n.sum())
        if total:
            yield speller.learnt(total)

    tuned = counts.where("n > fit").repartition(32, "gram").mapInPandas(tune, Mixer.LEARNT).collect()
    shared.destroy()
    speller = Speller(final.copy())  # without the other half of the tables
    speller.take_mean(tuned)
    return speller


def score_texts(docs: DataFrame, learns: Column, tunes: Column, text: str = "text", doc_id: str = "doc_id", common: int = 200_000) -> DataFrame:
    """Log10 probability of every text under a model learnt from the rows that ``learns`` selects.

    ``tunes`` picks the part of them that sets the mixer's weights. A text is
    its lower-cased words and an end; a null text is an end only. The ``common``
    most frequent words that occur twice or more have codes and are predicted
    after the word before them. Any other word is first predicted as such; then
    it is drawn by its frequency or, as often as such words are new, spelt.
    Returns per row ``doc_id``, ``learnt``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score``, ``score`` and ``bits_per_byte``.
    ``base_score`` is that of single words with smoothed frequencies.
    Repeated rows stay.

    The most frequent pairs of words are looked up in the scoring tasks; other
    pairs, and words without a code, are joined with their counts. Such words
    are matched by a 63-bit hash.
    """
    ship_package()
    spark = docs.sparkSession
    learnt, tune = F.coalesce(learns, F.lit(False)), F.coalesce(tunes, F.lit(False))
    role = F.when(~learnt, 0).when(tune, 1).otherwise(2)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), learnt.alias("learnt"), role.alias("role"))

    with shuffles_removed(spark):
        words = rows.where("learnt").select("text").mapInArrow(_word_counts, "word binary, n long")
        words = stored(words.groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
        n_train, distinct, once = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count(F.when(F.col("n") == 1, 1))).first()
        whole = n_train + 0.1 * (distinct + 1)
        has_code = frequent_rows(words, common, least=2)
        coded = words.where(has_code).orderBy(F.desc("n"), "word").toArrow()
        counts = coded.column("n").to_numpy()
        n_others = n_train - int(counts.sum())
        new = (once + 1) / (n_others + 2)  # the chance that a word without a code is new is that of having been seen once
        codes = WordCodes(coded.column("word").to_pylist(), counts, n_others)
        letters = words.where(~has_code).select("word").mapInPandas(_letter_counts, "gram long, fit long, n long")
        speller = train_speller(stored(letters.groupBy("gram").agg(F.sum("fit").alias("fit"), F.sum("n").alias("n")), "letter_counts"))
        shared_codes = spark.sparkContext.broadcast(codes)

        def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            codes = shared_codes.value

            def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
                for batch in batches:
                    role, first = batch.column("role").to_numpy(), 0
                    for words, place, n_tokens in read_words(batch.column("text")):
                        yield np.repeat(role[first : first + len(n_tokens)], n_tokens), codes.pairs(words.to_pylist(), _END, place)[1]
                        first += len(n_tokens)

            yield from pairs_of(parts())

        pairs = stored(gather_pairs(rows.select("text", "role").mapInArrow(count_pairs, PAIR_COUNTS)), "word_pairs")
        lists = stored(list_costs(pairs, codes, shared_codes), "pair_costs")
        costs = each_pair(lists, "n", "cost")
        is_frequent = frequent_rows(each_pair(lists, "n").where("n > 0"), 5 * common)
        frequent = costs.where(is_frequent).select("pair", "cost").toArrow()
    pair = frequent.column("pair").to_numpy()
    order = np.argsort(pair)
    shared = spark.sparkContext.broadcast((speller, pair[order], frequent.column("cost").to_numpy()[order]))
    del codes, coded, frequent, pair, order, speller  # the driver needs none of them any more

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, (speller, known_pairs, known_costs) = shared_codes.value, shared.value
        spell, row = GramCosts(speller), TaskContext.get().partitionId() << 40
        single = np.log10((codes.n + 0.1) / whole)
        for batch in batches:
            done = 0
            for distinct, place, n_tokens in read_words(batch.column("text")):
                size = len(n_tokens)
                of = np.repeat(np.arange(size), n_tokens)
                words = distinct.to_pylist()
                number, pair = codes.pairs(words, _END, place)
                total = lambda at, x: np.bincount(of[at], x, size)
                lists = lambda x, at: pa.ListArray.from_arrays(pa.array(np.searchsorted(of[at], np.arange(size + 1)), pa.int32()), pa.array(x))

                order = np.argsort(pair)  # sorted pairs are found faster
                cost = np.full(len(pair), np.nan)
                if len(known_pairs):
                    at = np.minimum(np.searchsorted(known_pairs, pair[order]), len(known_pairs) - 1)
                    cost[order] = np.where(known_pairs[at] == pair[order], known_costs[at], np.nan)
                found, asked = np.flatnonzero(~np.isnan(cost)), np.flatnonzero(np.isnan(cost))

                with_code, other = np.flatnonzero(number != codes.others), np.flatnonzero(number == codes.others)
                rare, which = np.unique(place[other], return_inverse=True)
                spelt, hashes = np.zeros(len(rare)), np.zeros(len(rare), np.int64)
                if len(rare):
                    rare = [words[i] for i in rare.tolist()]
                    gram, starts = grams(rare)
                    spelt = np.add.reduceat(spell(gram), starts)
                    hashes = np.fromiter((xxhash.xxh64_intdigest(w, 42) | 1 << 63 for w in rare), np.uint64, len(rare)).view(np.int64)

                own = batch.slice(done, size)
                done += size
                yield pa.RecordBatch.from_pydict(
                    {
                        "row": np.arange(row, row + size),
                        "doc_id": own.column("doc_id"),
                        "learnt": own.column("learnt"),
                        "n_tokens": n_tokens,
                        "n_known": total(with_code, None),
                        "base": total(with_code, single[number[with_code]]).astype(float),
                        "score": total(found, cost[found]).astype(float),
                        "n_bytes": total(slice(None), pc.binary_length(distinct).to_numpy()[place] + 1).astype(np.int64) - 1,
                        "pairs": lists(pair[asked], asked),
                        "words": lists(hashes[which], other),
                        "spelt": lists(spelt[which], other),
                    }
                )
                row += size

    kind = docs.schema[doc_id].dataType.simpleString()
    scored = rows.select("doc_id", "text", "learnt").mapInArrow(
        score,
        f"row long, doc_id {kind}, learnt boolean, n_tokens long, n_known long, base double, score double, n_bytes long, pairs array<long>, words array<long>, spelt array<double>",
    )
    # Keys of one join: pairs are small, words negative, and the row itself travels along under a key above all pairs.
    own = F.struct("doc_id", "learnt", "n_tokens", "n_known", "base", "score", "n_bytes")
    nothing = F.lit(None).cast(scored.select(own).schema[0].dataType).alias("own")
    first_row = 1 << 62
    one = F.struct((F.col("row") + F.lit(first_row)).alias("key"), F.lit(0.0).alias("spelt"), own.alias("own"))
    asked_pairs = F.transform("pairs", lambda p: F.struct(p.alias("key"), F.lit(0.0).alias("spelt"), nothing))
    asked_words = F.transform(F.arrays_zip("words", "spelt"), lambda w: F.struct(w["words"].alias("key"), w["spelt"].alias("spelt"), nothing))
    other_words = words.where(~has_code).select(F.xxhash64("word").bitwiseOR(F.lit(-(1 << 63))).alias("key"), "n", F.lit(None).cast("float").alias("cost"))
    answers = other_words.unionByName(costs.where(~is_frequent).select(F.col("pair").alias("key"), "n", "cost"))
    joined = scored.select("row", F.inline(F.concat(F.array(one), asked_pairs, asked_words))).join(answers, "key", "left")
    is_word = F.col("key") < 0
    base = F.when(is_word, F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(whole)))
    drawn = F.log10(F.lit((1 - new) / max(n_others, 1)) * F.col("n") + F.lit(new) * F.pow(F.lit(10.0), "spelt"))
    cost = F.when(is_word, F.when(F.col("n").isNull(), F.col("spelt") + F.log10(F.lit(new))).otherwise(drawn)).otherwise(F.col("cost"))
    total = joined.groupBy("row").agg(
        F.max("own").alias("own"),
        F.coalesce(F.sum(base), F.lit(0.0)).alias("more"),
        F.coalesce(F.sum(cost), F.lit(0.0)).alias("rest"),
        F.count(F.when(is_word & F.col("n").isNotNull(), 1)).alias("known"),
    )
    score_ = F.col("own.score") + F.col("rest")
    return total.select(
        "own.doc_id",
        "own.learnt",
        "own.n_tokens",
        (F.col("own.n_known") + F.col("known")).alias("n_known"),
        F.lit(n_train).cast("long").alias("train_tokens"),
        (F.col("own.base") + F.col("more")).alias("base_score"),
        score_.alias("score"),
        (-score_ / F.log10(F.lit(2.0)) / F.col("own.n_bytes")).alias("bits_per_byte"),
    )
