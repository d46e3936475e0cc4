"""Predicts the next word as a row of yes/no decisions, each by mixed contexts.

Frequent words have a binary code. At every branch of it three predictors give
log odds: the words' frequencies, the last letter of the word before, and the
word before itself. What the last one knows is counted per pair of words, in a
table that grows with the corpus and never leaves Spark as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelens.llm.mixing import Mixer

#: A pair holds the number of the word before above that of the word, which takes so many bits.
WORD_BITS = 18
#: Longest code in bits, and levels that the last letter predicts.
_DEPTH, _ENDING_LEVELS = 20, 11


def frequent_rows(counts: DataFrame, most: int, least: int = 1) -> Column:
    """A condition on ``n`` that keeps the highest counts, at most ``most`` rows and none below ``least``."""
    step = F.floor(F.log2("n") * 8)
    sizes = counts.where(F.col("n") >= least).groupBy(step.alias("step")).agg(F.count("*").alias("rows"), F.min("n").alias("n"))
    border, total = None, 0
    for r in sizes.orderBy(F.desc("step")).collect():
        total += r.rows
        if total > most:
            break
        border = r.n
    return F.lit(False) if border is None else F.col("n") >= border


def _branches(group: np.ndarray, code: np.ndarray, length: np.ndarray, n: np.ndarray) -> Iterator[tuple]:
    """Level by level, the branches taken: the rows on them, where each begins, its node and bit, and the zeros and ones seen at the node.

    Rows are sorted by group and code, so the rows of a branch lie side by side.
    """
    key, at, level = group << _DEPTH | code, np.arange(len(code)), 0
    while True:
        on = length > level
        if not on.all():
            key, at, length, n = key[on], at[on], length[on], n[on]
        if not len(at):
            return
        branch = key >> (_DEPTH - 1 - level)
        starts = np.flatnonzero(np.diff(branch, prepend=-1))
        taken = branch[starts]
        node, bit = taken >> 1, taken & 1
        seen = np.add.reduceat(n, starts)
        other = np.zeros_like(seen)
        both = np.flatnonzero(node[1:] == node[:-1])
        other[both], other[both + 1] = seen[both + 1], seen[both]
        yield level, at, starts, node & (1 << level) - 1 | 1 << level, bit, np.where(bit, other, seen), np.where(bit, seen, other)
        level += 1


class WordCodes:
    """Numbers and binary codes of frequent words; all others share one code.

    A word's code is the start of its place among the summed shares of all
    words, most frequent first, so frequent words take few decisions. Numbers
    follow the codes. ``odds`` holds the log odds at every node of the codes.
    """

    def __init__(self, words: list[bytes], counts: np.ndarray, others: int):
        n = np.append(counts, max(others, 1)).astype(np.int64)
        if len(n) + 256 > 1 << WORD_BITS:
            raise ValueError(f"at most {(1 << WORD_BITS) - 257} words can have a code, not {len(words)}")
        order = np.argsort(-n, kind="stable")
        number = np.argsort(order)
        self.n, self.others = n[order], int(number[-1])
        self.numbers = dict(zip(words, number.tolist()))
        share = ((n[order] / n.sum() + 1 / len(n)) * 2**39).astype(np.int64)
        self.length = 41 - np.frexp(share.astype(float))[1].astype(np.int64)
        self.code = (np.cumsum(share) - share) >> (40 - _DEPTH) >> (_DEPTH - self.length) << (_DEPTH - self.length)
        last = np.array([w[-1] for w in words] + [0])[order]
        self.last = np.concatenate([last, np.arange(256)])  # words without a code are told apart, as contexts, by their last letter
        self.odds = np.full(1 << _DEPTH, np.nan, np.float32)  # per node; stays so where no word takes the other branch
        for _, _, _, node, _, zero, one in _branches(np.zeros_like(n), self.code, self.length, self.n):
            choice = (zero > 0) & (one > 0)
            self.odds[node[choice]] = np.log(one[choice] / zero[choice])

    def pairs(self, words: list[bytes], first: bytes, places: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each word's number and its pair with the word before; ``first`` stands before the first one.

        With ``places``, the text is made of the words at these places.
        """
        number = np.fromiter(map(self.numbers.get, [*words, first], repeat(self.others)), np.int64, len(words) + 1)
        context = number.copy()
        unknown = np.flatnonzero(number == self.others)
        context[unknown] = [len(self.n) + (words[i] if i < len(words) else first)[-1] for i in unknown.tolist()]
        if places is None:
            places = np.arange(len(words))
        number = number[places]
        return number, np.concatenate([context[-1:], context[places[:-1]]]) << WORD_BITS | number

    def levels(self, pair: np.ndarray, n: np.ndarray, endings: np.ndarray, count: np.ndarray | None = None) -> Iterator[tuple]:
        """Level by level: the rows there, where each branch begins, which branches are a choice, and what the mixer takes of these.

        With ``count``, only branches on which it isn't zero, and last their counts.
        """
        before, word = pair >> WORD_BITS, pair & (1 << WORD_BITS) - 1
        for level, at, starts, node, bit, zero, one in _branches(before, self.code[word], self.length[word], n):
            usual = self.odds[node]
            wanted = ~np.isnan(usual)
            if count is not None:
                counts = np.add.reduceat(count[at], starts)
                wanted &= counts > 0
            free = np.flatnonzero(wanted)
            usual, node, bit, zero, one = (x[free] for x in (usual, node, bit, zero, one))
            ending = endings[self.last[before[at[starts[free]]]], node] if level < _ENDING_LEVELS else np.zeros(len(free))
            gate = 4 * np.minimum(np.frexp((zero + one).astype(float))[1], 15) + 2 * ((zero > 0) & (one > 0)) + (ending != 0)
            inputs = np.stack([usual, ending, np.log((one + 0.4) / (zero + 0.4))])
            given = inputs, gate, np.full(len(free), level), bit
            yield at, starts, free, given if count is None else (*given, counts[free])

    def mixer(self) -> Mixer:
        return Mixer(gates=64, start=[0.4, 0.2, 0.4], nodes=_DEPTH)


def _lists(pair: np.ndarray, longest: int = 1 << WORD_BITS, **values: np.ndarray) -> pa.RecordBatch:
    """Sorted pairs with their values as one row per word before, each with lists; lists over the longest go on in more rows."""
    before = pair >> WORD_BITS
    starts = np.flatnonzero(np.diff(before, prepend=-1))
    starts = np.flatnonzero((np.arange(len(pair)) - np.repeat(starts, np.diff(starts, append=len(pair)))) % longest == 0)
    ends = pa.array(np.append(starts, len(pair)), pa.int32())
    columns = {"word": (pair & (1 << WORD_BITS) - 1).astype(np.int32)} | values
    return pa.RecordBatch.from_pydict({"before": before[starts]} | {name: pa.ListArray.from_arrays(ends, pa.array(x)) for name, x in columns.items()})


def _unlisted(batches: Iterable[pa.RecordBatch], most: int = 1 << 20) -> Iterator[tuple[np.ndarray, ...]]:
    """The pairs and values of rows with lists; a row isn't split, others come about ``most`` pairs at a time."""
    for batch in batches:
        sizes = pc.list_value_length(batch.column("word")).to_numpy()
        part = (np.cumsum(sizes) - 1) // most
        for i in np.flatnonzero(np.diff(part, prepend=-1)).tolist():
            n = int((part == part[i]).sum())
            before, word, *values = batch.slice(i, n).columns
            yield np.repeat(before.to_numpy(), sizes[i : i + n]) << WORD_BITS | word.flatten().to_numpy(), *[x.flatten().to_numpy() for x in values]


def _summed(pair: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct pairs, sorted, with the sums of their counts."""
    order = np.argsort(pair)
    pair = pair[order]
    starts = np.flatnonzero(np.diff(pair, prepend=-1))
    return pair[starts], *[np.add.reduceat(n[order], starts) for n in counts]


PAIR_COUNTS = "before long, word array<int>, fit array<long>, n array<long>"


def pairs_of(parts: Iterable[tuple[np.ndarray, np.ndarray]], most: int = 3_000_000) -> Iterator[pa.RecordBatch]:
    """Distinct pairs with their counts, from parts of texts: every word's pair, and if it only scores (0), tunes (1) or fills the tables (2).

    ``n`` counts all but the first kind and ``fit`` the last. Counts are summed
    over many texts before they leave the task. There is a row for each word
    before, with lists of the words after it and their counts.
    """
    keys: list[np.ndarray] = []
    counts: list[np.ndarray] = []

    def rows() -> pa.RecordBatch:
        key, n = _summed(np.concatenate(keys), np.concatenate(counts))
        keys.clear(), counts.clear()
        starts = np.flatnonzero(np.diff(key >> 2, prepend=-1))
        fit, all_ = (np.add.reduceat(np.where(key & 3 >= least, n, 0), starts) for least in (2, 1))
        return _lists(key[starts] >> 2, 1000, fit=fit, n=all_)

    for role, pair in parts:
        distinct, n = np.unique(pair << 2 | role, return_counts=True)
        keys.append(distinct), counts.append(n)
        if sum(map(len, keys)) > most:
            yield rows()
    if keys:
        yield rows()


def gather_pairs(counted: DataFrame) -> DataFrame:
    """Sums of what :func:`pairs_of` counted: one row per word before; its lists are at most as long as there are codes."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: tuple[np.ndarray, ...] = ()
        for found in _unlisted(batches):
            held = _summed(*(map(np.concatenate, zip(held, found)) if held else found))
            cut = int(np.searchsorted(held[0], held[0][-1] >> WORD_BITS << WORD_BITS))  # the last word before may go on
            if cut:
                pair, fit, n = (x[:cut] for x in held)
                yield _lists(pair, fit=fit, n=n)
                held = tuple(x[cut:] for x in held)
        if held:
            pair, fit, n = held
            yield _lists(pair, fit=fit, n=n)

    return counted.repartition("before").sortWithinPartitions("before").mapInArrow(run, PAIR_COUNTS)


def each_pair(lists: DataFrame, *values: str) -> DataFrame:
    """One row per pair: ``pair`` and the values."""
    one = F.inline(F.arrays_zip("word", *values))
    return lists.select("before", one).select(F.shiftleft("before", WORD_BITS).bitwiseOR(F.col("word")).alias("pair"), *values)


def pair_costs(pairs: DataFrame, codes: WordCodes) -> DataFrame:
    """Log10 probability of the second word of every pair after the first: ``pair``, ``n``, ``cost``, from ``pair``, ``fit``, ``n``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                pair, fit, n = _summed(*(column.to_numpy() for column in batch.columns))
                yield _lists(pair, fit=fit, n=n)

    gathered = gather_pairs(pairs.select("pair", "fit", "n").mapInArrow(run, PAIR_COUNTS))
    return each_pair(list_costs(gathered, codes, pairs.sparkSession.sparkContext.broadcast(codes)), "n", "cost")


def list_costs(pairs: DataFrame, codes: WordCodes, shared: Broadcast) -> DataFrame:
    """Log10 probability of every word after the word before: ``before`` and the lists ``word``, ``n``, ``cost``.

    ``pairs`` comes from :func:`gather_pairs` and ``shared`` holds the codes.
    The mixer's weights are learnt online from all pairs of the tuning texts,
    against counts that leave these texts out.
    """
    context = pairs.sparkSession.sparkContext

    def count_endings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = shared.value
        sums = np.zeros(256 << _ENDING_LEVELS)
        for pair, n in _unlisted(batches):
            cell = codes.last[pair >> WORD_BITS] << _ENDING_LEVELS | codes.code[pair & (1 << WORD_BITS) - 1] >> (_DEPTH - _ENDING_LEVELS)
            sums += np.bincount(cell, n, len(sums))
        cell = np.flatnonzero(sums)
        yield pa.RecordBatch.from_pydict({"cell": cell, "n": sums[cell].astype(np.int64)})

    found = pairs.select("before", "word", "n").mapInArrow(count_endings, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    seen = np.zeros(256 << _ENDING_LEVELS)
    seen[found["cell"].to_numpy(np.int64)] = found["n"]
    seen = seen.reshape(256, -1)
    endings = np.zeros((256, 1 << _ENDING_LEVELS), np.float32)  # log odds after each last letter, per node
    for level in reversed(range(_ENDING_LEVELS)):
        zero, one = seen[:, ::2], seen[:, 1::2]
        endings[:, 1 << level : 2 << level] = np.log((one + 0.4) / (zero + 0.4))
        seen = zero + one
    after_endings = context.broadcast(endings)

    def tune(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, endings, step, total = shared.value, after_endings.value, 0, 0
        mixer = codes.mixer()
        for pair, fit, n in _unlisted(batches, 10_000):
            for _, _, _, given in codes.levels(pair, fit, endings, n - fit):
                mixer.learn(*given, 0.3 / (1 + step / 20) ** 0.5)
            step += 1
            total += int((n - fit).sum())
        if total:
            yield pa.RecordBatch.from_pandas(mixer.learnt(total))

    mixer = codes.mixer()
    mixer.take_mean(pairs.mapInArrow(tune, Mixer.LEARNT).collect())

    def cost(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, endings = shared.value, after_endings.value
        for pair, n in _unlisted(batches, 50_000):
            total = np.zeros(len(pair))
            for at, starts, free, given in codes.levels(pair, n, endings):
                costs = np.zeros(len(starts))
                costs[free] = mixer.cost(*given)
                total[at] += np.repeat(costs, np.diff(starts, append=len(at)))
            yield _lists(pair, n=n, cost=total.astype(np.float32))

    return pairs.select("before", "word", "n").mapInArrow(cost, "before long, word array<int>, n array<long>, cost array<float>")
