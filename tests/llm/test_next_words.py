"""The language model on small made-up texts: what context is worth, and that probabilities add up to one."""

import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pagelens.llm import lm_scoring
from pagelens.llm.lm_scoring import read_words, score_texts, words_of
from pagelens.llm.mixing import Mixer
from pagelens.llm.next_words import WORD_BITS, WordCodes, frequent_rows, pair_costs

DOCS = "doc_id long, text string"


def scores(spark, texts):
    """Scores of texts, every tenth held out, the ones after those tuning the mixer."""
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    return score_texts(docs, F.col("doc_id") % 10 != 0, F.col("doc_id") % 10 == 1).collect()


def test_a_word_that_fixes_the_next_makes_it_nearly_certain(spark):
    rng = random.Random(1)
    chain = [f"w{i}" for i in rng.sample(range(50), 50)]
    texts = []
    for _ in range(1500):
        start = rng.randrange(50)
        texts.append(" ".join(chain[(start + i) % 50] for i in range(60)))
    held_out = [r for r in scores(spark, texts) if not r.learnt]
    n = sum(r.n_tokens for r in held_out)
    assert sum(r.base_score for r in held_out) / n < -1.6
    assert sum(r.score for r in held_out) / n > -0.1


def test_new_words_cost_about_as_much_as_their_letters(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choices(["ka", "to", "mi"], k=8))
    texts = [" ".join(word() for _ in range(20)) for _ in range(600)]
    held_out = [r for r in scores(spark, texts) if not r.learnt]
    per_word = sum(r.score for r in held_out) / sum(r.n_tokens - 1 for r in held_out)
    assert -5.5 < per_word < -3.5  # eight choices of three are 3.8


def test_the_chances_of_all_next_words_add_up_to_one(spark):
    rng = random.Random(3)
    words = [f"w{i}".encode() for i in range(300)]
    text = rng.choices(words, [1 / (i + 1) for i in range(300)], k=20_000)
    seen = Counter(text).most_common()
    codes = WordCodes([w for w, _ in seen], np.array([n for _, n in seen]), others=40)
    found = Counter(codes.pairs(text, text[-1])[1].tolist())
    size = len(seen) + 1
    every = [(b << WORD_BITS | w, found[b << WORD_BITS | w] // 2, found[b << WORD_BITS | w]) for b in (0, 5, size - 2) for w in range(size)]
    costs = pair_costs(spark.createDataFrame(every, "pair long, fit long, n long"), codes)
    sums = costs.groupBy(F.shiftright("pair", WORD_BITS)).agg(F.sum(F.pow(F.lit(10.0), "cost")).alias("sum")).collect()
    assert len(sums) == 3 and all(abs(r["sum"] - 1) < 1e-4 for r in sums)


def test_weights_are_learnt_from_all_pairs(spark, monkeypatch):
    n = 1450  # over two million pairs
    codes = WordCodes([f"w{i}".encode() for i in range(n)], np.full(n, n), others=40)
    pairs = spark.range(n * n).selectExpr(f"id div {n} << {WORD_BITS} | id % {n} as pair", "1L as fit", "2L as n")
    learnt = []
    take = Mixer.take_mean
    monkeypatch.setattr(Mixer, "take_mean", lambda self, tasks: learnt.append(sum(r.n for r in tasks)) or take(self, tasks))
    pair_costs(pairs, codes)
    assert learnt == [n * n]


def test_frequent_rows_keep_within_their_bound(spark):
    counts = spark.createDataFrame([(n,) for n in [1] * 50 + [2] * 20 + [3] * 10 + [100, 5000]], "n long")
    kept = lambda *bound: sorted(r.n for r in counts.where(frequent_rows(counts, *bound)).collect())
    assert kept(12) == [3] * 10 + [100, 5000] and kept(31) == kept(12)
    assert kept(1000, 2) == [2] * 20 + [3] * 10 + [100, 5000] and kept(0) == []


def test_tables_without_texts_have_scores_too(spark):
    assert score_texts(spark.createDataFrame([], DOCS), F.lit(True), F.lit(False)).collect() == []
    alone = score_texts(spark.createDataFrame([(1, "some words"), (2, None)], DOCS), F.lit(False), F.lit(False)).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known) for r in alone} == {(1, 3, 0), (2, 1, 0)}
    assert all(np.isfinite(r.score) and r.score < 0 for r in alone)


def test_learning_leaves_no_shuffle_files(spark):
    files = lambda: {f for f in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before = files()
    docs = spark.createDataFrame([(i, f"some words and w{i % 40}") for i in range(200)], DOCS)
    scored = score_texts(docs, F.col("doc_id") % 10 != 0, F.col("doc_id") % 10 == 1)
    end = time.time() + 10
    while files() - before and time.time() < end:  # Spark removes them in the background
        time.sleep(0.1)
    assert not files() - before
    assert scored.count() == 200


def test_texts_read_together_have_the_words_of_each(monkeypatch):
    monkeypatch.setattr(lm_scoring, "_CHUNK", 40)
    rng = random.Random(4)
    texts = [None if rng.random() < 0.1 else "".join(rng.choices(" \t\n\x0b\x0c\r\x1c\u2003aAB\u00c9\u00e9.", k=rng.randrange(30))) for _ in range(500)]
    found = []
    for words, places, sizes in read_words(pa.array(texts)):
        tokens = iter(np.array(words.to_pylist(), object)[places])
        found += [[next(tokens) for _ in range(n)] for n in sizes]
    assert found == [[*words_of(t), b"\n"] for t in texts]
