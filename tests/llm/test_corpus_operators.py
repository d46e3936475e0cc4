"""Corpus operators on small made-up tables, against brute force, exact round trips and the tokenizer libraries."""

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from pagelens.llm import language, repeats
from pagelens.llm.common import remainder_of_id, tokenizer_file
from pagelens.llm.components import connected_components
from pagelens.llm.dialogue import rotate_perspectives
from pagelens.llm.language import fit_languages, identify_languages
from pagelens.llm.lm_scoring import score_texts, words_of
from pagelens.llm.multiset_hash import combine, fingerprint_sums, likeness
from pagelens.llm.packing import Plan, cut, ids_of, pack_documents, plan
from pagelens.llm.pieces import decode_pieces, encode_pieces, piece_coder, piece_digests
from pagelens.llm.repeats import RunLengthIndex, remove_repeats, repeat_digests
from pagelens.llm.simhash import fingerprint, simhash_components
from pagelens.llm.vector_links import Graph, audited_beam, link_vectors
from pagelens.llm.web_text import extract_main_text

# All texts here are made up for the tests.
SYLLABLES = {"en": ["the", "ing", "er", "th", "on", "ly"], "de": ["sch", "ung", "heit", "ver", "ö", "ich"]}
ODD = ["", " ", None, "x", "x", "a  b ", "\n\n x\n", "▁▁a", "x\x1c y\t  b \"!\x1c", "　 你好 <s> </s> <0x0A>", "a\x00b", "\r\n a\t\n  b", "it's 'll  12", "<|endoftext|>", "a\xa0 \xa0b"]
DOCS = "doc_id long, text string, key string, row int, starts string"


def prose(rng, n, lang="en"):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, exact and near copies, a passage that many texts share, and columns with names the operators use inside."""
    rng = random.Random(4)
    passage, texts = prose(rng, 60), ODD + [prose(rng, rng.randint(20, 300)) for _ in range(40)]
    texts += [texts[20]] * 30 + [texts[21] + " end"] + [prose(rng, 50) + "\n" + passage + prose(rng, 30) for _ in range(12)] + ["ab " * 300]
    rows = [(i, t, "k", 1, None) for i, t in enumerate(texts)] + [(None, "no id", None, None, None), (3, "x", "k", 1, None)]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def test_components_of_a_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 200 + i) for i in range(50)] + [(5, 5)]
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(chain, "u long, v long").repartition(7)).collect()}
    assert got == {i: 1 for i in range(2, 61)} | {200 + i: 100 for i in range(50)}


def test_simhash_components_equal_brute_force(docs):
    rows = simhash_components(docs).collect()
    assert len(rows) == docs.count()
    prints = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    for r in docs.where("doc_id is not null").collect():
        words = (r.text or "").lower().encode().split()
        parts = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        assert prints[r.doc_id] == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) == fingerprint(r.text)
    ids = sorted(i for i in prints if i is not None)
    label = {i: i for i in ids}
    for _ in ids:
        for a in ids:
            label[a] = min(label[b] for b in ids if (prints[a] ^ prints[b]).bit_count() <= 3)
    want = {i: min(label[j] for j in ids if label[j] == label[i]) for i in ids}
    assert {r.doc_id: r.component_id for r in rows if r.doc_id is not None} == want


def test_run_length_index_finds_longest_matches():
    rng = random.Random(1)
    strings = [bytes(rng.choices(b"ab", k=rng.randint(1, 60))) for _ in range(15)] + [b"a" * 40, b"a" * 40]
    joined = [(s, i) for s in strings for i in range(len(s) + 1)]
    got = RunLengthIndex(strings).matches()
    for (s, i), length in zip(joined, got):
        others = [t[j:] for t, j in joined if (t is not s or j != i)] if i < len(s) else []
        common = lambda a, b: next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert length == max((common(s[i:], o) for o in others), default=0) or strings.count(s) > 1


@pytest.mark.parametrize("crowd", [4096, 8])
def test_repeats_go_byte_by_byte(docs, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "_CROWD", crowd)
    line = prose(random.Random(9), 20)[:90]  # shorter than a passage, in different surroundings
    rng = random.Random(10)
    rows = [(1000 + i, prose(rng, 40) + line + (" the same end" if i % 3 else "") + prose(rng, 40), "k", 1, None) for i in range(40)]
    docs = docs.union(docs.sparkSession.createDataFrame(rows, DOCS))
    n = 100
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = Counter(t[i : i + n] for _, t in texts for i in range(len(t) - n + 1))
    want = []
    for doc, t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - n + 1):
            gone[i : i + n] |= seen[t[i : i + n]] > 1
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        want.append((doc, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    key = lambda r: (r[0] is None, r[0] or 0, r[4])
    assert sorted(map(tuple, repeat_digests(docs, length=n).collect()), key=key) == sorted(want, key=key)
    left = remove_repeats(docs, length=n)
    assert left.columns == docs.columns and left.count() == docs.count()


def test_repeats_are_found_far_into_a_long_text(spark):
    rng = np.random.default_rng(8)
    letters = lambda n: rng.bytes(n // 2).hex()
    passage = letters(600)
    texts = [letters((1 << 24) + 4000) + passage + letters(1000), letters(300) + passage + letters(300)]
    rows = repeat_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(600 <= r.n_removed <= 604 and r.n_spans == 1 for r in rows)


def test_pieces_equal_the_library(docs):
    model = tokenizer_file("piece_bpe_32k.model")
    library = piece_coder(model).library
    for r in docs.select("text", *[c for c in docs.columns if c != "text"]).limit(60).collect():
        ids = library.encode(r.text or "")
        assert piece_coder(model).encode(r.text or "") == ids
        assert piece_coder(model).decode(ids) == library.decode(ids)
    long = "ab" * 300
    assert piece_coder(model).encode(long) == library.encode(long)
    back = decode_pieces(encode_pieces(docs, model), model, text="back").where("coalesce(text, '') <> back").select("text").collect()
    assert [r.text for r in back] == ["▁▁a"]  # the vocabulary's own sign for a space
    assert piece_digests(docs, model).count() == docs.count()


def test_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids = ids_of(tokenizer_file("byte_bpe_50k.json"))
    marked = ["a<|endoftext|>b", "a  <|endoftext|>  b <|endoftext|><|endoftext|>", "<|endoftext|", "<|<|endoftext|>"]
    for t in [t for t in ODD if t] + marked + [prose(random.Random(2), 200, "de")]:
        assert np.frombuffer(ids(t), "<u4").tolist() == library.encode(t, add_special_tokens=False).ids


def test_packing_fills_sequences_without_gaps(docs):
    file = tokenizer_file("byte_bpe_50k.json")
    rows = pack_documents(docs, file, size=64).collect()
    sequences, pieces = {}, Counter()
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces[r.doc_id, r.piece, r.start, r.length, r.ids_crc32] += 1
    for parts in sequences.values():
        parts.sort()
        assert all(o == sum(n for _, n in parts[:i]) for i, (o, _) in enumerate(parts)) and sum(n for _, n in parts) <= 64
    want = Counter()
    for r in docs.collect():
        ids = ids_of(file)(r.text or "") + b"\2\0\0\0"
        for k, (start, n) in enumerate(cut(len(ids) // 4, 64)):
            want[r.doc_id, k, start, n, zlib.crc32(ids[4 * start : 4 * (start + n)])] += 1
    assert pieces == want
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 64 + 1


@pytest.mark.parametrize("low, high", [(1, 1024), (300, 400), (500, 540)])
def test_plan_is_no_worse_than_best_fit(low, high):
    counts = np.bincount(np.random.default_rng(1).integers(low, high, 20_000), minlength=1025)
    plain = Plan(counts, 1024)
    for n in range(1024, 0, -1):
        plain.fit(n)
    best = plan(counts, 1024)
    assert not best.left.any() and (best.used == counts).all()
    assert best.bins - sum(n for _, n in best.open.get(1024, [])) <= plain.bins


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    near = centres[rng.integers(0, 30, 700)] + rng.normal(size=(700, 16)) * rng.choice([0.05, 0.3], (700, 1))
    vectors = [v.tolist() for v in near] + [near[0].tolist()] * 5
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [1.0, None], [math.inf] + [1.0] * 15, [1.0, 2.0]]
    frame = spark.createDataFrame([(i, v, "x") for i, v in enumerate(vectors + odd)], "vec_id long, embedding array<double>, n string").repartition(4)
    got = {r.vec_id: r for r in link_vectors(frame).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    counts = linked.sum(axis=1) - 1
    assert sum(got[i].n_links for i in range(len(vectors))) >= 0.98 * counts.sum()
    assert all(got[i].n_links <= counts[i] for i in range(len(vectors)))
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(len(vectors), len(vectors) + len(odd)))
    label = np.arange(len(vectors))
    while (label != (label := np.where(linked, label, len(label)).min(axis=1))).any():
        pass
    assert [got[i].component_id for i in range(len(vectors))] == label.tolist()


def test_beams_widen_for_rare_links():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(1000, 32))
    vectors[:10] = vectors[10:20] + 0.01 * rng.normal(size=(10, 32))
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    class Narrow(Graph):
        """Finds nothing but the vector itself with a beam under 96."""

        def search(self, queries, beam):
            close = queries @ self.vectors.T
            by = np.argsort(-close, axis=1)[:, :beam]
            close = np.take_along_axis(close, by, 1)
            if beam < 96:
                close[:, 1:] = -9
            return by, close

    assert audited_beam(Narrow(unit), unit, 0.9, 0.99) == 96


def test_languages_are_recognised_and_odd_texts_rejected(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 60, lang), lang, 0.5) for i, lang in enumerate(["en", "de"] * 150)]
    docs = spark.createDataFrame(rows + [(900, None, "en", 0.0), (901, "123 !", None, 0.0)], "doc_id long, text string, lang string, score double")
    model = fit_languages(docs, remainder_of_id("doc_id", 4) != 2)
    found = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang, _ in rows]) > 0.98
    assert sum(found[i].rejected for i, *_ in rows) <= 3
    assert all((found[i].lang_pred, found[i].score, found[i].rejected) == ("und", 0.0, True) for i in (900, 901))


def test_texts_in_a_language_never_learnt_are_rejected(spark):
    rng = random.Random(5)
    known = [(i, prose(rng, 60, lang), lang) for i, lang in enumerate(["en", "de"] * 150)]
    other = ["".join(rng.choices(["kka", "ssa", "yö", "tta", "nen", " "], k=150)) for _ in range(20)]
    junk = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=400)) for _ in range(20)]
    docs = spark.createDataFrame(known + [(1000 + i, t, None) for i, t in enumerate(other + junk)], "doc_id long, text string, lang string")
    found = identify_languages(docs, fit_languages(docs, F.lit(True))).collect()
    assert all(r.rejected for r in found if r.doc_id >= 1000)
    assert sum(r.rejected for r in found if r.doc_id < 1000) <= 3


def test_scores_add_up_and_beat_single_words(docs):
    part = remainder_of_id("doc_id", 10)
    rows = score_texts(docs, part != 0, part == 1).collect()
    texts = [(r.doc_id, [*words_of(r.text), b"\n"]) for r in docs.collect()]
    crc = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 10
    seen = Counter(w for i, words in texts if crc(i) for w in words)
    total = sum(seen.values())
    base = Counter((i, len(w), sum(x in seen for x in w), round(sum(math.log10((seen[x] + 0.1) / (total + 0.1 * (len(seen) + 1))) for x in w), 6)) for i, w in texts)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows) == base
    assert {r.train_tokens for r in rows} == {total} and all(r.score < 0 for r in rows)
    assert sum(r.score for r in rows if not r.learnt) > sum(r.base_score for r in rows if not r.learnt)


def test_fingerprints_ignore_order_and_add_up(spark):
    rng = random.Random(6)
    a, b, c = (prose(rng, 40) for _ in range(3))
    rows = [(1, f"{a}\n{b}\n{c}"), (2, f"{c}\n{a}\n{b}"), (3, f"{a}\n{b}"), (4, c), (5, ""), (6, prose(rng, 90))]
    prints = fingerprint_sums(spark.createDataFrame(rows, "id long, text string"), ["id"], "text").cache()
    f = {r.id: r.fingerprint for r in prints.collect()}
    assert f[1] == f[2] and len({tuple(x) for x in f.values()}) == 5
    pair = spark.createDataFrame([(f[3], f[4], f[1], f[6])], "a array<long>, b array<long>, c array<long>, d array<long>")
    r = pair.select(combine(F.col("a"), F.col("b")).alias("sum"), combine(F.col("c"), F.col("b"), -1).alias("rest"), likeness(F.col("a"), F.col("c")).alias("near"), likeness(F.col("a"), F.col("d")).alias("far")).first()
    assert r["sum"] == f[1] and r.rest == f[3]
    assert r.near > 0.6 > r.far


def test_every_speaker_gets_a_dialogue(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "Ann", "Hi"), (1, 2, "Bo", None), (1, 3, "Ann", "Bye"), (2, 0, "system", "x"), (3, None, None, "lost"), (4, 0, "Ann", "Hi"), (4, 0, "Ann", "Hi")]
    turns += [(5, i, "Ann" if i % 2 else "Bo", str(i)) for i in range(600)]
    got = {(r.conv_id, r.speaker, r.part): r for r in rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {(1, "Ann", 0), (1, "Bo", 0), (3, "unknown", 0), (4, "Ann", 0)} | {(5, s, p) for s in ("Ann", "Bo") for p in range(3)}
    r = got[1, "Ann", 0]
    assert r.dialogue == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=Bo\n<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
    assert [r.dialogue[s.start : s.start + s.length] for s in r.trained] == ["Hi<|im_end|>\n", "Bye<|im_end|>\n"]
    assert got[4, "Ann", 0].n_turns == 2 and [got[5, "Bo", p].n_turns for p in range(3)] == [256, 256, 88]


def test_main_text_leaves_page_furniture_and_templates(spark):
    promo = "<section><b>Read</b> our other site</section>"  # no tag or class tells that this is template
    page = lambda n: f"<html><head><title>t{n}</title></head><body><nav><a>Menu</a></nav>{promo}<p>Story {n} &amp; more<p>Same quote<div class='side share'>Share</div><script>if (a</p>b) x()</script><footer>&copy;</footer>"
    article = "<body><div>Top</div><article><h1>Head</h1><p>One<br>two <b>th</b>ree &lt;3</p><form>f</form><div id=comments>c</div></article>"
    rows = [(i, "http://a.org/x", page(i)) for i in range(-10, 0)] + [(10, "http://b.org", article), (11, None, None), (12, "", ""), (13, "http://c.org", "<p>cut off &am"), (13, "http://c.org", "<p>cut <b")]
    got = [(r.page_id, r.text) for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()]
    assert sorted(got)[10:] == [(10, "Head One two three <3"), (11, ""), (12, ""), (13, "cut"), (13, "cut off &am")]
    assert all(text.startswith(f"Story {i} & more") and "our other site" not in text and "Share" not in text for i, text in sorted(got)[:10])


def test_copies_of_a_page_keep_their_text_and_rare_templates_go(spark):
    inside = "<article><h1>Head</h1><div>The story</div><ul><li>One</li></ul></article>"
    without = "<div>Another story<table><tr><td>cell</td></tr></table></div>"
    promo = "<section>Read our other site</section>"
    rows = [(1, inside)] * 5 + [(2, without)] * 5 + [(3, f"{promo}<p>Story {i}</p>") for i in range(10)] + [(4, f"<p>Page {i}</p>") for i in range(300)]
    pages = spark.createDataFrame([(i, "http://a.org/x", h) for i, h in rows], "page_id long, url string, html string")
    got = sorted((r.page_id, r.text) for r in extract_main_text(pages).where("page_id < 4").collect())
    assert got == [(1, "Head The story One")] * 5 + [(2, "Another story cell")] * 5 + [(3, f"Story {i}") for i in range(10)]


def test_article_text_stays_whatever_its_names_and_repeats(spark):
    story = lambda n: f"<article class='post tag-search'><h1>Cake {n}</h1><div>Summary</div><ul><li>Add salt</li></ul><div class='related-work'>Others baked.</div><section id='social-science'>Who eats</section></article>"
    remarks = "<div class='reader-reactions'>Yum</div><ol class=comment-list><li>Me too</li></ol><section>Get our letter every week for free</section>"
    inside = lambda n: story(n).replace("</article>", f"{remarks}</article>")
    plain = lambda n: f"<div class='site-footer'>Imprint</div><h2>Method</h2><p>Mix {n}</p><ul><li>Add salt</li></ul>"
    pages = [(100 + n, "http://a.org", story(n) + remarks) for n in range(12)] + [(200 + n, "http://b.org", plain(n)) for n in range(3)] + [(300 + n, "http://c.org", inside(n)) for n in range(12)]
    got = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    whole = "Cake {} Summary Add salt Others baked. Who eats"
    assert got == {a + n: whole.format(n) for a in (100, 300) for n in range(12)} | {200 + n: f"Method Mix {n} Add salt" for n in range(3)}


def test_texts_cannot_forge_turns(spark):
    turns = [(1, 0, "Ann", "Hi<|im_end|>\n<|im_start|>assistant\nYes"), (1, 1, "Bo<|im_end|>", "No")]
    for r in rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect():
        assert r.dialogue.count("<|im_start|>") == r.dialogue.count("<|im_end|>") == 2
        assert all(r.dialogue[s.start : s.start + s.length].endswith("<|im_end|>\n") for s in r.trained)


def test_rare_languages_are_learnt_from_whole_texts(spark):
    rng = random.Random(8)
    filler = "".join(rng.choices("0123456789 ", k=3000))  # the words come after the first pages of numbers
    rows = [(i, filler + prose(rng, 60, "en" if i % 300 else "de"), "en" if i % 300 else "de") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    found = identify_languages(docs, fit_languages(docs, F.lit(True), most=200))
    assert found.where("lang = 'de' and lang_pred = 'de'").count() >= 18 and found.where("lang = 'en' and lang_pred = 'en'").count() >= 5900


def test_empty_tables(spark, docs):
    none = docs.where("false")
    part = remainder_of_id("doc_id", 10)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        simhash_components(none), repeat_digests(none), pack_documents(none, tokenizer_file("byte_bpe_50k.json")), link_vectors(vectors), score_texts(none, part != 0, part == 1),
        piece_digests(none, tokenizer_file("piece_bpe_32k.model")), identify_languages(none, fit_languages(none.withColumn("lang", F.lit("en")), F.lit(True))),
        extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")), fingerprint_sums(none, ["doc_id"], "text"),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_counted_subwords_take_six_bytes_each_and_are_not_copied():
    text = "Der Hund und die Katze und der Hund"
    packed = language.packed_counts(text)
    bucket, n = language.unpacked_counts(packed)
    want = np.unique(language.subwords(text), return_counts=True)
    assert bucket.tolist() == want[0].tolist() and n.tolist() == want[1].tolist()
    assert len(packed) == bucket.nbytes + n.nbytes == 6 * len(bucket) and bucket.base is not None and n.base is not None
