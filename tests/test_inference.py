"""Model stages with stand-in models: reasons, isolation, batching, load failure."""

import os
import uuid

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import doubles
from pagelens.operators import inference as INF
from pagelens.operators.retrieval import top_k_pages

cloudpickle.register_pickle_by_value(doubles)

CORPUS = "id string, image struct<bytes:binary,path:string>, doc_name string, page_number int"

# Made-up page payloads for the test.
PAGES = [
    ("p1", (b"1200 800\nhello   world this is\npage one text", None), "d", 1),
    ("p2", (None, None), "d", 2),
    ("p3", (b"", None), "d", 3),
    ("p4", (b"\x00\x01broken", None), "d", 4),
    ("p5", (b"200 900\nsmall page text here", None), "d", 5),
    ("p6", (b"500 500\nshort", None), "d", 6),
    ("p7", (b"600 600\nBOOM this page breaks the model", None), "d", 7),
    ("p8", (b"700 700\nanother fine page of text", None), "d", 8),
    ("p1", (b"1200 800\nhello   world this is\npage one text", None), "d", 1),
]


@pytest.mark.parametrize("batch", [1, 3, 64])
def test_ocr_reasons_and_isolation(spark, batch):
    df = spark.createDataFrame(PAGES, CORPUS)
    out = {r.doc_id: (r.text_ocr, r.reason) for r in INF.ocr_pages(df, doubles.Decoder(), doubles.recognizer_factory(), batch).collect()}
    assert out == {
        "p1": ("hello world this is page one text", None),
        "p2": ("", "no_bytes"),
        "p3": ("", "no_bytes"),
        "p4": ("", "undecodable"),
        "p5": ("", "too_small"),
        "p6": ("", "too_short"),
        "p7": ("", "ocr_failed"),
        "p8": ("another fine page of text", None),
    }


def test_model_load_failure_fails_job(spark):
    df = spark.createDataFrame(PAGES, CORPUS)
    with pytest.raises(Exception, match="cannot load model"):
        INF.ocr_pages(df, doubles.Decoder(), doubles.broken_factory).collect()


def test_embed_texts_skips_blank_and_normalises(spark):
    df = spark.createDataFrame(
        [("a", "  alpha beta"), ("b", None), ("c", " \t"), ("d", "x" * 600), ("e", "gamma")], "id string, text string"
    )
    rows = {r.id: r for r in INF.embed_texts(df, "id", "text", doubles.encoder_factory, batch_size=2).collect()}
    assert set(rows) == {"a", "d", "e"}
    assert rows["d"].text_content == "x" * 600
    for r in rows.values():
        assert np.linalg.norm(r.embedding) == pytest.approx(1.0, abs=1e-5)
    enc = doubles.Encoder()
    tok, mask = enc.encode(["alpha beta"], 128)
    want = INF.pool_and_normalize(tok, mask)[0]
    assert rows["a"].embedding == pytest.approx(want.tolist(), abs=1e-6)


def test_embedding_independent_of_batch_size(spark):
    df = spark.createDataFrame([(f"t{i}", " ".join(["w"] * (i + 1)) + f" v{i}") for i in range(20)], "id string, text string")
    a = {r.id: r.embedding for r in INF.embed_texts(df, "id", "text", doubles.encoder_factory, batch_size=1).collect()}
    b = {r.id: r.embedding for r in INF.embed_texts(df, "id", "text", doubles.encoder_factory, batch_size=7).collect()}
    assert a == b


def test_pooled_tokens_match_numpy(spark):
    df = spark.createDataFrame([("a", "alpha beta gamma"), ("b", "x")], "id string, text string")
    got = {r.id: r.embedding for r in INF.pooled_tokens(df, "id", "text", doubles.encoder_factory).collect()}
    enc = doubles.Encoder()
    for key, text in [("a", "alpha beta gamma"), ("b", "x")]:
        tok, mask = enc.encode([text], 128)
        m = mask[0].astype(float)
        want = (tok[0] * m[:, None]).sum(0) / max(m.sum(), 1e-9)
        assert got[key] == pytest.approx(want.tolist(), abs=1e-6)


def test_workers_load_a_model_once_and_never_share_it(spark, scratch):
    def factory(name):
        def make():
            with open(f"{scratch}/{name}-{os.getpid()}-{uuid.uuid4().hex}", "w"):
                return doubles.encoder_factory()

        return make

    texts = spark.range(200).selectExpr("cast(id as string) id", "'made-up text' text").repartition(20)
    for name in ("a", "a", "b"):
        INF.embed_texts(texts, "id", "text", factory(name), max_tokens=8).count()
        INF.embed_texts(texts, "id", "text", factory(name), max_tokens=8).collect()
    loads = [f.split("-")[:2] for f in os.listdir(scratch)]
    assert {name for name, _ in loads} == {"a", "b"}
    assert len(loads) == len({tuple(x) for x in loads})


def test_passages_cover_the_whole_text_and_are_found(spark):
    texts = {"long": "alpha " * 90 + " \t" * 260 + "needle 😀 haystack\nend " * 30, "short": "alpha beta", "blank": "\u3000 ", "none": None}
    df = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    rows = INF.embed_passages(df, "doc_id", "text", doubles.encoder_factory, batch_size=2).cache()
    for doc, text in texts.items():
        got = {r.passage: r.passage_text for r in rows.where(F.col("doc_id") == doc).collect()}
        cuts = [(text or "")[i : i + 512] for i in range(0, len(text or ""), 512)]
        assert got == {i: t for i, t in enumerate(cuts, 1) if t.strip()}
    query = INF.embed_texts(spark.createDataFrame([("q", "needle haystack end")], "query_id string, t string"), "query_id", "t", doubles.encoder_factory)
    best = lambda pages: top_k_pages(query, pages, 1).first()
    assert best(rows).doc_id == "long" and best(rows).similarity > best(INF.embed_texts(df, "doc_id", "text", doubles.encoder_factory)).similarity


def test_texts_of_like_length_share_a_batch(spark, scratch):
    class Counting(doubles.Encoder):
        def encode(self, texts, max_tokens):
            tokens, mask = super().encode(texts, max_tokens)
            with open(f"{scratch}/{uuid.uuid4().hex}", "w") as f:
                f.write(str(mask.size))
            return tokens, mask

    texts = [(str(i), "w " * (1 if i % 2 else 100)) for i in range(64)]
    INF.embed_texts(spark.createDataFrame(texts, "id string, text string").coalesce(1), "id", "text", Counting, batch_size=8).collect()
    cells = sum(int(open(f"{scratch}/{name}").read()) for name in os.listdir(scratch))
    assert cells == 32 * 1 + 32 * 100
