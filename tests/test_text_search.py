"""Pattern search against a full scan, on page texts made here."""

import random

import pytest
from pyspark.sql import functions as F

from pagelens.operators import text_search
from pagelens.operators.text_search import build_text_index, required_strings, search_texts

PATTERNS = [
    "RÉSUMÉ", "(cla|pla)iph?[aeiou]r", "from (the|an?) pl", "ph[^ ]{9,}ct", "straße", "ΟΔΟΣ", "kilo", "a.c", "ab{2,3}c", "(abc)+x", "(?:abc|x.*)yz",
    r"\d{3}-\d", r"\bword\b", "[abc&&[b]]cde", r"\p{L}ort", "x*", "😀 ok", "istanbul", "a|bcd", "(gone|lost) for good", "never in a text", "end$", r"semi\.colon",
]


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    rng = random.Random(4)
    words = ["Résumé", "claiphar", "PLAIPER", "from an plan", "from the PL", "ph123456789ct", "STRASSE", "Straße", "οδος", "ΟΔΟΣx", "Kilo", "abbc", "abbbbc", "abcabcx", "xyz", "123-4", "WORD", "sword", "bcde", "port", "😀 OK", "İstanbul", "ıstanbul", "lost\nfor good", "lost for good", "the end", "semi.colon"]
    texts = [(f"p{i:03}", " ".join(rng.choices(words, k=rng.randint(1, 6)))) for i in range(300)] + [("null", None), ("empty", ""), ("short", "ab")]
    out = str(tmp_path_factory.mktemp("index"))
    df = spark.createDataFrame(texts, "doc_id string, text_ocr string").cache()
    build_text_index(df, out, parts=16)
    return df, out


def test_index_search_equals_a_full_scan(spark, index):
    texts, out = index
    got = sorted(map(tuple, search_texts(spark, out, PATTERNS).collect()))
    want = []
    for p in PATTERNS:
        found = F.regexp_extract_all("text_ocr", F.lit(f"(?iu){p}"), F.lit(0))
        rows = texts.select("doc_id", found.alias("m")).where(F.size("m") > 0).collect()
        want += [(p, r.doc_id, len(r.m), r.m[0]) for r in rows]
    assert got == sorted(want) and len({p for p, *_ in want}) >= len(PATTERNS) - 1
    for p in PATTERNS[:6]:
        assert sorted(map(tuple, search_texts(spark, out, [p]).collect())) == [r for r in got if r[0] == p]


def test_rare_patterns_read_few_parts(spark, tmp_path):
    texts = [(f"p{i:04}", f"page number {i:04} of many") for i in range(2000)]
    build_text_index(spark.createDataFrame(texts, "doc_id string, text_ocr string"), str(tmp_path), parts=64)
    read = lambda p: len({f.split("part=")[1].split("/")[0] for f in search_texts(spark, str(tmp_path), [p]).inputFiles() if "part=" in f})
    assert read("NUMBER 0(12|34)7") == 2
    assert search_texts(spark, str(tmp_path), ["no such text"]).count() == 0


def test_required_strings():
    assert required_strings("from (the|an?) pl") == [{"from the pl", "from a pl", "from an pl"}]
    assert required_strings("abc.*def") == [{"abc"}, {"def"}] and required_strings("(abcd)+") == [{"abcd"}]
    assert not any(map(required_strings, ["a.b", "abc|x", r"\x41bc", "[a&&[b]]bcd", "(?x)a b c", r"\Qabc\E", "(abc)?", "ph[^ ]{9,}ct", "(unclosed"]))


def test_an_index_is_sorted_in_as_many_tasks_as_parts(spark, tmp_path, monkeypatch):
    tasks = []
    write = text_search.write_table
    monkeypatch.setattr(text_search, "write_table", lambda df, *rest: tasks.append(df.rdd.getNumPartitions()) or write(df, *rest))
    texts = spark.range(400).selectExpr("concat('p', id) as doc_id", "concat('page number ', id) as text_ocr")
    build_text_index(texts, str(tmp_path / "index"), parts=24)
    assert tasks == [24]
