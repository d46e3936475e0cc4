"""Text rules: whitespace, cleaning, snippets, status, labels, lenient numbers."""

from pyspark.sql import functions as F

from pagelens.functions import text as T


def _one(spark, col_expr, values, schema="t string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col_expr).collect()]


def test_clean_ocr_text_lengths(spark):
    vals = [None, "a" * 9, "a" * 10, "a" * 801, "  a\tb\nc d　e\x1cf  ", "   "]
    out = _one(spark, T.clean_ocr_text("t"), vals)
    assert out[0] == ""
    assert out[1] == ""
    assert out[2] == "a" * 10
    assert out[3] == "a" * 800
    assert out[4] == "a b c d e f"
    assert out[5] == ""


def test_clean_keeps_trailing_space_after_cut(spark):
    text = "x" * 799 + " yz"
    assert _one(spark, T.clean_ocr_text("t"), [text]) == ["x" * 799 + " "]


def test_clean_matches_python_whitespace(spark):
    # every character Python treats as whitespace, between words
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()]
    text = "start" + "".join(f"{s}w" for s in spaces)
    got = _one(spark, T.clean_ocr_text("t", max_len=100000), [text])[0]
    assert got == " ".join(text.split())


def test_embedding_input(spark):
    out = _one(spark, T.embedding_input("t"), [" \t　", "b" * 513, "  lead", None])
    assert out == [None, "b" * 512, "  lead", None]


def test_snippet(spark):
    out = _one(spark, T.snippet("t"), ["a" * 350, "a" * 351, "x\ny  ", None])
    assert out[0] == "a" * 350
    assert out[1] == "a" * 350 + "…"
    assert out[2] == "x y"
    assert out[3] is None


def test_status_and_error_markers(spark):
    vals = [None, " ", "Error_Load_Model: x", "error_load_model", "ok Descriptors cannot be created directly", "text"]
    assert _one(spark, T.ocr_status("t"), vals) == ["Empty", "Empty", "Error", "OK", "Error", "OK"]
    assert _one(spark, T.has_ocr_error("t"), vals) == [False, False, True, False, True, False]


def test_query_label_round_trip(spark):
    df = spark.createDataFrame([("q1", "a | b"), ("q2", None), ("q3", "plain")], "id string, text string")
    lab = T.query_label("id", "text")
    rows = df.select(lab.alias("l"), T.split_label(lab).alias("p")).collect()
    assert rows[0]["p"] == ["q1", "a | b"]
    assert rows[1]["l"] is None
    assert rows[2]["p"] == ["q3", "plain"]


def test_to_number(spark):
    out = _one(spark, T.to_number("t"), ["0.1", "x", None, " 0.3 ", "NaN", ""])
    assert out == [0.1, None, None, 0.3, None, None]


def test_blank(spark):
    out = _one(spark, T.is_blank("t"), [None, "", " \n ", "NA", "\x1f"])
    assert out == [True, True, True, False, True]
    assert _one(spark, F.length("t"), ["　"]) == [1]
