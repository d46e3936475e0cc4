"""CSV sink and source keep every text exactly."""

from pagelens.sources import csv as C

# Made-up texts for the test, chosen to break naive CSV quoting.
ROWS = [
    ("a", 'he said "hi", ok'),
    ("b", "line1\nline2"),
    ("c", "  outer  "),
    ("d", ""),
    ("e", None),
    ("f", "NA"),
    ("g", "tab\there"),
    ("h", "ünï　x"),
    ("i", '"'),
    ("j", '\\"x\\'),
    ("k", "\r\nx"),
]


def test_round_trip(spark, scratch):
    df = spark.createDataFrame(ROWS, "doc_id string, text_ocr string")
    C.write_csv(df, f"{scratch}/ocr")
    back = C.read_csv(spark, f"{scratch}/ocr", "doc_id string, text_ocr string")
    assert sorted(map(tuple, back.collect())) == sorted(ROWS)


def test_quotes_are_doubled(spark, scratch):
    df = spark.createDataFrame([("a", 'x"y')], "doc_id string, text_ocr string")
    C.write_csv(df, f"{scratch}/q", files=1)
    import glob

    text = open(glob.glob(f"{scratch}/q/*.csv")[0], encoding="utf-8").read()
    assert '"x""y"' in text and "\\" not in text


def test_fields_with_outer_spaces_are_quoted(spark, scratch):
    import csv
    import glob

    df = spark.createDataFrame(ROWS, "doc_id string, text_ocr string").repartition(3)
    C.write_csv(df, f"{scratch}/s")
    files = glob.glob(f"{scratch}/s/*.csv")
    texts = [open(f, encoding="utf-8", newline="").read() for f in files]
    lines = [line for text in texts for line in text.split("\n")]
    assert 'c,"  outer  "' in lines and 'd,""' in lines and "e," in lines
    rows = [row for f in files for row in list(csv.reader(open(f, encoding="utf-8", newline="")))[1:]]
    assert sorted(rows) == sorted([a, b or ""] for a, b in ROWS) and all(t.startswith("doc_id,text_ocr\n") for t in texts)
