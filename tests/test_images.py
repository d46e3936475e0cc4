"""Image header gate and resize targets."""

from pyspark.sql import functions as F

from pagelens.functions import images as I


def test_fit_within(spark):
    df = spark.createDataFrame([(2000, 1000), (1062, 1062), (4000, 300), (300, 300)], "w int, h int")
    out = [(r[0]["width"], r[0]["height"]) for r in df.select(I.fit_within("w", "h")).collect()]
    assert out == [(1000, 500), (999, 999), (1000, 75), (300, 300)]


def test_gate(spark):
    png = bytes.fromhex("89504E470D0A1A0A0000000D49484452") + (640).to_bytes(4, "big") + (480).to_bytes(4, "big")
    long = b"0" * 60 + b"640 480\nx"
    rows = [(None,), (b"",), (b"\xff\xfe garbage",), (b"299 1000\nx",), (b"300 300\nx",), (b"0 500\nx",), (png,), (long,), (b"640 480",)]
    df = spark.createDataFrame(rows, "b binary")
    got = [r[0] for r in df.select(I.gate_reason("b")).collect()]
    assert got == ["no_bytes", "no_bytes", "undecodable", "too_small", None, "undecodable", "undecodable", None, "undecodable"]
    sizes = [r[0] for r in df.select(I.image_size("b")).collect()]
    assert (sizes[7]["width"], sizes[7]["height"]) == (640, 480)


def test_payload_lines(spark):
    df = spark.createDataFrame([(b"400 400\nline one\n\nline two",), (b"no header",), (b"9 9\na\xff\nb",), (b"\x89PNG\xff",)], "b binary")
    got = [r[0] for r in df.select(I.payload_body_lines("b")).collect()]
    assert got == [["line one", "line two"], [], ["a\ufffd", "b"], []]
    assert df.select(F.lit(1)).count() == 4
