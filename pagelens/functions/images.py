"""Image-header expressions: size, gate and resize, all native.

The images are text page payloads: UTF-8 ``"<width> <height>\\n"`` followed by
the page body, one printed line per text line. Sizes are read from the bytes
without decoding pixels.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_SIDE = 300
MAX_SIDE = 1000

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def image_size(b) -> Column:
    """``struct<width:int, height:int>`` from a payload's first line, null when undecodable.

    The line is ``<width> <height>``, positive integers that fit an int, and
    ends in a newline. Bytes after it are never decoded.
    """
    b = _col(b)
    line = F.substring_index(b.cast("string"), "\n", 1)
    side = lambda i: F.regexp_extract(line, r"\A([0-9]+) ([0-9]+)\z", i).try_cast("bigint")
    w, h = side(1), side(2)
    ended = F.length(line.cast("binary")) < F.length(b)
    ok = ended & (w > 0) & (h > 0) & (w <= 2147483647) & (h <= 2147483647)
    return F.when(ok, F.struct(w.cast("int").alias("width"), h.cast("int").alias("height")))


def gate_reason(b, size: Column | None = None, min_side: int = MIN_SIDE) -> Column:
    """Why a page image cannot be read: ``no_bytes``, ``undecodable``, ``too_small`` or null."""
    b = _col(b)
    size = image_size(b) if size is None else size
    return (
        F.when(b.isNull() | (F.length(b) == 0), F.lit("no_bytes"))
        .when(size.isNull(), F.lit("undecodable"))
        .when((size["width"] < min_side) | (size["height"] < min_side), F.lit("too_small"))
    )


def fit_within(width, height, max_side: int = MAX_SIDE) -> Column:
    """Size after shrinking so the longer side is at most ``max_side``; never enlarges.

    ``s = min(max_side / max(w, h), 1)`` in double, then each side is floored.
    """
    w, h = _col(width).cast("double"), _col(height).cast("double")
    s = F.least(F.lit(float(max_side)) / F.greatest(w, h), F.lit(1.0))
    return F.struct(F.floor(w * s).cast("int").alias("width"), F.floor(h * s).cast("int").alias("height"))


def payload_body_lines(b) -> Column:
    """Non-empty lines of a text payload's body after the size header, in order.

    Missing or undecodable bytes give an empty array; bytes of the body that are
    not UTF-8 become U+FFFD.
    """
    b = _col(b)
    text = F.make_valid_utf8(b.cast("string"))
    body = F.substring(text, F.instr(text, "\n") + 1, F.length(text))
    lines = F.filter(F.split(body, "\n"), lambda x: x != "")
    return F.when(image_size(b).isNotNull(), lines).otherwise(F.array().cast("array<string>"))
