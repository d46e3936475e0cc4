"""Text column expressions.

Everything here is a native Column expression, so it stays inside
whole-stage code generation. Whitespace follows Python's ``str.isspace``:
Java's Unicode ``\\s`` plus the information separators U+001C to U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for one whitespace character, Unicode aware.
WS = r"(?U)[\s\x1c-\x1f]"
# Java regex matching a character that is not whitespace.
NON_WS = r"(?U)[^\s\x1c-\x1f]"

# Texts the OCR engine writes instead of recognised text when it fails.
ERROR_PREFIX = "Error_Load_Model"
ERROR_FRAGMENT = "Descriptors cannot be created directly"

OCR_MIN_CHARS = 10
OCR_MAX_CHARS = 800
EMBED_MAX_CHARS = 512
SNIPPET_MAX_CHARS = 350
ELLIPSIS = "…"
LABEL_SEPARATOR = " | "


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c) -> Column:
    """True when the text is null or holds only whitespace."""
    c = _col(c)
    return F.coalesce(~c.rlike(NON_WS), F.lit(True))


def trim_ws(c) -> Column:
    """Trim Unicode whitespace at both ends."""
    return F.regexp_replace(_col(c), rf"^{WS}+|{WS}+$", "")


def collapse_ws(c) -> Column:
    """Turn every whitespace run into one space."""
    return F.regexp_replace(_col(c), f"{WS}+", " ")


def clean_ocr_text(c, min_len: int = OCR_MIN_CHARS, max_len: int = OCR_MAX_CHARS) -> Column:
    """Trim, collapse whitespace, blank texts under ``min_len`` and cut to ``max_len``.

    Null gives ``""``. Nothing trims after the cut, so a result may end in a space.
    """
    collapsed = collapse_ws(trim_ws(F.coalesce(_col(c), F.lit(""))))
    return F.when(F.length(collapsed) < min_len, F.lit("")).otherwise(
        F.substring(collapsed, 1, max_len)
    )


def join_lines(lines) -> Column:
    """Join recognised lines with single spaces; no lines gives ``""``."""
    return F.coalesce(F.array_join(_col(lines), " "), F.lit(""))


def embedding_input(c, max_chars: int = EMBED_MAX_CHARS) -> Column:
    """Text an encoder sees: null when blank, else the untrimmed first ``max_chars``."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(None).cast("string")).otherwise(F.substring(c, 1, max_chars))


def snippet(c, max_len: int = SNIPPET_MAX_CHARS) -> Column:
    """Display snippet: newlines to spaces, trimmed, cut past ``max_len`` with an ellipsis."""
    t = trim_ws(F.regexp_replace(_col(c), "\n", " "))
    return F.when(F.length(t) > max_len, F.concat(F.substring(t, 1, max_len), F.lit(ELLIPSIS))).otherwise(t)


def has_ocr_error(c) -> Column:
    """True when the text is an OCR engine error marker (case-sensitive); false for null."""
    c = _col(c)
    return F.coalesce(c.startswith(ERROR_PREFIX) | c.contains(ERROR_FRAGMENT), F.lit(False))


def ocr_status(c) -> Column:
    """``Error`` for an error marker, else ``Empty`` if blank, else ``OK``."""
    return (
        F.when(has_ocr_error(c), F.lit("Error"))
        .when(is_blank(c), F.lit("Empty"))
        .otherwise(F.lit("OK"))
    )


def query_label(id_col, text_col) -> Column:
    """``id | text``; a null text gives a null label."""
    return F.concat(_col(id_col), F.lit(LABEL_SEPARATOR), _col(text_col))


def split_label(c) -> Column:
    """Split a label at its first separator into ``array(id, text)``."""
    return F.split(_col(c), r"\Q" + LABEL_SEPARATOR + r"\E", 2)


def to_number(c) -> Column:
    """Lenient number: trimmed decimal text to double; null, blank, junk and NaN give null."""
    text = trim_ws(_col(c).cast("string"))
    decimal = text.rlike(r"(?i)\A[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf(inity)?)\z")
    parsed = F.when(decimal, text.try_cast("double"))
    return F.when(F.isnan(parsed), F.lit(None).cast("double")).otherwise(parsed)
