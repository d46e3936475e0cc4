"""Dense-vector column expressions on ``array<float>`` columns.

Sums run in double, left to right, and are rounded to float only at the end,
so results agree with a plain Python loop over the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NORM_FLOOR = 1e-12
MASK_FLOOR = 1e-9


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dsum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def dot(a, b) -> Column:
    """Inner product over the shorter length, as float.

    A null or empty vector gives 0.0. A null or NaN element among the
    multiplied ones gives null, which callers treat as "no score".
    """
    a, b = _col(a), _col(b)
    n = F.least(F.size(a), F.size(b))
    prods = F.zip_with(
        F.slice(a, 1, n), F.slice(b, 1, n), lambda x, y: x.cast("double") * y.cast("double")
    )
    s = _dsum(prods)
    scored = F.when(F.isnan(s), F.lit(None).cast("double")).otherwise(s)
    return (
        F.when(a.isNull() | b.isNull() | (n == 0), F.lit(0.0))
        .otherwise(scored)
        .cast("float")
    )


def norm(v) -> Column:
    """Euclidean norm in double."""
    return F.sqrt(_dsum(F.transform(_col(v), lambda x: x.cast("double") * x.cast("double"))))


def l2_normalize(v) -> Column:
    """Scale to unit length; zero vectors stay zero, NaN spreads to every value.

    Null values stay null and don't count towards the length.
    """
    v = _col(v)
    n = F.greatest(norm(F.filter(v, lambda x: x.isNotNull())), F.lit(NORM_FLOOR))
    return F.transform(v, lambda x: (x.cast("double") / n).cast("float"))


def all_finite(v) -> Column:
    """True when every element is non-null and finite (an empty array passes)."""
    return F.forall(
        _col(v),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf"))),
    )


def is_usable(v) -> Column:
    """Non-null, non-empty and finite: a vector retrieval can score."""
    v = _col(v)
    return F.coalesce(v.isNotNull() & (F.size(v) > 0) & all_finite(v), F.lit(False))


def is_valid(v) -> Column:
    """Usable and with a norm above zero."""
    v = _col(v)
    return is_usable(v) & F.coalesce(norm(v) > 0, F.lit(False))


def masked_mean(tokens, mask) -> Column:
    """Mean of token vectors whose mask is 1, divided by ``max(sum(mask), 1e-9)``.

    ``tokens`` is ``array<array<float>>`` and ``mask`` ``array<int>``; an all-zero
    mask gives a zero vector.
    """
    tokens, mask = _col(tokens), _col(mask)
    dims = F.coalesce(F.size(F.try_element_at(tokens, F.lit(1))), F.lit(0))
    denom = F.greatest(_dsum(F.transform(mask, lambda m: m.cast("double"))), F.lit(MASK_FLOOR))
    pooled = F.transform(
        F.sequence(F.lit(1), dims),
        lambda j: (
            _dsum(
                F.zip_with(tokens, mask, lambda t, m: F.try_element_at(t, j).cast("double") * m.cast("double"))
            )
            / denom
        ).cast("float"),
    )
    return F.when(dims > 0, pooled).otherwise(F.array().cast("array<float>"))
