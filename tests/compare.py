"""Row comparison helpers for tests."""

import datetime
import math


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 5)
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def bag(rows, cols=None):
    out = []
    for r in rows:
        vals = [r[c] for c in cols] if cols else list(r)
        out.append(tuple(norm(x) for x in vals))
    return sorted(out, key=repr)
