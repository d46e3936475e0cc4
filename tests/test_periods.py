"""Distinct pages over periods against exact counts, on runs made here."""

import datetime as dt
import os
import random

from pagelens.operators.periods import distinct_pages, update_daily_sketches

SCHEMA = "doc_id string, run_at timestamp, text_ocr string"


def exact(runs):
    days = {}
    for doc, at, _ in runs:
        days.setdefault(at.date(), set()).add(doc)
    return {(d, n): len(set().union(*(days.get(d - dt.timedelta(i), set()) for i in range(n)))) for d in days for n in (1, 7, 28, 91)}


def test_any_period_is_answered_from_daily_sketches(spark, scratch):
    rng = random.Random(2)
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    runs = [(f"p{rng.randrange(4000)}", start + dt.timedelta(days=min(rng.expovariate(0.05), 120), minutes=1), "x") for _ in range(12_000)]
    late = [(f"late{i}", start + dt.timedelta(days=3, hours=23, minutes=59), None) for i in range(500)]
    path = f"{scratch}/days"
    frame = lambda rows: spark.createDataFrame(rows, SCHEMA)
    stored = lambda: spark.read.schema("sketch binary, day date").parquet(path)
    files = lambda: {d: sorted(os.listdir(f"{path}/{d}")) for d in os.listdir(path) if d.startswith("day=")}
    update_daily_sketches(frame(runs), path)
    before = files()
    for _ in range(2):  # adding runs again changes nothing
        update_daily_sketches(frame(late), path, stored())
        got = {(r.last_day, r.days): r.approx_pages for r in distinct_pages(stored()).collect()}
        want = exact(runs + late)
        assert got.keys() == want.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())
    assert [d for d, names in files().items() if names != before.get(d)] == ["day=2026-03-04"]
