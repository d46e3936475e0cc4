"""Layout job rules and the spatial overlap join against brute force."""

import random

import pytest

from pagelens.operators import layout as L

PAGE_SCHEMA = (
    "id bigint, image struct<path:string,bytes:binary>, "
    "annotations array<struct<bbox:array<double>,category_id:int,area:double,iscrowd:int>>"
)


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def _reg(bbox, cat, area, crowd=0):
    return (bbox, cat, area, crowd)


def test_flatten_drops_null_and_empty_and_keeps_null_elements(spark):
    pages = _pages(
        spark,
        [
            (1, ("a.png", None), None),
            (2, ("b.png", None), []),
            (3, (None, None), [_reg([0.0, 0.0, 1.0, 1.0], 1, 1.0), None]),
            (3, (None, None), [_reg([0.0, 0.0, 1.0, 1.0], 1, 1.0), None]),
        ],
    )
    rows = L.flatten_regions(pages).collect()
    assert len(rows) == 4
    assert sum(1 for r in rows if r.category_id is None) == 2


def test_category_stats_null_area_and_order(spark):
    pages = _pages(
        spark,
        [(1, ("p", None), [_reg(None, 2, 2.0), _reg(None, 2, 4.0), _reg(None, 2, None), _reg(None, None, 1.0), _reg(None, 1, 5.0)])],
    )
    rows = L.category_stats(L.flatten_regions(pages)).collect()
    assert [(r.category_id, r.num_regions, r.avg_area) for r in rows] == [(2, 3, 3.0), (1, 1, 5.0), (None, 1, 1.0)]
    shares = L.category_shares(L.flatten_regions(pages)).collect()
    assert sum(r.ratio for r in shares) == pytest.approx(1.0)


def test_check_regions_first_failure(spark):
    cats = spark.createDataFrame([(1, "text", ""), (2, "title", "")], "category_id int, name string, supercategory string")
    pages = _pages(
        spark,
        [
            (
                1,
                ("p", None),
                [
                    _reg([0.0, 0.0, 1.0, 1.0], 1, 1.0, 0),
                    _reg([0.0, 0.0, 1.0], 99, None, 5),
                    _reg([0.0, 0.0, -1.0, 1.0], 1, 1.0, 0),
                    _reg([0.0, 0.0, 1.0, 1.0], 99, 1.0, 0),
                    _reg([0.0, 0.0, 1.0, 1.0], 2, None, 0),
                    _reg([0.0, 0.0, 1.0, 1.0], 2, 1.0, None),
                    _reg([0.0, float("nan"), 1.0, 1.0], 2, 1.0, 0),
                ],
            )
        ],
    )
    got = [r.reason for r in L.check_regions(L.flatten_regions(pages), cats).orderBy("area", "iscrowd").collect()]
    assert sorted(got, key=str) == sorted([None, "bad_bbox", "bad_bbox", "bad_category", "bad_area", "bad_iscrowd", "bad_bbox"], key=str)


def _iou(a, b):
    ix = max(0.0, min(a[0] + a[2], b[0] + b[2]) - max(a[0], b[0]))
    iy = max(0.0, min(a[1] + a[3], b[1] + b[3]) - max(a[1], b[1]))
    inter = ix * iy
    return inter / (a[2] * a[3] + b[2] * b[3] - inter)


def test_overlap_pairs_match_brute_force(spark):
    rng = random.Random(11)
    rows = []
    for pid in range(6):
        regs = []
        for _ in range(40):
            if rng.random() < 0.3 and regs and len(regs[-1][0]) == 4:
                x, y, w, h = regs[-1][0]
                box = [x + rng.uniform(-3, 3), y + rng.uniform(-3, 3), w * rng.uniform(0.7, 1.3), h * rng.uniform(0.7, 1.3)]
            else:
                box = [rng.uniform(0, 500), rng.uniform(0, 700), rng.choice([8.0, 16.0, 32.0, rng.uniform(1, 200)]), rng.uniform(1, 200)]
            if rng.random() < 0.05:
                box = box[:3]
            regs.append(_reg(box, 1, 1.0))
        rows.append((pid, ("p", None), regs))
    pages = _pages(spark, rows)
    got = {(r.image_id, r.region_a, r.region_b) for r in L.region_overlap_pairs(pages).collect()}
    want = set()
    for pid, _, regs in rows:
        boxes = [(i + 1, r[0]) for i, r in enumerate(regs) if len(r[0]) == 4 and r[0][2] > 0 and r[0][3] > 0]
        for i, a in boxes:
            for j, b in boxes:
                if i < j and _iou(a, b) >= 0.5:
                    want.add((pid, i, j))
    assert want and got == want


def test_cooccurrence_and_histogram(spark):
    pages = _pages(
        spark,
        [
            (1, ("p", None), [_reg(None, 1, 1.0), _reg(None, 2, 1.0), _reg(None, 2, 1.0)]),
            (1, ("p", None), [_reg(None, 1, 1.0), _reg(None, 2, 1.0), _reg(None, 2, 1.0)]),
            (2, ("q", None), [_reg(None, 2, 1.0), _reg(None, 99, 1.0), _reg(None, None, 1.0)]),
            (3, ("r", None), None),
        ],
    )
    co = {(r.category_a, r.category_b): r.pages for r in L.category_cooccurrence(pages).collect()}
    assert co == {(1, 2): 1, (2, 99): 1}
    hist = {r.regions: r.pages for r in L.regions_per_page(pages).collect()}
    assert hist == {3: 2, 0: 1}
