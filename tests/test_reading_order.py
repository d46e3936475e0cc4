"""Reading order of made-up page layouts."""

import random

from pagelens.operators.reading_order import order_regions, reading_order


def boxes(*sides):
    return [(x, y, x + w, y + h, i) for i, (x, y, w, h) in enumerate(sides, 1)]


def test_two_columns_under_a_title_and_over_a_footer():
    page = boxes((60, 20, 40, 10), (10, 50, 40, 10), (10, 20, 40, 20), (60, 40, 40, 20), (10, 0, 90, 10), (10, 80, 90, 5), (50, 61, 50, 5))
    assert reading_order(page) == [5, 3, 2, 1, 4, 7, 6]


def test_bands_with_a_common_gap_are_read_as_columns():
    page = boxes((0, 0, 40, 10), (50, 0, 40, 10), (0, 12, 45, 10), (50, 12, 40, 10), (0, 30, 90, 5))
    assert reading_order(page) == [1, 3, 2, 4, 5]


def test_boxes_that_cannot_be_divided_go_from_top_to_bottom():
    ring = boxes((0, 0, 60, 30), (70, 0, 30, 60), (40, 70, 60, 30), (0, 40, 30, 60))
    assert reading_order(ring) == [1, 2, 4, 3]
    assert reading_order(boxes((5, 5, 9, 9), (5, 5, 9, 9), (4, 5, 9, 9))) == [3, 1, 2] and reading_order([]) == []


def by_the_rules(page):
    """The same order from trying every edge as a dividing line."""

    def cut(some, side):
        lines = sorted({b[side + 2] for b in some if all(o[side] >= b[side + 2] or o[side + 2] <= b[side + 2] for o in some)})[:-1]
        ends = [float("-inf"), *lines, float("inf")]
        return [[b for b in some if lo < b[side + 2] <= hi] for lo, hi in zip(ends, ends[1:])]

    columns = cut(page, 0)
    if len(columns) > 1:
        return [r for c in columns for r in by_the_rules(c)]
    bands = cut(page, 1)
    if len(bands) > 1:
        parts = [bands[0]]
        for band in bands[1:]:
            if len(cut(parts[-1] + band, 0)) > 1:
                parts[-1] = parts[-1] + band
            else:
                parts.append(band)
        return [r for p in parts for r in by_the_rules(p)]
    return [b[4] for b in sorted(page, key=lambda b: (b[1], b[0], b[4]))]


def test_orders_equal_the_rules_on_random_pages(spark):
    rng = random.Random(7)
    pages = []
    for i in range(300):
        size = rng.choice([3, 10, 30])
        made = [[float(rng.randrange(100)), float(rng.randrange(100)), float(rng.randint(1, size)), float(rng.randint(1, size))] for _ in range(rng.randint(0, 12))]
        pages.append((i, [(b,) for b in made] + [(None,), ([1.0, 2.0, 3.0],), ([1.0, 2.0, -3.0, 4.0],), ([1.0, None, 3.0, 4.0],)] * (i % 2)))
    df = spark.createDataFrame(pages + pages[:5] + [(999, None)], "id long, annotations array<struct<bbox:array<double>>>")
    got = {}
    for r in order_regions(df).orderBy("image_id", "position").collect():
        got.setdefault(r.image_id, []).append(r.region)
        assert len(got[r.image_id]) == r.position
    want = {i: by_the_rules(boxes(*(b for (b,) in made if b and len(b) == 4 and None not in b and min(b[2:]) > 0))) for i, made in pages}
    assert got == {i: order for i, order in want.items() if order}
