"""Reading order of a page's regions, by cutting the page into columns and bands."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens._workers import ship_package
from pagelens.operators.common import require_columns
from pagelens.operators.layout import valid_bbox

#: A region's left, top, right and lower edge, and its number.
Box = tuple[float, float, float, float, int]


def divided(boxes: list[Box], side: int) -> list[list[Box]]:
    """Boxes split at every line that none of them crosses: upright lines for side 0, level ones for side 1."""
    parts: list[list[Box]] = []
    end = float("-inf")
    for box in sorted(boxes, key=lambda b: b[side]):
        if box[side] >= end:
            parts.append([])
        parts[-1].append(box)
        end = max(end, box[side + 2])
    return parts


def reading_order(boxes: list[Box]) -> list[int]:
    """The regions' numbers as a reader meets them.

    Columns are read from left to right. Without columns, the page falls into
    bands; neighbouring bands that have a column gap in common belong together.
    Every column and every such part is read by the same rules, and what can't be
    divided goes by its top edge, then its left edge.
    """
    order: list[int] = []
    waiting = [boxes] if boxes else []
    while waiting:
        now = waiting.pop()
        parts = divided(now, 0)
        if len(parts) == 1:
            bands = divided(now, 1)
            parts = bands[:1]
            for band in bands[1:]:
                if len(divided(parts[-1] + band, 0)) > 1:
                    parts[-1] = parts[-1] + band
                else:
                    parts.append(band)
        if len(parts) == 1:
            order += [box[4] for box in sorted(now, key=lambda b: (b[1], b[0], b[4]))]
        else:
            waiting += reversed(parts)
    return order


def order_regions(pages: DataFrame) -> DataFrame:
    """``image_id, region, position`` for every region with a valid box; positions run from 1 per page.

    Regions are numbered from 1 as they stand in ``annotations``. A page is one
    row, so nothing is shuffled until copies of pages are dropped at the end.
    """
    require_columns(pages, ["id", "annotations"], "layout pages")
    ship_package()
    numbered = F.transform("annotations", lambda a, i: F.struct(a["bbox"].alias("b"), (i + 1).alias("region")))
    boxes = F.transform(
        F.filter(numbered, lambda a: F.coalesce(valid_bbox(a["b"]), F.lit(False))), lambda a: F.concat(a["b"], F.array(a["region"].cast("double")))
    )

    @F.pandas_udf("array<int>")
    def ordered(pages: pd.Series) -> pd.Series:
        edges = ([(x, y, x + w, y + h, int(region)) for x, y, w, h, region in page] for page in pages)
        return pd.Series([reading_order(page) for page in edges], dtype=object)

    found = pages.where("annotations is not null").select(F.col("id").alias("image_id"), F.posexplode(ordered(boxes)).alias("place", "region"))
    return found.select("image_id", "region", (F.col("place") + 1).alias("position")).distinct()
