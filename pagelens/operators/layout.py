"""Layout analytics over annotated page images.

A raw page row holds ``id``, an ``image`` struct and an ``annotations`` array of
regions (``bbox``, ``category_id``, ``area``, ``iscrowd``). Regions are the
array elements; pages whose array is null or empty have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagelens.operators.common import fixed_rows, one_per_key, require_columns, scalar_join

REGION_FIELDS = ["bbox", "category_id", "area", "iscrowd"]
REGION_COLUMNS = ["image_id", "image_path", *REGION_FIELDS]
IOU_THRESHOLD = 0.5


def flatten_regions(pages: DataFrame) -> DataFrame:
    """One row per annotation element, with its page id and image path; nothing filtered."""
    require_columns(pages, ["id", "image", "annotations"], "layout pages")
    return pages.select(
        F.col("id").alias("image_id"),
        F.col("image.path").alias("image_path"),
        F.explode("annotations").alias("a"),
    ).select("image_id", "image_path", *[F.col(f"a.{f}").alias(f) for f in REGION_FIELDS])


def distinct_pages(pages: DataFrame) -> DataFrame:
    """One row per page id; re-ingested copies removed, everything else as stored."""
    require_columns(pages, ["id"], "layout pages")
    return one_per_key(pages, ["id"])


def page_categories(regions: DataFrame) -> DataFrame:
    """Distinct ``(image_id, image_path, category_id)`` triples; nulls are values."""
    return regions.select("image_id", "image_path", "category_id").distinct()


def _ordered(df: DataFrame, first: str) -> DataFrame:
    return df.orderBy(F.col(first).desc(), F.col("category_id").asc_nulls_last())


def category_stats(regions: DataFrame) -> DataFrame:
    """Regions and mean non-null area per category (null is a group), largest count first."""
    g = regions.groupBy("category_id").agg(F.count("*").alias("num_regions"), F.avg("area").alias("avg_area"))
    return _ordered(g, "num_regions")


def category_shares(regions: DataFrame) -> DataFrame:
    """Each category's share of all regions, largest first."""
    g = regions.groupBy("category_id").agg(F.count("*").alias("num_regions"))
    total = g.agg(F.sum("num_regions").alias("total"))
    out = scalar_join(g, total).select(
        "category_id", "num_regions", (F.col("num_regions") / F.col("total")).alias("ratio")
    )
    return _ordered(out, "ratio")


def category_report(regions: DataFrame) -> DataFrame:
    """Count, mean area and share per category from a single aggregation."""
    g = regions.groupBy("category_id").agg(F.count("*").alias("num_regions"), F.avg("area").alias("avg_area"))
    total = g.agg(F.sum("num_regions").alias("total"))
    out = scalar_join(g, total).select(
        "category_id", "num_regions", "avg_area", (F.col("num_regions") / F.col("total")).alias("ratio")
    )
    return _ordered(out, "num_regions")


def stage_row_counts(pages: DataFrame) -> DataFrame:
    """Rows at each stage of the layout job: pages, regions, categories, page categories."""
    regions = flatten_regions(pages)
    n_pages = pages.agg(F.count("*").alias("pages"))
    n_regions = regions.agg(F.count("*").alias("regions"))
    n_cats = regions.select("category_id").distinct().agg(F.count("*").alias("categories"))
    n_pc = page_categories(regions).agg(F.count("*").alias("page_categories"))
    one = scalar_join(scalar_join(scalar_join(n_pages, n_regions), n_cats), n_pc)
    return fixed_rows(one, ["pages", "regions", "categories", "page_categories"], "stage", "rows")


def _finite(c) -> F.Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def valid_bbox(bbox) -> F.Column:
    """Exactly four non-null finite values with positive width and height."""
    b = F.col(bbox) if isinstance(bbox, str) else bbox
    ok = (
        (F.size(b) == 4)
        & F.forall(b, lambda x: _finite(x))
        & (F.try_element_at(b, F.lit(3)) > 0)
        & (F.try_element_at(b, F.lit(4)) > 0)
    )
    return F.coalesce(ok, F.lit(False))


def region_reason() -> F.Column:
    """First failed check of a region; needs a boolean ``known_category`` column."""
    return (
        F.when(~valid_bbox("bbox"), "bad_bbox")
        .when(~F.coalesce(F.col("known_category"), F.lit(False)), "bad_category")
        .when(~F.coalesce(F.col("area") > 0, F.lit(False)), "bad_area")
        .when(~F.coalesce(F.col("iscrowd").isin(0, 1), F.lit(False)), "bad_iscrowd")
    )


def check_regions(regions: DataFrame, categories: DataFrame) -> DataFrame:
    """Regions with ``reason``: the first check they fail, null when valid.

    Checks in order: bbox shape and size, known category, positive area,
    ``iscrowd`` of 0 or 1. The category table is joined by key; the planner
    broadcasts it when its size allows.
    """
    cats = categories.select("category_id").distinct().withColumn("known_category", F.lit(True))
    j = regions.join(cats, "category_id", "left")
    return j.withColumn("reason", region_reason()).drop("known_category")


def regions_per_page(pages: DataFrame) -> DataFrame:
    """How many pages have each number of regions; null or empty arrays count 0.

    Copies of a page share their region count, so one fixed-width aggregate
    per page id replaces a dedupe of whole annotation arrays.
    """
    per_page = pages.groupBy("id").agg(F.max(F.coalesce(F.size("annotations"), F.lit(0))).alias("n"))
    p = per_page.select(F.greatest(F.col("n"), F.lit(0)).cast("int").alias("regions"))
    return p.groupBy("regions").agg(F.count("*").alias("pages"))


def category_cooccurrence(pages: DataFrame) -> DataFrame:
    """Pages holding regions of both categories, per category pair ``a < b``.

    Each page is first reduced to its distinct categories (copies of a page
    collapse there too), so a page adds at most one row per category pair
    however many regions or copies it has.
    """
    pc = (
        flatten_regions(pages)
        .where(F.col("category_id").isNotNull())
        .select("image_id", "category_id")
        .distinct()
    )
    a = pc.select("image_id", F.col("category_id").alias("category_a"))
    b = pc.select("image_id", F.col("category_id").alias("category_b"))
    pairs = a.join(b, "image_id").where(F.col("category_a") < F.col("category_b"))
    return pairs.groupBy("category_a", "category_b").agg(F.count("*").alias("pages"))


def area_quantiles(pages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of area per category.

    ``percentile_approx`` keeps a bounded sketch per category, so a category
    with most regions costs no more memory than a small one.
    """
    numbered = pages.select("id", F.posexplode("annotations").alias("pos", "a")).select(
        "id", "pos", F.col("a.category_id").alias("category_id"), F.col("a.area").alias("area")
    )
    # Copies of a page give the same (id, position) rows; a fixed-width distinct drops them.
    r = numbered.where(F.col("category_id").isNotNull() & F.col("area").isNotNull()).distinct()
    g = r.groupBy("category_id").agg(
        F.count("area").alias("regions"),
        F.percentile_approx("area", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return g.select(
        "category_id",
        "regions",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def _numbered_boxes(pages: DataFrame) -> DataFrame:
    """Valid boxes numbered by array position; copies of a page collapse in a fixed-width distinct."""
    p = pages.select("id", F.posexplode("annotations").alias("pos", "a"))
    b = F.col("a.bbox")
    return p.where(valid_bbox(b)).select(
        F.col("id").alias("image_id"),
        (F.col("pos") + 1).cast("int").alias("region"),
        F.try_element_at(b, F.lit(1)).alias("x"),
        F.try_element_at(b, F.lit(2)).alias("y"),
        F.try_element_at(b, F.lit(3)).alias("w"),
        F.try_element_at(b, F.lit(4)).alias("h"),
    ).distinct()


def region_overlap_pairs(pages: DataFrame, threshold: float = IOU_THRESHOLD) -> DataFrame:
    """Pairs of regions on one page with intersection over union at least ``threshold``.

    A spatial hash join, exact for thresholds of at least 0.5: such boxes have
    widths and heights within a factor of two, so their longer sides fall in
    the same or adjacent power-of-two levels. Each box is keyed at its own
    level and the next one, on a grid whose cells are at least as large as any
    box of that level, and only boxes sharing a page, level and cell meet. A
    pair is emitted once, in the cell holding its intersection's corner at the
    higher of the two levels. Crowded pages therefore cost in proportion to
    the boxes near each other, not the square of the page's box count.
    """
    if threshold < 0.5:
        raise ValueError("the grid join is exact only for thresholds of at least 0.5")
    side = F.greatest("w", "h")
    rough = F.floor(F.log2(side)).cast("int")
    # log2 may round across a power of two; settle the level so 2^lvl <= side < 2^(lvl+1).
    boxes = (
        _numbered_boxes(pages)
        .withColumn("lvl", rough)
        .withColumn(
            "lvl",
            F.when(F.pow(F.lit(2.0), F.col("lvl") + 1) <= side, F.col("lvl") + 1)
            .when(F.pow(F.lit(2.0), F.col("lvl")) > side, F.col("lvl") - 1)
            .otherwise(F.col("lvl")),
        )
    )
    keyed = (
        boxes.withColumn("key_lvl", F.explode(F.array(F.col("lvl"), F.col("lvl") + 1)))
        .withColumn("cell", F.pow(F.lit(2.0), F.col("key_lvl") + 1))
        .withColumn(
            "cx",
            F.explode(F.sequence(F.floor(F.col("x") / F.col("cell")), F.floor((F.col("x") + F.col("w")) / F.col("cell")))),
        )
        .withColumn(
            "cy",
            F.explode(F.sequence(F.floor(F.col("y") / F.col("cell")), F.floor((F.col("y") + F.col("h")) / F.col("cell")))),
        )
    )
    cols = ["image_id", "key_lvl", "cx", "cy", "cell"]
    a = keyed.select(*cols, *[F.col(c).alias(c + "1") for c in ["region", "x", "y", "w", "h", "lvl"]])
    b = keyed.select(*cols, *[F.col(c).alias(c + "2") for c in ["region", "x", "y", "w", "h", "lvl"]])
    j = a.join(b, cols).where(F.col("region1") < F.col("region2"))
    ix0, iy0 = F.greatest("x1", "x2"), F.greatest("y1", "y2")
    iw = F.greatest(F.lit(0.0), F.least(F.col("x1") + F.col("w1"), F.col("x2") + F.col("w2")) - ix0)
    ih = F.greatest(F.lit(0.0), F.least(F.col("y1") + F.col("h1"), F.col("y2") + F.col("h2")) - iy0)
    inter = iw * ih
    union = F.col("w1") * F.col("h1") + F.col("w2") * F.col("h2") - inter
    j = j.where(
        (F.col("key_lvl") == F.greatest("lvl1", "lvl2"))
        & (F.col("cx") == F.floor(ix0 / F.col("cell")))
        & (F.col("cy") == F.floor(iy0 / F.col("cell")))
    ).withColumn("iou", inter / union)
    return j.where(F.col("iou") >= threshold).select(
        "image_id", F.col("region1").alias("region_a"), F.col("region2").alias("region_b"), "iou"
    )


def attach_image_bytes(pages: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """Each page's image file content, found by ``root + image.path`` in a file listing.

    ``files`` has the shape of Spark's ``binaryFile`` source (``path``,
    ``content``). Pages with a null or empty path or no file drop out.
    """
    p = (
        distinct_pages(pages)
        .select(F.col("id").alias("image_id"), F.col("image.path").alias("image_path"))
        .where(F.col("image_path").isNotNull() & (F.col("image_path") != ""))
        .withColumn("path", F.concat(F.lit(root), F.col("image_path")))
    )
    return p.join(files.select("path", "content"), "path").select(
        "image_id", "image_path", F.col("content").alias("bytes")
    )
