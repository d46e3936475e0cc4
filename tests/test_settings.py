"""Results do not depend on ANSI mode or the session time zone."""

import pytest

from pagelens.plans import catalog

from compare import bag

NAMES = ["daily_ocr_runs", "gate_page_images", "text_snippets", "top_k_pages", "layout_category_stats", "precision_histogram"]


@pytest.mark.parametrize("name", NAMES)
def test_same_rows_without_ansi_and_in_another_zone(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    want = bag(getattr(catalog, name)(spark, folder).collect())
    before = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.session.timeZone")}
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        got = bag(getattr(catalog, name)(spark, folder).collect())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert got == want
