"""Jobs: schema report, layout job, bundle export and load, image embedding."""

import os
import shutil

import numpy as np
import pytest
from pyspark import cloudpickle

import doubles
from pagelens.operators import inference as INF
from pagelens.plans import jobs as J
from pagelens.sources import tables as S

cloudpickle.register_pickle_by_value(doubles)


def test_describe_layout_schema(spark, sf001):
    df = S.describe_table(spark.read.parquet(f"{sf001}/layout_pages.parquet"))
    got = {r.path: r.type for r in df.collect()}
    assert got["image"] == "struct<path:string,bytes:binary>"
    assert got["image.path"] == "string"
    assert got["annotations.bbox"] == "array<double>"
    assert got["annotations.category_id"] == "int"
    assert got["annotations"].startswith("array<struct<bbox:array<double>")


def test_layout_job_writes_three_tables(spark, sf001, scratch):
    run = J.layout_job(spark, f"{sf001}/layout_pages.parquet", scratch)
    for t in ("regions", "category_stats", "category_shares"):
        assert spark.read.parquet(f"{scratch}/{t}").count() > 0
    assert run.counts["regions"] == spark.read.parquet(f"{scratch}/regions").count()
    assert sum(r.ratio for r in spark.read.parquet(f"{scratch}/category_shares").collect()) == pytest.approx(1.0)


def _bundle(spark, sf001, out):
    from pagelens.operators import evaluation as E
    from pagelens.operators import retrieval as R

    res = R.top_k_pages(spark.read.parquet(f"{sf001}/query_vectors.parquet"), spark.read.parquet(f"{sf001}/page_vectors.parquet"))
    met = E.precision_at_k(E.judge_results(res, spark.read.parquet(f"{sf001}/judgements.parquet")))
    return J.export_bundle(
        res, met, spark.read.parquet(f"{sf001}/ocr_runs.parquet"), spark.read.parquet(f"{sf001}/search_queries.parquet"), out, n=15
    )


def test_bundle_round_trip_and_missing_parts(spark, sf001, scratch):
    out = f"{scratch}/bundle"
    run = _bundle(spark, sf001, out)
    assert run.counts["results"] == 15
    parts = J.load_bundle(spark, out)
    assert parts["results"].count() == 15
    status = {r.part: (r.present, r.rows) for r in J.bundle_status(spark, out).collect()}
    assert all(p for p, _ in status.values())
    shutil.rmtree(f"{out}/ocr")
    shutil.rmtree(f"{out}/metrics")
    with pytest.raises(FileNotFoundError, match="ocr, metrics"):
        J.load_bundle(spark, out)
    status = {r.part: (r.present, r.rows) for r in J.bundle_status(spark, out).collect()}
    assert status["ocr"] == (False, None) and status["queries"][0]


def test_image_vectors_one_per_page_and_category(spark, scratch):
    # Made-up layout pages and image files for the test.
    pages = spark.createDataFrame(
        [
            (1, ("a.png", None), [([0.0, 0.0, 1.0, 1.0], 1, 1.0, 0), ([0.0, 0.0, 1.0, 1.0], 2, 1.0, 0)]),
            (1, ("a.png", None), [([0.0, 0.0, 1.0, 1.0], 1, 1.0, 0), ([0.0, 0.0, 1.0, 1.0], 2, 1.0, 0)]),
            (2, ("missing.png", None), [([0.0, 0.0, 1.0, 1.0], 1, 1.0, 0)]),
            (3, ("", None), [([0.0, 0.0, 1.0, 1.0], 1, 1.0, 0)]),
            (4, ("bad.png", None), [([0.0, 0.0, 1.0, 1.0], 3, 1.0, 0)]),
        ],
        "id bigint, image struct<path:string,bytes:binary>, annotations array<struct<bbox:array<double>,category_id:int,area:double,iscrowd:int>>",
    )
    files = spark.createDataFrame(
        [("file:/r/a.png", b"640 480\nx\ny"), ("file:/r/bad.png", b"corrupt"), ("file:/r/unused.png", b"1 1\n")],
        "path string, content binary",
    )
    vecs, rejects = INF.embed_page_images(pages, files, "file:/r/", doubles.Decoder(), doubles.pixel_factory, stage_path=f"{scratch}/enc")
    got = {(r.image_id, r.category_id): r.image_embedding for r in vecs.collect()}
    assert got == {("1", 1): [640.0, 480.0, 2.0], ("1", 2): [640.0, 480.0, 2.0]}
    why = {r.image_id: r.reason for r in rejects.collect()}
    assert why == {2: "no_file", 3: "no_path", 4: "undecodable"}
    assert spark.read.parquet(f"{scratch}/enc").count() == 3
    assert np.isfinite(list(got.values())[0]).all()
    assert os.path.isdir(f"{scratch}/enc")


def test_write_table_replaces_and_honours_file_count(spark, sf001, scratch):
    import glob

    from pagelens.operators import layout as L

    regions = L.flatten_regions(spark.read.parquet(f"{sf001}/layout_pages.parquet"))
    S.write_table(regions.limit(5), f"{scratch}/r")
    S.write_table(regions, f"{scratch}/r", files=3)
    assert len(glob.glob(f"{scratch}/r/*.parquet")) == 3
    back = spark.read.parquet(f"{scratch}/r")
    assert back.schema == regions.schema
    assert back.exceptAll(regions).count() == 0 and regions.exceptAll(back).count() == 0


def test_read_table_folder_and_glob(spark, sf001, scratch):
    j = spark.read.parquet(f"{sf001}/judgements.parquet")
    j.repartition(2).write.parquet(f"{scratch}/j")
    assert S.read_table(spark, f"{scratch}/j").count() == j.count()
    assert S.read_table(spark, f"{scratch}/j/*.parquet").count() == j.count()
    assert S.read_table(spark, [f"{sf001}/judgements.parquet", f"{sf001}/judgements.parquet"]).count() == 2 * j.count()
    with pytest.raises(RuntimeError, match="cannot read source"):
        S.read_source(spark, f"{scratch}/missing")
