"""Jobs that go on after a stop, and streamed work spread over tasks. All rows are made up for the tests."""

import os

import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

import doubles
from pagelens.plans.jobs import resume_ocr
from pagelens.streaming import upserts as U

cloudpickle.register_pickle_by_value(doubles)


def pages(spark, ids):
    rows = [(f"p{i}", (bytearray(b"400 400\nprinted words of a page %d" % i), None)) for i in ids]
    return spark.createDataFrame(rows, "id string, image struct<bytes:binary,path:string>")


@pytest.mark.parametrize("left", ["nothing", "empty folder", "some pages"])
def test_ocr_resumes_after_any_stop(spark, scratch, left):
    out = f"{scratch}/ocr"
    if left == "empty folder":
        os.makedirs(f"{out}/_temporary/0")
    if left == "some pages":
        resume_ocr(pages(spark, range(5)), out, doubles.Decoder(), doubles.Recognizer, batches=1)
    run = resume_ocr(pages(spark, range(12)), out, doubles.Decoder(), doubles.Recognizer, batches=3)
    assert run.counts == {"added": 7 if left == "some pages" else 12}
    assert {r.doc_id: r.text_ocr for r in run.frame.collect()} == {f"p{i}": f"printed words of a page {i}" for i in range(12)}
    assert run.frame.count() == 12


def test_streamed_pages_are_processed_in_many_tasks(spark, scratch):
    source = pages(spark, range(200))
    source.coalesce(1).write.parquet(f"{scratch}/in")
    stream = U.stream_source(spark, f"{scratch}/in", source.schema)
    work = lambda batch: batch.select("id", F.spark_partition_id().alias("task"))
    U.append_new_pages(stream, f"{scratch}/out", f"{scratch}/checkpoint", work, state_partitions=1).awaitTermination()
    done = U.read_appended(spark, f"{scratch}/out")
    assert done.count() == 200 and done.select("task").distinct().count() == spark.sparkContext.defaultParallelism
