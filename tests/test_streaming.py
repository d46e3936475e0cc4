"""Streams over several files, with a stop and restart, end equal to the batch result."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from pagelens.operators import evaluation as E
from pagelens.operators import ocr as O
from pagelens.plans import catalog
from pagelens.streaming import upserts as U

from compare import bag


def _split(src, dst, parts):
    """Write a table as ``parts`` files in its row order, as rows would arrive."""
    os.makedirs(dst, exist_ok=True)
    t = pq.read_table(src)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{dst}/part-{i:03d}.parquet")


def _run_in_two_goes(spark, src, dst, schema, start, parts=6):
    """Stream the first half of the files, stop, add the rest, restart from the checkpoint."""
    os.makedirs(dst, exist_ok=True)
    t = pq.read_table(src)
    step = -(-t.num_rows // parts)
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), f"{dst}/part-{i:03d}.parquet")
        if i == parts // 2:
            start(U.stream_source(spark, dst, schema, max_files=1)).awaitTermination()
    start(U.stream_source(spark, dst, schema, max_files=1)).awaitTermination()


def test_judgement_upserts(spark, sf001, scratch):
    src = f"{sf001}/judgements.parquet"
    schema = spark.read.parquet(src).schema
    _run_in_two_goes(spark, src, f"{scratch}/in", schema, lambda s: U.upsert_judgements(s, f"{scratch}/t", f"{scratch}/c"))
    got = U.read_judgement_table(spark, f"{scratch}/t")
    want = E.dedupe_judgements(spark.read.parquet(src))
    assert bag(got.collect(), ["query_id", "doc_id", "score"]) == bag(want.collect(), ["query_id", "doc_id", "score"])


def test_latest_runs_and_counts(spark, sf001, scratch):
    src = f"{sf001}/ocr_runs.parquet"
    schema = spark.read.parquet(src).schema
    _run_in_two_goes(spark, src, f"{scratch}/in", schema, lambda s: U.upsert_latest_runs(s, f"{scratch}/t", f"{scratch}/c"))
    cols = ["doc_id", "run_at", "engine", "text_ocr"]
    got = U.read_latest_runs(spark, f"{scratch}/t")
    want = O.latest_runs(spark.read.parquet(src))
    assert bag(got.collect(), cols) == bag(want.collect(), cols)
    counts = {r.status: r.pages for r in U.read_quality_counts(spark, f"{scratch}/t").collect()}
    assert counts == {r.status: r.pages for r in O.quality_counts(spark.read.parquet(src)).collect()}


def test_each_key_processed_once(spark, sf001, scratch):
    src = f"{sf001}/search_queries.parquet"
    schema = spark.read.parquet(src).schema
    # Every file carries the whole table again, so each id arrives several times.
    os.makedirs(f"{scratch}/in", exist_ok=True)
    for i in range(3):
        pq.write_table(pq.read_table(src), f"{scratch}/in/part-{i}.parquet")

    def process(batch):
        return batch.select("id", F.length("text").alias("n"))

    U.append_new_pages(U.stream_source(spark, f"{scratch}/in", schema, 1), f"{scratch}/t", f"{scratch}/c", process).awaitTermination()
    got = U.read_appended(spark, f"{scratch}/t")
    assert got.count() == got.select("id").distinct().count() == spark.read.parquet(src).select("id").distinct().count()


def test_daily_runs_stream_keeps_late_rows(spark, sf001, scratch):
    src = f"{sf001}/ocr_runs.parquet"
    schema = spark.read.parquet(src).schema
    _run_in_two_goes(spark, src, f"{scratch}/in", schema, lambda s: U.distinct_runs_stream(s, f"{scratch}/t", f"{scratch}/c"))
    cols = ["day", "runs", "pages", "errors", "empty"]
    got = U.read_daily_runs(spark, f"{scratch}/t")
    want = O.daily_runs(spark.read.parquet(src))
    assert bag(got.collect(), cols) == bag(want.collect(), cols)


def test_tracked_quality_counts_follow_reruns(spark, sf001, scratch):
    src = f"{sf001}/ocr_runs.parquet"
    schema = spark.read.parquet(src).schema
    _run_in_two_goes(spark, src, f"{scratch}/in", schema, lambda s: U.track_quality_counts(s, f"{scratch}/t", f"{scratch}/c"))
    got = {r.status: r.pages for r in U.read_tracked_counts(spark, f"{scratch}/t").collect()}
    assert got == {r.status: r.pages for r in O.quality_counts(spark.read.parquet(src)).collect()}


def test_statuses_are_tracked_without_a_python_call_per_page(spark, sf001, scratch):
    runs = U.stream_source(spark, f"{sf001}/[o]cr_runs.parquet", spark.read.parquet(f"{sf001}/ocr_runs.parquet").schema)
    query = U.track_quality_counts(runs, f"{scratch}/t", f"{scratch}/c")
    query.awaitTermination()
    assert query.recentProgress[0].stateOperators[0].operatorName == "stateStoreSave"


def test_many_small_files_share_a_batch_and_large_states_are_split(spark, sf001, scratch):
    _split(f"{sf001}/ocr_runs.parquet", f"{scratch}/in/ocr_runs.parquet", 6)
    U.distinct_runs_stream(catalog._stream(spark, f"{scratch}/in", "ocr_runs"), f"{scratch}/t", f"{scratch}/c").awaitTermination()
    assert len([f for f in os.listdir(f"{scratch}/t") if f.startswith("batch_id=")]) == 1
    assert [U.state_partitions_for(n) for n in (5_000, 450_000, 2_700_000)] == [1, 5, 27]
