"""Streaming upserts into per-key tables.

Each stream keeps its running state in Spark's state store (checkpointed
under the caller's checkpoint folder) and, per micro-batch, writes the rows
whose value changed into ``<table>/batch_id=<n>`` through ``foreachBatch``.
A replayed batch overwrites its own folder, so a restart neither loses nor
double-applies a batch. Reading a table takes, per key, the row of the
highest batch that touched it; because every merge rule here is a maximum,
that equals merging the changes in any order.

No watermark is set: a late row is never dropped, however late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pagelens.functions import text as T
from pagelens.operators import ocr as O
from pagelens.operators.common import fixed_rows

BATCH_COL = "batch_id"


def _batch_writer(path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")

    return write


def _start(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    mode: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a foreachBatch stream.

    ``state_partitions`` fixes how many partitions the stream's state is
    kept in; it is recorded in the checkpoint when the stream first starts,
    so it should follow the expected state size, not the batch size.
    """
    w = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(
        _batch_writer(table, transform)
    )
    w = w.trigger(availableNow=True) if available_now else w
    return _with_state_partitions(stream.sparkSession, state_partitions, w.start)


def _with_state_partitions(spark: SparkSession, n: int | None, start: Callable[[], StreamingQuery]) -> StreamingQuery:
    if n is None:
        return start()
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        return start()
    finally:
        spark.conf.set(key, before)


def state_partitions_for(rows: int, rows_per_partition: int = 100_000, most: int | None = None) -> int:
    """A state partition count for a stream expected to hold about ``rows`` keys."""
    n = max(1, -(-rows // rows_per_partition))
    return min(n, most) if most else n


def stream_source(
    spark: SparkSession, path: str, schema, max_files: int | None = None, base_path: str | None = None, max_bytes: int | None = None
) -> DataFrame:
    """Parquet files read as a stream, at most ``max_files`` new files or about ``max_bytes`` per micro-batch.

    ``path`` is a folder or a glob; ``base_path`` names the folder a glob or
    file lives in.
    """
    r = spark.readStream.schema(schema)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        r = r.option("maxBytesPerTrigger", max_bytes)
    if base_path:
        r = r.option("basePath", base_path)
    return r.parquet(path)


def upsert_judgements(stream: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep one row per ``(query_id, doc_id)`` with the highest score seen (null if only nulls)."""
    agg = stream.groupBy("query_id", F.col("corpus_id").alias("doc_id")).agg(F.max("score").alias("score"))
    return _start(agg, table, checkpoint, "update", **kw)


def read_judgement_table(spark: SparkSession, table: str) -> DataFrame:
    """Current judgement table: the highest score per pair over all applied batches."""
    return spark.read.parquet(table).groupBy("query_id", "doc_id").agg(F.max("score").alias("score"))


def upsert_latest_runs(stream: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep each page's latest OCR run; an older run arriving late never replaces a newer one."""
    agg = stream.groupBy("doc_id").agg(F.max(F.struct("run_at", "engine", "text_ocr")).alias("r"))
    flat = agg.select("doc_id", "r.run_at", "r.engine", "r.text_ocr")
    return _start(flat, table, checkpoint, "update", **kw)


def read_latest_runs(spark: SparkSession, table: str) -> DataFrame:
    """Current per-page latest-run table."""
    return O.latest_runs(spark.read.parquet(table).drop(BATCH_COL))


def read_quality_counts(spark: SparkSession, table: str) -> DataFrame:
    """OK / Empty / Error page counts of the current latest-run table, always three rows."""
    return O.quality_counts(read_latest_runs(spark, table))


def append_new_pages(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    process: Callable[[DataFrame], DataFrame],
    key: str = "id",
    **kw,
) -> StreamingQuery:
    """Process each key once: a stateful dedupe drops keys seen in earlier batches.

    ``process`` turns a micro-batch of new rows into output rows (an OCR or
    retrieval stage); its output is written per batch. The rows are dealt to
    as many tasks as the session runs at once, however few partitions hold
    the stream's state.
    """
    tasks = stream.sparkSession.sparkContext.defaultParallelism
    fresh = stream.dropDuplicates([key])
    return _start(fresh, table, checkpoint, "append", transform=lambda batch: process(batch.repartition(tasks, key)), **kw)


def read_appended(spark: SparkSession, table: str) -> DataFrame:
    """All rows written by an append stream."""
    return spark.read.parquet(table).drop(BATCH_COL)


def top_k_for_new_queries(
    stream: DataFrame,
    pages: DataFrame,
    table: str,
    checkpoint: str,
    k: int = 10,
    available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Answer each query arriving on a stream with its exact top ``k`` pages from a fixed page table.

    Identical vector rows are dropped by a stateful dedupe. Each micro-batch
    logs its new vectors under ``<table>/vectors`` and answers the query ids it
    touched over every vector seen for them so far, so a query whose id
    arrives again with another vector is answered anew and its earlier rows
    are superseded; a plain repeat gives no second set of rows.
    """
    from pagelens.operators.retrieval import top_k_pages

    vectors, results = f"{table}/vectors", f"{table}/results"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.select("query_id", "embedding").write.mode("overwrite").parquet(f"{vectors}/{BATCH_COL}={batch_id}")
        seen = spark.read.parquet(vectors).where(F.col(BATCH_COL) <= batch_id)
        touched = seen.where(F.col(BATCH_COL) == batch_id).select("query_id").distinct()
        mine = seen.join(touched, "query_id", "left_semi").select("query_id", "embedding")
        top_k_pages(mine, pages, k).write.mode("overwrite").parquet(f"{results}/{BATCH_COL}={batch_id}")

    fresh = stream.dropDuplicates(["query_id", "embedding"])
    w = fresh.writeStream.outputMode("append").option("checkpointLocation", checkpoint).foreachBatch(write)
    w = w.trigger(availableNow=True) if available_now else w
    return _with_state_partitions(stream.sparkSession, state_partitions, w.start)


def read_top_k_answers(spark: SparkSession, table: str) -> DataFrame:
    """Current answers: for each query, the rows of the latest batch that answered it."""
    r = spark.read.parquet(f"{table}/results")
    last = r.groupBy("query_id").agg(F.max(BATCH_COL).alias(BATCH_COL))
    return r.join(last, ["query_id", BATCH_COL]).drop(BATCH_COL)


def distinct_runs_stream(stream: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Append every distinct ``(doc_id, run_at)`` run once, for day-level reports."""
    fresh = stream.dropDuplicates(["doc_id", "run_at"])
    return _start(fresh, table, checkpoint, "append", **kw)


def track_quality_counts(stream: DataFrame, table: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep OK / Empty / Error page counts current as runs arrive, in any order.

    The stream's state holds each page's latest run time and its status; a newer
    run replaces them, an older late run changes nothing. Only the status
    travels to the state, not the text.
    """
    slim = stream.select("doc_id", "run_at", T.ocr_status("text_ocr").alias("status"))
    latest = slim.groupBy("doc_id").agg(F.max(F.struct("run_at", "status")).alias("r"))
    return _start(latest.select("doc_id", "r.run_at", "r.status"), table, checkpoint, "update", **kw)


def read_tracked_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current OK / Empty / Error page counts, each page under its latest run only, always three rows."""
    pages = spark.read.parquet(table).groupBy("doc_id").agg(F.max(F.struct("run_at", "status"))["status"].alias("status"))
    counts = pages.agg(*[F.count_if(F.col("status") == s).alias(s) for s in O.STATUSES])
    return fixed_rows(counts, O.STATUSES, "status", "pages")


def read_daily_runs(spark: SparkSession, table: str) -> DataFrame:
    """Day-level OCR counts over every distinct run a stream has appended, late rows included."""
    return O.daily_runs(read_appended(spark, table))


__all__ = [
    "state_partitions_for",
    "track_quality_counts",
    "read_tracked_counts",
    "read_daily_runs",
    "stream_source",
    "upsert_judgements",
    "read_judgement_table",
    "upsert_latest_runs",
    "read_latest_runs",
    "read_quality_counts",
    "append_new_pages",
    "read_appended",
    "top_k_for_new_queries",
    "read_top_k_answers",
    "distinct_runs_stream",
]
