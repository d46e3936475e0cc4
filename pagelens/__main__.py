"""Command line: run the batch jobs or any catalog query.

    python -m pagelens layout SOURCE OUT_DIR
    python -m pagelens retrieve QUERY_VECTORS PAGE_VECTORS JUDGEMENTS OUT_DIR [--k 10]
    python -m pagelens export RESULTS METRICS OCR_RUNS QUERIES OUT_DIR [--n 1000]
    python -m pagelens query NAME TABLES_DIR [--out PATH] [--show 20]

Paths may be anything Spark reads (local, HDFS, object stores). Without a
cluster session the jobs run locally.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from pagelens.plans import catalog, jobs
from pagelens.sources import tables as S


def _session() -> SparkSession:
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    from pagelens.session import local_session

    return local_session()


def _queries() -> dict:
    def runnable(fn) -> bool:
        required = [p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
        return len(required) == 2

    return {
        name: fn
        for name, fn in inspect.getmembers(catalog, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == catalog.__name__ and name != "table" and runnable(fn)
    }


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="pagelens", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="cmd", required=True)
    lay = sub.add_parser("layout", help="flatten layout pages and write region, stats and shares tables")
    lay.add_argument("source")
    lay.add_argument("out")
    ret = sub.add_parser("retrieve", help="exact top k per query, judged, with Precision@k")
    ret.add_argument("query_vectors")
    ret.add_argument("page_vectors")
    ret.add_argument("judgements")
    ret.add_argument("out")
    ret.add_argument("--k", type=int, default=10)
    exp = sub.add_parser("export", help="write the four-part CSV report bundle")
    for a in ("results", "metrics", "ocr_runs", "queries", "out"):
        exp.add_argument(a)
    exp.add_argument("--n", type=int, default=1000)
    q = sub.add_parser("query", help="run one catalog query over a folder of tables")
    q.add_argument("name", choices=sorted(_queries()))
    q.add_argument("tables_dir")
    q.add_argument("--out", help="write the result as Parquet here instead of showing it")
    q.add_argument("--show", type=int, default=20)
    args = p.parse_args(argv)

    spark = _session()
    if args.cmd == "layout":
        run = jobs.layout_job(spark, args.source, args.out)
        run.frame.show(truncate=False)
        print(run.counts)
    elif args.cmd == "retrieve":
        run = jobs.retrieval_job(
            spark.read.parquet(args.query_vectors), spark.read.parquet(args.page_vectors), spark.read.parquet(args.judgements), args.out, args.k
        )
        print(run.counts, run.figures)
    elif args.cmd == "export":
        run = jobs.export_bundle(
            spark.read.parquet(args.results),
            spark.read.parquet(args.metrics),
            spark.read.parquet(args.ocr_runs),
            spark.read.parquet(args.queries),
            args.out,
            args.n,
        )
        print(run.counts)
    else:
        df = _queries()[args.name](spark, args.tables_dir)
        if args.out:
            S.write_table(df, args.out)
        else:
            df.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
