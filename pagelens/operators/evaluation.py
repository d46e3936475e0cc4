"""Relevance evaluation of ranked results against judgements."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pagelens.functions import text as T
from pagelens.operators.common import require_columns, scalar_join

HISTOGRAM_BINS = 20


def positive_judgements(raw: DataFrame, min_score: int = 0) -> DataFrame:
    """Judgements scoring above ``min_score``, with ``corpus_id`` renamed ``doc_id``; repeats kept."""
    require_columns(raw, ["query_id", "corpus_id", "score"], "judgements")
    return raw.where(F.col("score") > min_score).select(
        "query_id", F.col("corpus_id").alias("doc_id"), "score"
    )


def dedupe_judgements(raw: DataFrame) -> DataFrame:
    """One row per ``(query_id, doc_id)`` with the highest non-null score."""
    require_columns(raw, ["query_id", "corpus_id", "score"], "judgements")
    return raw.groupBy("query_id", F.col("corpus_id").alias("doc_id")).agg(F.max("score").alias("score"))


def relevant_pairs(raw: DataFrame) -> DataFrame:
    """Deduplicated pairs whose highest score is above 0, with that score."""
    return dedupe_judgements(raw).where(F.col("score") > 0)


def judge_results(results: DataFrame, raw_judgements: DataFrame) -> DataFrame:
    """Mark each ranked hit relevant (1) or not (0); unjudged hits are kept with a null score."""
    rel = relevant_pairs(raw_judgements)
    return results.join(rel, ["query_id", "doc_id"], "left").select(
        "query_id",
        "doc_id",
        "similarity",
        "rank",
        "score",
        F.when(F.col("score").isNotNull(), 1).otherwise(0).alias("is_relevant"),
    )


def precision_at_k(judged: DataFrame, k: int = 10) -> DataFrame:
    """Relevant hits over ``least(hits, k)`` per query with at least one hit."""
    return (
        judged.where(F.col("rank") <= k)
        .groupBy("query_id")
        .agg(F.sum("is_relevant").cast("bigint").alias("relevant_retrieved"), F.count("*").alias("k_retrieved"))
        .withColumn(
            f"precision_at_{k}",
            F.col("relevant_retrieved").cast("double") / F.least(F.col("k_retrieved"), F.lit(k)).cast("double"),
        )
    )


def mean_precision(metrics: DataFrame, col: str = "precision_at_10") -> DataFrame:
    """Unweighted mean over queries of the values that are numbers; null when none."""
    v = T.to_number(F.col(col))
    return metrics.select(v.alias("v")).agg(
        F.count("v").alias("queries"), F.avg("v").alias(f"mean_{col}")
    )


def recall_at_k(results: DataFrame, raw_judgements: DataFrame, k: int = 10) -> DataFrame:
    """Share of each query's relevant pages found in its top ``k``."""
    rel = relevant_pairs(raw_judgements).select("query_id", "doc_id")
    hits = results.where(F.col("rank") <= k).select("query_id", "doc_id", F.lit(1).alias("hit"))
    j = rel.join(hits, ["query_id", "doc_id"], "left")
    return (
        j.groupBy("query_id")
        .agg(F.count("*").alias("relevant_total"), F.count("hit").alias("relevant_retrieved"))
        .withColumn(f"recall_at_{k}", F.col("relevant_retrieved") / F.col("relevant_total"))
    )


def reciprocal_rank(judged: DataFrame, k: int = 10) -> DataFrame:
    """Reciprocal of the first relevant rank within ``k`` (0.0 when none)."""
    first = (
        judged.where(F.col("rank") <= k)
        .groupBy("query_id")
        .agg(F.min(F.when(F.col("is_relevant") == 1, F.col("rank"))).cast("int").alias("first_relevant_rank"))
    )
    return first.withColumn(
        "reciprocal_rank",
        F.coalesce(F.lit(1.0) / F.col("first_relevant_rank").cast("double"), F.lit(0.0)),
    )


def ndcg_at_k(results: DataFrame, raw_judgements: DataFrame, k: int = 10) -> DataFrame:
    """Graded nDCG@k with gain ``2^score - 1`` for positive scores.

    The ideal ranking takes each query's best ``k`` positive gains, pages
    absent from the corpus included; a per-query top ``k`` window plans as a
    group limit, so no query's judgements are sorted whole.
    """
    rel = relevant_pairs(raw_judgements)
    gain = F.pow(F.lit(2.0), F.col("score").cast("double")) - 1.0
    hits = results.where(F.col("rank") <= k).join(rel, ["query_id", "doc_id"], "left")
    dcg = hits.groupBy("query_id").agg(
        F.sum(F.coalesce(gain, F.lit(0.0)) / F.log2(F.col("rank") + 1.0)).alias("dcg")
    )
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("doc_id"))
    ideal = (
        rel.withColumn("pos", F.row_number().over(w))
        .where(F.col("pos") <= k)
        .groupBy("query_id")
        .agg(F.sum(gain / F.log2(F.col("pos") + 1.0)).alias("idcg"))
    )
    return (
        dcg.join(ideal, "query_id")
        .where(F.col("idcg") > 0)
        .select("query_id", "dcg", "idcg", (F.col("dcg") / F.col("idcg")).alias(f"ndcg_at_{k}"))
    )


def precision_histogram(metrics: DataFrame, col: str = "precision_at_10", bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins over the observed range, empty bins included.

    Edges are ``lo + i * w``; a value's bin is the number of inner edges at or
    below it, so the maximum falls in the last bin. A constant column spans
    value +- 0.5. No values give no rows.
    """
    v = metrics.select(T.to_number(F.col(col)).alias("v")).where(F.col("v").isNotNull())
    rng = v.agg(F.min("v").alias("mn"), F.max("v").alias("mx"), F.count("*").alias("n"))
    rng = rng.where(F.col("n") > 0).select(
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).select("lo", ((F.col("hi") - F.col("lo")) / F.lit(float(bins))).alias("w"))
    edges = F.transform(F.sequence(F.lit(1), F.lit(bins - 1)), lambda i: F.col("lo") + i * F.col("w"))
    rng = rng.withColumn("edges", edges)
    binned = scalar_join(v, rng)
    counted = binned.select(
        F.size(F.filter("edges", lambda e: e <= F.col("v"))).alias("bin")
    ).groupBy("bin").agg(F.count("*").alias("count"))
    grid = rng.select(
        "lo", "w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")
    ).select(
        "bin",
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lo"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("hi"),
    )
    return grid.join(counted, "bin", "left").select(
        F.col("bin").cast("int").alias("bin"), "lo", "hi", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def compare_precision(metrics: dict[str, DataFrame], k: int = 10, draws: int = 20_000) -> DataFrame:
    """Difference in mean Precision@k of every two searches over the same queries, with a 95% confidence interval.

    ``metrics`` maps each search to its ``query_id, precision_at_<k>``; queries
    that both searches answered count. ``low`` and ``high`` are percentiles of the
    difference when as many queries are drawn again with replacement. Precisions
    are fractions of at most ``k`` hits, so there are few distinct pairs of them:
    one aggregation counts these, and the draws are made from the counts.
    """
    value = f"precision_at_{k}"
    pairs = list(combinations(metrics, 2))
    counted = None
    for a, b in pairs:
        one, other = metrics[a].select("query_id", F.col(value).alias("a")), metrics[b].select("query_id", F.col(value).alias("b"))
        both = one.join(other, "query_id").where("a is not null and b is not null").select(F.lit(a).alias("method_a"), F.lit(b).alias("method_b"), "a", "b")
        counted = both if counted is None else counted.unionByName(both)
    found = counted.groupBy("method_a", "method_b", "a", "b").count().collect()
    rows = []
    for pair in pairs:
        seen = np.array(sorted((r.a, r.b, r["count"]) for r in found if (r.method_a, r.method_b) == pair)).reshape(-1, 3)
        n = int(seen[:, 2].sum())
        if not n:
            rows.append((*pair, 0, *[None] * 5))
            continue
        share, difference = seen[:, 2] / n, seen[:, 1] - seen[:, 0]
        rng = np.random.default_rng(1)
        drawn = np.sort(np.concatenate([rng.multinomial(n, share, 500) @ difference / n for _ in range(-(-draws // 500))]).round(12))
        tail = -(-len(drawn) // 40)  # 2.5%
        means = [float(share @ seen[:, i]) for i in (0, 1)]
        rows.append((*pair, n, *means, means[1] - means[0], float(drawn[tail - 1]), float(drawn[-tail])))
    schema = "method_a string, method_b string, queries bigint, mean_a double, mean_b double, difference double, low double, high double"
    return next(iter(metrics.values())).sparkSession.createDataFrame(rows, schema)
