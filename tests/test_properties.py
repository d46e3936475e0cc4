"""Property checks over generated inputs (a few examples each: every example is a Spark job)."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

import doubles
from pagelens.operators import evaluation as E
from pagelens.operators import inference as INF
from pagelens.operators import layout as L
from pagelens.operators import retrieval as R

cloudpickle.register_pickle_by_value(doubles)

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

small = st.floats(min_value=-1, max_value=1, allow_nan=False, width=32)
vector = st.one_of(st.none(), st.lists(small, min_size=0, max_size=5))
ids = st.sampled_from([f"x{i}" for i in range(12)])


@SETTINGS
@given(
    qs=st.lists(st.tuples(ids, vector), min_size=1, max_size=8),
    ps=st.lists(st.tuples(ids, vector), min_size=1, max_size=25),
    k=st.integers(min_value=1, max_value=6),
    parts=st.integers(min_value=1, max_value=4),
    judged=st.lists(st.tuples(ids, ids, st.one_of(st.none(), st.integers(0, 2))), max_size=20),
)
def test_ranking_laws(spark, qs, ps, k, parts, judged):
    qdf = spark.createDataFrame(qs, "query_id string, embedding array<float>")
    pdf = spark.createDataFrame(ps, "doc_id string, embedding array<float>")
    top = R.top_k_pages(qdf, pdf, k).collect()
    again = R.top_k_pages(qdf, pdf.repartition(parts), k).collect()
    assert sorted(map(tuple, top)) == sorted(map(tuple, again))
    by_q = {}
    for r in top:
        by_q.setdefault(r.query_id, []).append(r)
    n_docs = len({d for d, _ in ps})
    for rows in by_q.values():
        ranks = sorted(r["rank"] for r in rows)
        assert ranks == list(range(1, len(ranks) + 1)) and len(ranks) <= min(k, n_docs)
        assert len({r.doc_id for r in rows}) == len(rows)
        ordered = sorted(rows, key=lambda r: r["rank"])
        assert all((a.similarity, b.doc_id) >= (b.similarity, a.doc_id) for a, b in zip(ordered, ordered[1:]))
    jdf = spark.createDataFrame(judged, "query_id string, corpus_id string, score int")
    res = spark.createDataFrame(top, "query_id string, doc_id string, similarity float, rank int")
    for m in E.precision_at_k(E.judge_results(res, jdf), k).collect():
        assert 0.0 <= m[f"precision_at_{k}"] <= 1.0


@SETTINGS
@given(cats=st.lists(st.lists(st.one_of(st.none(), st.integers(0, 6)), max_size=6), min_size=1, max_size=10))
def test_shares_sum_to_one(spark, cats):
    rows = [(i, ("p", None), [([0.0, 0.0, 1.0, 1.0], c, 1.0, 0) for c in cs]) for i, cs in enumerate(cats)]
    pages = spark.createDataFrame(
        rows,
        "id bigint, image struct<path:string,bytes:binary>, annotations array<struct<bbox:array<double>,category_id:int,area:double,iscrowd:int>>",
    )
    shares = L.category_shares(L.flatten_regions(pages)).collect()
    if any(cats):
        assert math.isclose(sum(r.ratio for r in shares), 1.0, rel_tol=1e-9)
        assert sum(r.num_regions for r in shares) == sum(len(c) for c in cats)
    else:
        assert shares == []


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(0, 1)), min_size=0, max_size=30))
def test_histogram_counts_every_number(spark, values):
    df = spark.createDataFrame([(f"q{i}", v) for i, v in enumerate(values)], "query_id string, precision_at_10 double")
    bins = E.precision_histogram(df).collect()
    numbers = [v for v in values if v is not None and not math.isnan(v)]
    assert sum(b["count"] for b in bins) == len(numbers)
    assert len(bins) == (20 if numbers else 0)


payload = st.one_of(
    st.none(),
    st.just(b""),
    st.binary(max_size=12),
    st.builds(
        lambda w, h, lines: f"{w} {h}\n".encode() + "\n".join(lines).encode(),
        st.integers(1, 2500),
        st.integers(1, 2500),
        st.lists(st.text(alphabet="ab \t", max_size=12), max_size=4),
    ),
)


@SETTINGS
@given(pages=st.lists(st.tuples(ids, payload), min_size=1, max_size=15), batch=st.integers(1, 5))
def test_ocr_one_row_per_page(spark, pages, batch):
    rows = [(i, (b, None), "d", 1) for i, b in pages]
    df = spark.createDataFrame(rows, "id string, image struct<bytes:binary,path:string>, doc_name string, page_number int")
    first = {}
    for i, b in pages:
        first.setdefault(i, b)
    # Copies share an id only when identical, as the tables promise.
    df = spark.createDataFrame([(i, (b, None), "d", 1) for i, b in first.items()], df.schema)
    out = INF.ocr_pages(df, doubles.Decoder(), doubles.recognizer_factory(), batch).collect()
    assert len(out) == len(first) == len({r.doc_id for r in out})
    for r in out:
        assert len(r.text_ocr) == 0 or 10 <= len(r.text_ocr) <= 800
        assert (r.text_ocr == "") == (r.reason is not None)
