"""Reference SQL (DuckDB dialect) for the catalog queries, used as test oracles.

Each constant computes the same rows as the catalog function of the same
name, over views named after the standard tables. They are written
naively (cross joins, full sorts) on purpose: they state what a query
returns, not how to compute it at scale.
"""

# One Unicode whitespace character, as Python's str.isspace defines it, in RE2 syntax.
WS = r"[\s\pZ\x0b\x1c-\x1f\x85]"
NON_WS = r"[^\s\pZ\x0b\x1c-\x1f\x85]"


def _blank(c: str) -> str:
    return f"coalesce(NOT regexp_matches({c}, '{NON_WS}'), true)"


def _status(c: str) -> str:
    err = f"coalesce(starts_with({c}, 'Error_Load_Model') OR contains({c}, 'Descriptors cannot be created directly'), false)"
    return f"CASE WHEN {err} THEN 'Error' WHEN {_blank(c)} THEN 'Empty' ELSE 'OK' END"


def _trim(c: str) -> str:
    return f"regexp_replace({c}, '^{WS}+|{WS}+$', '', 'g')"


def _clean(c: str) -> str:
    col = f"regexp_replace({_trim(f'coalesce({c}, {chr(39)}{chr(39)})')}, '{WS}+', ' ', 'g')"
    return f"CASE WHEN length({col}) < 10 THEN '' ELSE substring({col}, 1, 800) END"


REGIONS = """regions AS (
  SELECT id AS image_id, image.path AS image_path, a.bbox AS bbox, a.category_id AS category_id,
         a.area AS area, a.iscrowd AS iscrowd
  FROM (SELECT id, image, unnest(annotations) AS a FROM layout_pages WHERE len(annotations) > 0))"""

PAGES = "pages AS (SELECT * FROM layout_pages QUALIFY row_number() OVER (PARTITION BY id) = 1)"

LATEST = """latest AS (
  SELECT doc_id, run_at, engine, text_ocr FROM ocr_runs
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY run_at DESC) = 1)"""

_SCORE = """CASE
      WHEN q.e IS NULL OR p.e IS NULL OR len(q.e) = 0 OR len(p.e) = 0 THEN 0.0::FLOAT
      WHEN list_bool_or(list_transform(range(1, least(len(q.e), len(p.e)) + 1),
                        lambda i: q.e[i] IS NULL OR p.e[i] IS NULL)) THEN NULL
      ELSE (list_sum(list_transform(range(1, least(len(q.e), len(p.e)) + 1),
                     lambda i: q.e[i]::DOUBLE * p.e[i]::DOUBLE)))::FLOAT END"""

SCORES = f"""qv AS (SELECT DISTINCT query_id, embedding AS e FROM query_vectors),
pv AS (SELECT DISTINCT doc_id, embedding AS e FROM page_vectors),
scored AS (
  SELECT q.query_id, p.doc_id, {_SCORE} AS sim FROM qv q CROSS JOIN pv p),
pair_scores AS (
  SELECT query_id, doc_id, max(sim) AS similarity FROM scored
  WHERE sim IS NOT NULL AND NOT isnan(sim) GROUP BY query_id, doc_id)"""

TOP = f"""{SCORES},
top AS (
  SELECT query_id, doc_id, similarity, rank::INTEGER AS rank FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY similarity DESC, doc_id) AS rank
    FROM pair_scores) WHERE rank <= 10)"""

JUDGED = f"""{TOP},
rel AS (
  SELECT query_id, corpus_id AS doc_id, max(score) AS score FROM judgements
  GROUP BY query_id, corpus_id HAVING max(score) > 0),
judged AS (
  SELECT t.query_id, t.doc_id, t.similarity, t.rank, r.score,
         CASE WHEN r.score IS NOT NULL THEN 1 ELSE 0 END AS is_relevant
  FROM top t LEFT JOIN rel r ON t.query_id = r.query_id AND t.doc_id = r.doc_id),
metrics AS (
  SELECT query_id, sum(is_relevant)::BIGINT AS relevant_retrieved, count(*)::BIGINT AS k_retrieved,
         sum(is_relevant)::DOUBLE / least(count(*), 10) AS precision_at_10
  FROM judged GROUP BY query_id)"""

SIZES = """sized AS (
  SELECT doc_id, bytes,
    regexp_extract(hex(bytes), '^((?:3[0-9])+)20((?:3[0-9])+)0A', 1) AS hw,
    regexp_extract(hex(bytes), '^((?:3[0-9])+)20((?:3[0-9])+)0A', 2) AS hh
  FROM (SELECT id AS doc_id, any_value(image.bytes) AS bytes FROM corpus_pages GROUP BY id)),
dims AS (
  SELECT doc_id, bytes,
    CASE WHEN hw <> '' THEN TRY_CAST(decode(unhex(hw)) AS BIGINT) END AS w,
    CASE WHEN hh <> '' THEN TRY_CAST(decode(unhex(hh)) AS BIGINT) END AS h
  FROM sized),
gate AS (
  SELECT doc_id, bytes,
    CASE WHEN w > 0 AND h > 0 AND w <= 2147483647 AND h <= 2147483647 THEN w END::INTEGER AS width,
    CASE WHEN w > 0 AND h > 0 AND w <= 2147483647 AND h <= 2147483647 THEN h END::INTEGER AS height,
    CASE WHEN bytes IS NULL OR octet_length(bytes) = 0 THEN 'no_bytes'
         WHEN NOT (w > 0 AND h > 0 AND w <= 2147483647 AND h <= 2147483647) OR w IS NULL OR h IS NULL THEN 'undecodable'
         WHEN w < 300 OR h < 300 THEN 'too_small' END AS reason
  FROM dims)"""

SQL = {
    "flatten_layout_regions": f"WITH {REGIONS} SELECT * FROM regions",
    "write_table_overwrite": f"WITH {REGIONS} SELECT * FROM regions",
    "layout_category_stats": f"""WITH {REGIONS}
SELECT category_id, count(*)::BIGINT AS num_regions, avg(area) AS avg_area FROM regions
GROUP BY category_id ORDER BY num_regions DESC, category_id NULLS LAST""",
    "layout_category_shares": f"""WITH {REGIONS}, g AS (SELECT category_id, count(*)::BIGINT AS num_regions FROM regions GROUP BY category_id)
SELECT category_id, num_regions, num_regions / (SELECT sum(num_regions) FROM g) AS ratio FROM g
ORDER BY ratio DESC, category_id NULLS LAST""",
    "layout_report": f"""WITH {REGIONS}, g AS (
  SELECT category_id, count(*)::BIGINT AS num_regions, avg(area) AS avg_area FROM regions GROUP BY category_id)
SELECT category_id, num_regions, avg_area, num_regions / (SELECT sum(num_regions) FROM g) AS ratio FROM g
ORDER BY num_regions DESC, category_id NULLS LAST""",
    "layout_page_categories": f"WITH {REGIONS} SELECT DISTINCT image_id, image_path, category_id FROM regions",
    "stage_row_counts": f"""WITH {REGIONS}
SELECT 'pages' AS stage, (SELECT count(*) FROM layout_pages)::BIGINT AS rows
UNION ALL SELECT 'regions', (SELECT count(*) FROM regions)::BIGINT
UNION ALL SELECT 'categories', (SELECT count(*) FROM (SELECT DISTINCT category_id FROM regions))::BIGINT
UNION ALL SELECT 'page_categories', (SELECT count(*) FROM (SELECT DISTINCT image_id, image_path, category_id FROM regions))::BIGINT""",
    "dedupe_layout_pages": f"WITH {PAGES} SELECT id, image, annotations FROM pages",
    "regions_per_page_histogram": f"""WITH {PAGES}
SELECT coalesce(len(annotations), 0)::INTEGER AS regions, count(*)::BIGINT AS pages FROM pages GROUP BY 1""",
    "category_cooccurrence": f"""WITH {PAGES}, pc AS (
  SELECT DISTINCT id, a.category_id AS c FROM (SELECT id, unnest(annotations) AS a FROM pages WHERE len(annotations) > 0)
  WHERE a.category_id IS NOT NULL)
SELECT x.c AS category_a, y.c AS category_b, count(*)::BIGINT AS pages
FROM pc x JOIN pc y ON x.id = y.id AND x.c < y.c GROUP BY 1, 2""",
    "attach_page_image_bytes": f"""WITH {PAGES}
SELECT p.id AS image_id, p.image.path AS image_path, f.content AS bytes
FROM pages p JOIN page_images f ON f.path = 'file:/mnt/layout/' || p.image.path
WHERE p.image.path IS NOT NULL AND p.image.path <> ''""",
    "quarantine_invalid_regions": f"""WITH {REGIONS}, chk AS (
  SELECT r.*, CASE
    WHEN NOT coalesce(len(bbox) = 4 AND list_bool_and(list_transform(bbox, lambda x: x IS NOT NULL AND isfinite(x)))
                      AND bbox[3] > 0 AND bbox[4] > 0, false) THEN 'bad_bbox'
    WHEN r.category_id IS NULL OR r.category_id NOT IN (SELECT category_id FROM layout_categories) THEN 'bad_category'
    WHEN NOT coalesce(area > 0, false) THEN 'bad_area'
    WHEN NOT coalesce(iscrowd IN (0, 1), false) THEN 'bad_iscrowd' END AS reason
  FROM regions r)
SELECT image_id, bbox, category_id, area, iscrowd, reason FROM chk WHERE reason IS NOT NULL""",
    "region_overlap_pairs": f"""WITH {PAGES}, b AS (
  SELECT id AS image_id, (pos)::INTEGER AS region, a.bbox[1] AS x, a.bbox[2] AS y, a.bbox[3] AS w, a.bbox[4] AS h
  FROM (SELECT id, unnest(annotations) AS a, unnest(range(1, len(annotations) + 1)) AS pos FROM pages WHERE len(annotations) > 0)
  WHERE len(a.bbox) = 4 AND list_bool_and(list_transform(a.bbox, lambda v: v IS NOT NULL AND isfinite(v)))
    AND a.bbox[3] > 0 AND a.bbox[4] > 0),
pr AS (
  SELECT p.image_id, p.region AS region_a, q.region AS region_b,
    greatest(0.0, least(p.x + p.w, q.x + q.w) - greatest(p.x, q.x)) * greatest(0.0, least(p.y + p.h, q.y + q.h) - greatest(p.y, q.y)) AS inter,
    p.w * p.h + q.w * q.h AS areas
  FROM b p JOIN b q ON p.image_id = q.image_id AND p.region < q.region)
SELECT image_id, region_a, region_b, inter / (areas - inter) AS iou FROM pr WHERE inter / (areas - inter) >= 0.5""",
    "clean_ocr_text": f"SELECT DISTINCT doc_id, run_at, {_clean('text_ocr')} AS text_clean FROM ocr_runs",
    "ocr_error_flags": """SELECT DISTINCT doc_id, run_at,
  coalesce(starts_with(text_ocr, 'Error_Load_Model') OR contains(text_ocr, 'Descriptors cannot be created directly'), false) AS is_error
FROM ocr_runs""",
    "ocr_status": f"SELECT DISTINCT doc_id, run_at, {_status('text_ocr')} AS status FROM ocr_runs",
    "text_snippets": f"""WITH {LATEST}, t AS (SELECT doc_id, {_trim("replace(text_ocr, chr(10), ' ')")} AS s FROM latest)
SELECT doc_id, CASE WHEN length(s) > 350 THEN substring(s, 1, 350) || '…' ELSE s END AS snippet FROM t""",
    "embedding_input_text": f"""WITH {LATEST}
SELECT doc_id, CASE WHEN {_blank('text_ocr')} THEN NULL ELSE substring(text_ocr, 1, 512) END AS embed_text FROM latest""",
    "ocr_quality_counts": f"""WITH {LATEST}, s AS (SELECT {_status('text_ocr')} AS status FROM latest)
SELECT k.status, (SELECT count(*) FROM s WHERE s.status = k.status)::BIGINT AS pages
FROM (VALUES ('OK'), ('Empty'), ('Error')) k(status)""",
    "ocr_text_length_profile": f"""WITH {LATEST}, s AS (
  SELECT CASE WHEN text_ocr IS NULL THEN 'null' WHEN length(text_ocr) = 0 THEN '0'
              WHEN length(text_ocr) < 10 THEN '1-9' WHEN length(text_ocr) <= 800 THEN '10-800'
              WHEN length(text_ocr) <= 20000 THEN '801-20000' ELSE '20001+' END AS bucket FROM latest)
SELECT k.bucket, (SELECT count(*) FROM s WHERE s.bucket = k.bucket)::BIGINT AS pages
FROM (VALUES ('null'), ('0'), ('1-9'), ('10-800'), ('801-20000'), ('20001+')) k(bucket)""",
    "ocr_rerun_changes": """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY run_at DESC) AS n
  FROM (SELECT DISTINCT doc_id, run_at, engine, text_ocr FROM ocr_runs))
SELECT a.doc_id, b.run_at AS previous_run_at, a.run_at AS latest_run_at, b.engine AS previous_engine,
       a.engine AS latest_engine, a.text_ocr IS DISTINCT FROM b.text_ocr AS changed
FROM r a JOIN r b ON a.doc_id = b.doc_id AND a.n = 1 AND b.n = 2""",
    "upsert_ocr_reruns": f"WITH {LATEST} SELECT * FROM latest",
    "stream_ocr_run_updates": f"WITH {LATEST} SELECT * FROM latest",
    "daily_ocr_runs": f"""WITH d AS (SELECT DISTINCT doc_id, run_at, text_ocr FROM ocr_runs)
SELECT (run_at AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS runs, count(DISTINCT doc_id)::BIGINT AS pages,
  count(*) FILTER (WHERE coalesce(starts_with(text_ocr, 'Error_Load_Model') OR contains(text_ocr, 'Descriptors cannot be created directly'), false))::BIGINT AS errors,
  count(*) FILTER (WHERE {_blank('text_ocr')})::BIGINT AS empty
FROM d GROUP BY 1""",
    "find_documents_by_id": f"""WITH {LATEST}, m AS (SELECT doc_id, text_ocr FROM latest WHERE regexp_matches(doc_id, '(?i)PG00-00001.'))
SELECT doc_id, text_ocr, (SELECT count(*) FROM m)::BIGINT AS matches FROM m ORDER BY doc_id LIMIT 5000""",
    "lookup_document": f"""WITH {LATEST}
SELECT doc_id, text_ocr, {_status('text_ocr')} AS status FROM latest WHERE doc_id = (SELECT min(doc_id) FROM ocr_runs)""",
    "ocr_progress": """WITH c AS (SELECT DISTINCT id FROM corpus_pages),
d AS (SELECT DISTINCT doc_id FROM ocr_runs WHERE doc_id IN (SELECT id FROM c))
SELECT (SELECT count(*) FROM d)::BIGINT AS processed, (SELECT count(*) FROM c)::BIGINT AS total,
       ((SELECT count(*) FROM c) - (SELECT count(*) FROM d))::BIGINT AS remaining""",
    "ocr_quality_by_source_document": f"""WITH {LATEST}, p AS (SELECT DISTINCT id, doc_name FROM corpus_pages),
j AS (SELECT p.doc_name, p.id, l.doc_id IS NOT NULL AS has_run, {_status('l.text_ocr')} AS status
      FROM p LEFT JOIN latest l ON l.doc_id = p.id)
SELECT doc_name, count(*)::BIGINT AS pages, count(*) FILTER (WHERE has_run)::BIGINT AS ocr_pages,
  count(*) FILTER (WHERE has_run AND status = 'OK')::BIGINT AS ok_pages,
  count(*) FILTER (WHERE has_run AND status = 'Empty')::BIGINT AS empty_pages,
  count(*) FILTER (WHERE has_run AND status = 'Error')::BIGINT AS error_pages
FROM j GROUP BY doc_name""",
    "embedding_coverage": f"""WITH {LATEST}, c AS (SELECT DISTINCT id FROM corpus_pages),
o AS (SELECT doc_id FROM latest WHERE doc_id IN (SELECT id FROM c)),
t AS (SELECT doc_id FROM latest WHERE doc_id IN (SELECT id FROM c) AND NOT {_blank('text_ocr')}),
v AS (SELECT DISTINCT doc_id FROM page_vectors WHERE doc_id IN (SELECT id FROM c) AND embedding IS NOT NULL AND len(embedding) > 0
      AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x))))
SELECT (SELECT count(*) FROM c)::BIGINT AS pages, (SELECT count(*) FROM o)::BIGINT AS ocr_pages,
  (SELECT count(*) FROM t)::BIGINT AS text_pages, (SELECT count(*) FROM v)::BIGINT AS vector_pages,
  (SELECT count(*) FROM t WHERE doc_id NOT IN (SELECT doc_id FROM v))::BIGINT AS text_without_vector,
  (SELECT count(*) FROM v WHERE doc_id NOT IN (SELECT doc_id FROM t))::BIGINT AS vector_without_text""",
    "write_csv_roundtrip": f"WITH {LATEST} SELECT doc_id, text_ocr FROM latest",
    "drop_blank_texts": f"SELECT id, text FROM search_queries WHERE NOT {_blank('text')}",
    "query_labels": """SELECT DISTINCT id, id || ' | ' || text AS label, CASE WHEN text IS NOT NULL THEN id END AS label_id, text AS label_text
FROM search_queries""",
    "select_texts": f"""WITH {LATEST}
SELECT doc_id AS id, 'page' AS kind, text_ocr AS text_content FROM latest
UNION ALL SELECT DISTINCT id, 'query', text FROM search_queries""",
    "queries_without_metrics": f"""SELECT DISTINCT id AS query_id, CASE WHEN {_blank('text')} THEN 'blank_text' ELSE 'no_vector' END AS reason
FROM search_queries WHERE id NOT IN (SELECT query_id FROM query_vectors)""",
    "read_table": "SELECT * FROM judgements",
    "positive_judgements": "SELECT query_id, corpus_id AS doc_id, score FROM judgements WHERE score > 0",
    "dedupe_judgements": "SELECT query_id, corpus_id AS doc_id, max(score) AS score FROM judgements GROUP BY 1, 2",
    "stream_judgement_upserts": "SELECT query_id, corpus_id AS doc_id, max(score) AS score FROM judgements GROUP BY 1, 2",
    "unreachable_judgements": """WITH rel AS (SELECT query_id, corpus_id AS doc_id FROM judgements GROUP BY 1, 2 HAVING max(score) > 0),
v AS (SELECT DISTINCT doc_id FROM page_vectors WHERE embedding IS NOT NULL AND len(embedding) > 0
      AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x))))
SELECT query_id, doc_id, CASE WHEN doc_id NOT IN (SELECT id FROM corpus_pages) THEN 'not_in_corpus'
  WHEN doc_id NOT IN (SELECT doc_id FROM v) THEN 'no_vector' END AS reason
FROM rel WHERE doc_id NOT IN (SELECT id FROM corpus_pages) OR doc_id NOT IN (SELECT doc_id FROM v)""",
    "score_all_pairs": f"WITH {SCORES} SELECT query_id, doc_id, similarity FROM pair_scores",
    "top_k_pages": f"WITH {TOP} SELECT * FROM top",
    "stream_top10_for_new_queries": f"WITH {TOP} SELECT * FROM top",
    "judge_results": f"WITH {JUDGED} SELECT * FROM judged",
    "precision_at_k": f"WITH {JUDGED} SELECT * FROM metrics",
    "retrieve_top10_and_evaluate": f"WITH {JUDGED} SELECT * FROM metrics",
    "mean_precision": f"""WITH {JUDGED}
SELECT count(precision_at_10)::BIGINT AS queries, avg(precision_at_10) AS mean_precision_at_10 FROM metrics""",
    "metrics_export": f"WITH {JUDGED} SELECT query_id, precision_at_10 FROM metrics",
    "lenient_precision_values": f"WITH {JUDGED} SELECT query_id, precision_at_10 AS value FROM metrics",
    "lookup_query_metric": f"""WITH {JUDGED}
SELECT query_id, precision_at_10 FROM metrics WHERE query_id = (SELECT min(query_id) FROM metrics)""",
    "recall_at_k": f"""WITH {JUDGED}
SELECT r.query_id, count(*)::BIGINT AS relevant_total, count(t.doc_id)::BIGINT AS relevant_retrieved,
       count(t.doc_id) / count(*) AS recall_at_10
FROM rel r LEFT JOIN top t ON r.query_id = t.query_id AND r.doc_id = t.doc_id GROUP BY r.query_id""",
    "reciprocal_rank": f"""WITH {JUDGED}
SELECT query_id, min(CASE WHEN is_relevant = 1 THEN rank END)::INTEGER AS first_relevant_rank,
       coalesce(1.0 / min(CASE WHEN is_relevant = 1 THEN rank END), 0.0) AS reciprocal_rank
FROM judged GROUP BY query_id""",
    "ndcg_at_k": f"""WITH {JUDGED},
dcg AS (SELECT query_id, sum(CASE WHEN score > 0 THEN pow(2, score) - 1 ELSE 0 END / log2(rank + 1)) AS dcg FROM judged GROUP BY 1),
ideal AS (SELECT query_id, sum((pow(2, score) - 1) / log2(pos + 1)) AS idcg FROM (
  SELECT query_id, score, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS pos FROM rel) WHERE pos <= 10 GROUP BY 1)
SELECT d.query_id, d.dcg, i.idcg, d.dcg / i.idcg AS ndcg_at_10 FROM dcg d JOIN ideal i USING (query_id) WHERE i.idcg > 0""",
    "precision_histogram": f"""WITH {JUDGED},
v AS (SELECT precision_at_10 AS v FROM metrics WHERE precision_at_10 IS NOT NULL AND NOT isnan(precision_at_10)),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi FROM v HAVING count(*) > 0),
w AS (SELECT lo, (hi - lo) / 20.0 AS w FROM r),
b AS (SELECT (SELECT count(*) FROM range(1, 20) e(i) WHERE w.lo + e.i * w.w <= v.v) AS bin FROM v, w)
SELECT g.i::INTEGER AS bin, w.lo + g.i * w.w AS lo, w.lo + (g.i + 1) * w.w AS hi,
       (SELECT count(*) FROM b WHERE b.bin = g.i)::BIGINT AS count
FROM w, range(0, 20) g(i)""",
    "vector_dot": f"""WITH qv AS (SELECT DISTINCT query_id, embedding AS e FROM query_vectors),
pv AS (SELECT DISTINCT doc_id, embedding AS e FROM page_vectors),
pairs AS (SELECT DISTINCT query_id, corpus_id AS doc_id FROM judgements),
scored AS (SELECT x.query_id, x.doc_id, {_SCORE} AS sim FROM pairs x JOIN qv q ON q.query_id = x.query_id JOIN pv p ON p.doc_id = x.doc_id)
SELECT query_id, doc_id, max(sim) AS similarity FROM scored WHERE sim IS NOT NULL AND NOT isnan(sim) GROUP BY 1, 2""",
    "result_slice": f"WITH {TOP} SELECT query_id, doc_id, similarity, rank FROM top ORDER BY query_id, rank LIMIT 1000",
    "export_report_bundle": f"WITH {TOP} SELECT query_id, doc_id, similarity, rank FROM top ORDER BY query_id, rank LIMIT 1000",
    "retrieved_documents": f"""WITH {TOP}, {LATEST}, s AS (SELECT * FROM top ORDER BY query_id, rank LIMIT 1000)
SELECT doc_id, text_ocr FROM latest WHERE doc_id IN (SELECT doc_id FROM s)""",
    "retrieved_queries": f"""WITH {TOP}, s AS (SELECT * FROM top ORDER BY query_id, rank LIMIT 1000)
SELECT DISTINCT id AS query_id, text AS query_text FROM search_queries WHERE id IN (SELECT query_id FROM s)""",
    "results_for_query": f"""WITH {TOP}
SELECT query_id, doc_id, similarity, rank FROM top WHERE query_id = (SELECT min(query_id) FROM top) AND rank <= 10 ORDER BY rank""",
    "hit_details": f"""WITH {JUDGED}, {LATEST}, q AS (SELECT DISTINCT id, text FROM search_queries),
t AS (SELECT t.query_id, t.rank, t.doc_id, t.similarity, q.text AS query_text, m.precision_at_10, l.text_ocr,
        {_trim("replace(l.text_ocr, chr(10), ' ')")} AS s
      FROM top t LEFT JOIN q ON q.id = t.query_id LEFT JOIN metrics m ON m.query_id = t.query_id
      LEFT JOIN latest l ON l.doc_id = t.doc_id)
SELECT query_id, rank, doc_id, similarity, query_text, precision_at_10, text_ocr,
       CASE WHEN length(s) > 350 THEN substring(s, 1, 350) || '…' ELSE s END AS snippet,
       {_status('text_ocr')} AS ocr_status FROM t""",
    "overview_kpis": f"""WITH {JUDGED}
SELECT (SELECT count(DISTINCT query_id) FROM top)::BIGINT AS n_queries,
       (SELECT count(DISTINCT doc_id) FROM ocr_runs)::BIGINT AS n_docs,
       (SELECT count(*) FROM top)::BIGINT AS n_results,
       (SELECT avg(precision_at_10) FROM metrics) AS avg_precision_at_10""",
    "l2_normalize_vectors": """WITH d AS (SELECT DISTINCT doc_id, model, embedding FROM page_vectors),
n AS (SELECT doc_id, embedding, sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS nrm FROM d)
SELECT doc_id, CASE WHEN embedding IS NULL THEN NULL WHEN len(embedding) = 0 THEN []::FLOAT[]
  WHEN isnan(nrm) THEN list_transform(embedding, lambda x: 'NaN'::FLOAT)
  ELSE list_transform(embedding, lambda x: (x::DOUBLE / greatest(nrm, 1e-12))::FLOAT) END AS embedding FROM n""",
    "select_corpus_bytes": "SELECT id AS doc_id, image.bytes AS image_bytes FROM corpus_pages",
    "gate_page_images": f"WITH {SIZES} SELECT doc_id, width, height, reason IS NULL AS eligible, reason FROM gate",
    "fit_within_box": f"""WITH {SIZES}, f AS (SELECT doc_id, width, height, least(1000.0 / greatest(width, height), 1.0) AS s FROM gate WHERE reason IS NULL)
SELECT doc_id, width, height, floor(width * s)::INTEGER AS new_width, floor(height * s)::INTEGER AS new_height FROM f""",
    "page_size_gate_report": f"""WITH {SIZES}, o AS (SELECT coalesce(reason, CASE WHEN greatest(width, height) > 1000 THEN 'shrunk' ELSE 'unchanged' END) AS outcome FROM gate)
SELECT k.outcome, (SELECT count(*) FROM o WHERE o.outcome = k.outcome)::BIGINT AS pages
FROM (VALUES ('no_bytes'), ('undecodable'), ('too_small'), ('unchanged'), ('shrunk')) k(outcome)""",
    "join_ocr_lines": f"""WITH {SIZES}
SELECT doc_id, CASE WHEN width IS NULL THEN ''
  ELSE coalesce(array_to_string(list_filter(string_split(substring(decode(bytes), strpos(decode(bytes), chr(10)) + 1), chr(10)), lambda x: x <> ''), ' '), '') END AS text
FROM gate""",
    "ocr_corpus_pages": f"""WITH {SIZES}, t AS (
  SELECT doc_id, reason, CASE WHEN reason IS NULL THEN
    array_to_string(list_filter(string_split(substring(decode(bytes), strpos(decode(bytes), chr(10)) + 1), chr(10)), lambda x: x <> ''), ' ') END AS joined
  FROM gate), c AS (SELECT doc_id, reason, {_clean('joined')} AS cleaned FROM t)
SELECT doc_id, CASE WHEN reason IS NULL THEN cleaned ELSE '' END AS text_ocr,
  CASE WHEN reason IS NULL AND cleaned = '' THEN 'too_short' ELSE reason END AS reason FROM c""",
    "take_first_ordered": "SELECT id, doc_name, page_number FROM corpus_pages ORDER BY id LIMIT 300",
}
SQL["precision_value_counts"] = f"""WITH {JUDGED}
SELECT precision_at_10, count(*)::BIGINT AS queries FROM metrics WHERE precision_at_10 IS NOT NULL GROUP BY 1"""
SQL["retrieval_summary"] = f"""WITH {JUDGED}
SELECT count(*)::BIGINT AS queries, count(*) FILTER (WHERE relevant_retrieved > 0)::BIGINT AS queries_with_hit,
       count(*) FILTER (WHERE relevant_retrieved > 0) / count(*) AS hit_rate, avg(precision_at_10) AS mean_precision_at_10
FROM metrics"""
SQL["stream_daily_ocr_runs"] = SQL["daily_ocr_runs"]
SQL["ocr_text_drift"] = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY run_at DESC) AS n
  FROM (SELECT DISTINCT doc_id, run_at, engine, text_ocr FROM ocr_runs)),
p AS (SELECT a.doc_id, coalesce(length(b.text_ocr), 0) AS previous_length, coalesce(length(a.text_ocr), 0) AS latest_length,
        len(list_filter(string_split(coalesce(b.text_ocr, ''), chr(10)), lambda x: x <> '')) AS previous_lines,
        len(list_filter(string_split(coalesce(a.text_ocr, ''), chr(10)), lambda x: x <> '')) AS latest_lines
      FROM r a JOIN r b ON a.doc_id = b.doc_id AND a.n = 1 AND b.n = 2)
SELECT doc_id, previous_length::INTEGER AS previous_length, latest_length::INTEGER AS latest_length,
       previous_lines::INTEGER AS previous_lines, latest_lines::INTEGER AS latest_lines,
       (latest_length - previous_length)::INTEGER AS length_change FROM p"""
SQL["ocr_engine_comparison"] = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY run_at DESC) AS n
  FROM (SELECT DISTINCT doc_id, run_at, engine, text_ocr FROM ocr_runs)),
p AS (SELECT b.engine AS previous_engine, a.engine AS latest_engine, a.text_ocr IS DISTINCT FROM b.text_ocr AS changed,
        coalesce(length(a.text_ocr), 0) - coalesce(length(b.text_ocr), 0) AS delta
      FROM r a JOIN r b ON a.doc_id = b.doc_id AND a.n = 1 AND b.n = 2)
SELECT previous_engine, latest_engine, count(*)::BIGINT AS pages, count(*) FILTER (WHERE changed)::BIGINT AS changed_pages,
       avg(delta) AS mean_length_change FROM p GROUP BY 1, 2"""
SQL["precision_by_source_document"] = f"""WITH {JUDGED},
pairs AS (SELECT DISTINCT c.doc_name, r.query_id FROM rel r JOIN corpus_pages c ON c.id = r.doc_id)
SELECT p.doc_name, count(*)::BIGINT AS queries, avg(m.precision_at_10) AS mean_precision_at_10
FROM pairs p JOIN metrics m ON m.query_id = p.query_id GROUP BY p.doc_name"""
SQL["validate_vectors"] = """WITH d AS (SELECT DISTINCT doc_id, model, embedding AS e FROM page_vectors),
dim AS (SELECT len(e) AS n, count(*) AS c FROM d WHERE len(e) > 0 GROUP BY 1 ORDER BY c DESC, n DESC LIMIT 1),
x AS (SELECT doc_id, e, len(e) AS length, sqrt(list_sum(list_transform(e, lambda v: v::DOUBLE * v::DOUBLE))) AS nrm FROM d),
r AS (SELECT doc_id, length::INTEGER AS length, CASE
    WHEN e IS NULL THEN 'null' WHEN len(e) = 0 THEN 'empty'
    WHEN len(e) <> (SELECT n FROM dim) THEN 'wrong_dimension'
    WHEN NOT list_bool_and(list_transform(e, lambda v: v IS NOT NULL AND isfinite(v))) THEN 'non_finite'
    WHEN nrm = 0 THEN 'zero_norm' WHEN abs(nrm - 1) > 1e-3 THEN 'not_unit' END AS reason FROM x)
SELECT * FROM r WHERE reason IS NOT NULL"""
SQL["duplicate_page_pairs"] = """WITH v AS (
  SELECT DISTINCT doc_id, embedding AS e FROM page_vectors
  WHERE embedding IS NOT NULL AND len(embedding) > 0
    AND list_bool_and(list_transform(embedding, lambda x: x IS NOT NULL AND isfinite(x)))
    AND sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) > 0),
s AS (SELECT a.doc_id AS doc_a, b.doc_id AS doc_b,
        list_sum(list_transform(range(1, least(len(a.e), len(b.e)) + 1), lambda i: a.e[i]::DOUBLE * b.e[i]::DOUBLE)) AS sim
      FROM v a JOIN v b ON a.doc_id < b.doc_id)
SELECT doc_a, doc_b, max(sim)::FLOAT AS similarity FROM s WHERE sim >= 0.95 GROUP BY 1, 2"""
SQL["resume_ocr_after_stop"] = SQL["ocr_corpus_pages"]
SQL["stream_ocr_quality_counts"] = SQL["ocr_quality_counts"]
SQL["stream_ocr_new_pages"] = SQL["ocr_corpus_pages"]
SQL["recover_ocr_texts"] = f"""WITH runs AS (SELECT *, {_status('text_ocr')} = 'OK' AS good FROM (SELECT DISTINCT doc_id, run_at, engine, text_ocr FROM ocr_runs)),
best AS (SELECT * FROM runs WHERE good QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY run_at DESC) = 1),
last AS (SELECT doc_id, max(run_at) AS latest FROM runs GROUP BY doc_id)
SELECT c.doc_id, b.run_at, b.engine, b.text_ocr,
       CASE WHEN l.doc_id IS NULL THEN 'never_run' WHEN b.doc_id IS NULL THEN 'failed' WHEN b.run_at = l.latest THEN 'current' ELSE 'recovered' END AS state
FROM (SELECT DISTINCT id AS doc_id FROM corpus_pages) c LEFT JOIN best b ON b.doc_id = c.doc_id LEFT JOIN last l ON l.doc_id = c.doc_id"""


def _terms(c: str) -> str:
    return f"list_transform(regexp_extract_all(coalesce({c}, ''), '[\\pL\\p{{Nd}}]+'), lambda x: lower(x))"


SQL["keyword_search_and_evaluate"] = f"""WITH {LATEST},
pages AS (SELECT * FROM (SELECT doc_id, {_terms('text_ocr')} AS terms FROM latest) WHERE len(terms) > 0),
tf AS (SELECT doc_id, length, term, count(*) AS f FROM (SELECT doc_id, len(terms) AS length, unnest(terms) AS term FROM pages) GROUP BY ALL),
df AS (SELECT term, count(*) AS n FROM tf GROUP BY term),
total AS (SELECT count(*) AS pages, avg(len(terms)) AS mean_length FROM pages),
asked AS (SELECT DISTINCT id AS query_id, unnest({_terms('text')}) AS term FROM search_queries),
scored AS (
  SELECT query_id, doc_id, sum(ln(1 + (pages - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length)))::FLOAT AS score
  FROM asked JOIN tf USING (term) JOIN df USING (term), total GROUP BY ALL),
top AS (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id) AS rank FROM scored QUALIFY rank <= 10),
relevant AS (SELECT DISTINCT query_id, corpus_id AS doc_id FROM judgements WHERE score > 0)
SELECT t.query_id, t.rank::INTEGER AS rank, t.doc_id, t.score, (r.doc_id IS NOT NULL)::INTEGER AS is_relevant
FROM top t LEFT JOIN relevant r ON r.query_id = t.query_id AND r.doc_id = t.doc_id"""
