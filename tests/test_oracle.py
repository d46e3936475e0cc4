"""Catalog queries against their reference SQL in DuckDB, at sf0.01 and on the odd tables."""

import os

import duckdb
import pytest

from pagelens.plans import catalog
from pagelens.plans.catalog_sql import SQL

from compare import bag

TABLES = ["layout_pages", "layout_categories", "page_images", "corpus_pages", "search_queries",
          "judgements", "ocr_runs", "page_vectors", "query_vectors"]
def _takes_folder_only(fn):
    import inspect

    required = [p for p in inspect.signature(fn).parameters.values() if p.default is inspect.Parameter.empty]
    return len(required) == 2


NAMES = sorted(n for n in SQL if hasattr(catalog, n) and _takes_folder_only(getattr(catalog, n)))


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def con(folder):
    return _duck(folder)


@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, folder, con, name):
    df = getattr(catalog, name)(spark, folder)
    rows = df.collect()
    cur = con.execute(SQL[name])
    cols = [d[0] for d in cur.description]
    assert df.columns == cols
    assert bag(rows, cols) == bag(cur.fetchall())
