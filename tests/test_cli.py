"""Command-line entry point."""

from pagelens.__main__ import _queries, main


def test_catalog_queries_listed():
    names = _queries()
    assert "top_k_pages" in names and "layout_report" in names and "table" not in names


def test_layout_command(spark, sf001, scratch, capsys):
    assert main(["layout", f"{sf001}/layout_pages.parquet", scratch]) == 0
    assert spark.read.parquet(f"{scratch}/category_shares").count() > 0
    assert "regions" in capsys.readouterr().out


def test_readme_lists_every_catalog_query():
    import inspect
    import os

    from pagelens.plans import catalog

    readme = open(os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "README.md"), encoding="utf-8").read()
    names = [
        n for n, f in inspect.getmembers(catalog, inspect.isfunction)
        if not n.startswith("_") and f.__module__ == catalog.__name__ and n != "table"
    ]
    assert [n for n in names if f"| `{n}` |" not in readme] == []
