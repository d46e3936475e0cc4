"""pagelens: document-page analytics and retrieval on Spark.

Layout analytics over annotated page images, OCR and text-embedding jobs
around caller-supplied models, exact and approximate vector retrieval,
relevance evaluation and report bundles, all as functions that take and
return Spark DataFrames.
"""

__version__ = "0.1.0"
