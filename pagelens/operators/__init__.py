"""DataFrame operators: layout, OCR text, vectors, retrieval, evaluation and reports."""
