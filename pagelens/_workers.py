"""Make the package's Python code available to Spark's Python workers."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark import SparkContext

_shipped: set[str] = set()


def ship_package() -> None:
    """Send this package to the workers of the running application, once.

    Workers then import it as modules, so what a module keeps (a loaded model,
    for one) lasts as long as the worker and not only for one task.
    """
    sc = SparkContext.getOrCreate()
    if sc.applicationId in _shipped:
        return
    folder = os.path.dirname(os.path.abspath(__file__))
    with tempfile.TemporaryDirectory(prefix="pagelens-code-") as made:
        code = shutil.copytree(folder, os.path.join(made, "code", "pagelens"), ignore=shutil.ignore_patterns("__pycache__"))
        # Kept after this call: Spark serves the file from its place for as long as the application runs.
        archive = os.path.join(tempfile.mkdtemp(prefix="pagelens-code-"), "pagelens_code")
        sc.addPyFile(shutil.make_archive(archive, "zip", os.path.dirname(code)))
    _shipped.add(sc.applicationId)
