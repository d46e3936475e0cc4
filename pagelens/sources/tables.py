"""Parquet tables, schema reports and binary image-file listings."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read Parquet from a folder, a file, a glob or a list of them, with the stored schema."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.parquet(*paths)


def write_table(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write Parquet at ``path``, replacing whatever was there.

    With ``files`` the table is written as exactly that many data files
    (a shuffle into ``files`` partitions, so no task inherits a skewed input
    partition).
    """
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").parquet(path)


def read_source(spark: SparkSession, path: str | list[str], sample_rows: int = 5) -> DataFrame:
    """Read every file of a Parquet source, log a few sample rows, and fail loudly.

    A read error is raised with the path in its message instead of being
    printed and swallowed.
    """
    try:
        df = read_table(spark, path)
    except Exception as exc:
        raise RuntimeError(f"cannot read source {path!r}: {exc}") from exc
    if sample_rows:
        for row in df.take(sample_rows):
            log.info("sample row: %s", row)
    return df


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def schema_fields(schema: T.StructType) -> list[tuple[str, str, bool]]:
    """Every field of a schema as ``(path, type, nullable)``, nested fields included.

    A struct inside an array adds no extra name to the path.
    """
    out: list[tuple[str, str, bool]] = []

    def walk(prefix: str, dt: T.DataType) -> None:
        while isinstance(dt, T.ArrayType):
            dt = dt.elementType
        if isinstance(dt, T.StructType):
            for f in dt.fields:
                path = f"{prefix}.{f.name}" if prefix else f.name
                out.append((path, _type_name(f.dataType), f.nullable))
                walk(path, f.dataType)

    walk("", schema)
    return out


def describe_table(df: DataFrame) -> DataFrame:
    """The frame's schema as rows ``(path, type, nullable)``, one per field at any depth."""
    rows = schema_fields(df.schema)
    return df.sparkSession.createDataFrame(rows, "path string, type string, nullable boolean")


def read_image_files(spark: SparkSession, path: str, glob: str | None = None) -> DataFrame:
    """List image files with Spark's binary-file source: ``path, modificationTime, length, content``."""
    reader = spark.read.format("binaryFile")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.option("recursiveFileLookup", "true").load(path)
