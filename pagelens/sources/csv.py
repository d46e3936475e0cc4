"""CSV export and import that keeps every text exactly.

Fields are quoted with doubled quotes (never backslashes), outer spaces are
kept, ``NA`` stays text, and an empty string is written as ``""`` and read
back as an empty string while a missing value reads back as null.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

#: What a field is quoted for: the format's own signs, and spaces at its ends.
_QUOTED = r"""[",\n\r]|\A(?U:\s)|(?U:\s)\z"""

# A quoted empty field reads as this marker and is turned back into "" afterwards;
# an unquoted empty field is a null. Without it both would read as null.
_EMPTY_MARK = "\u0000empty\u0000"

_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": _EMPTY_MARK,
    "nullValue": "",
    "mode": "FAILFAST",
    "encoding": "UTF-8",
}


def _field(field: StructField) -> Column:
    value = F.col(f"`{field.name}`").cast("string")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when((value == "") | value.rlike(_QUOTED), quoted).otherwise(value), F.lit(""))


def write_csv(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write a CSV folder with a header row in each file, replacing what was at ``path``.

    Fields holding quotes, commas, newlines or outer white space are quoted with
    doubled quotes, an empty string is written as ``""`` and a null as an empty
    unquoted field. Lines are built as text, since Spark's own CSV writer leaves
    fields with outer spaces bare unless it quotes nulls too. A table without
    rows gives an empty file.
    """
    out = df.repartition(files) if files else df
    header = ",".join('"' + name.replace('"', '""') + '"' if re.search(r'[",\n\r]', name) else name for name in df.columns)
    line = F.concat_ws(",", *map(_field, df.schema))
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0  # of each file
    out.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line).alias("line")).write.mode("overwrite").text(path)
    hadoop = df.sparkSession.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(path)
    fs = folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())
    for status in fs.globStatus(hadoop.Path(folder, "part-*.txt")):
        fs.rename(status.getPath(), hadoop.Path(folder, status.getPath().getName().removesuffix(".txt") + ".csv"))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV folder written by :func:`write_csv` with a declared schema.

    Quoted empty strings come back as ``""`` and empty unquoted fields as null.
    """
    df = spark.read.options(**_READ_OPTIONS).schema(schema).csv(path)
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.simpleString() == "string":
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)
