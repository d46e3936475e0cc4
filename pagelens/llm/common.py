"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from pagelens.session import work_dir

#: White space of the word rules: the space and U+0009 to U+000D.
SPACES = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared stage folder and read back.

    The written table cuts the lineage: a lost executor costs a re-read, not a
    recomputation, and what later steps number or count stays as it was.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Inside, Spark removes the shuffle files of every query as soon as it has ended, instead of some time later.

    This is for steps whose results are stored or collected, so that nothing reads those files again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def remainder_of_id(doc_id: str, n: int):
    """``crc32`` of the id written as text, modulo ``n``; a null id counts as empty text."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(n))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_runs(texts: list[str], most: int = 1 << 21) -> Iterator[list[str]]:
    """The texts in order, in runs of about ``most`` characters, so that what is made of a run at once stays small."""
    run, size = [], 0
    for text in texts:
        run.append(text)
        size += len(text)
        if size >= most:
            yield run
            run, size = [], 0
    if run:
        yield run


class Remembered:
    """Answers of a function on strings, kept for strings seen before.

    ``answer`` maps a list of new strings to a list of answers. The memory is
    emptied once it holds ``most`` strings, which bounds it and changes no answer.
    """

    def __init__(self, answer: Callable[[list[str]], list], most: int = 600_000):
        self.answer, self.most, self.known = answer, most, {}

    def __call__(self, groups: list[list[str]]) -> Iterator[list]:
        """For each group of strings, their answers."""
        if len(self.known) > self.most:
            self.known.clear()
        new = list(set().union(*groups).difference(self.known))
        self.known.update(zip(new, self.answer(new)))
        return (list(map(self.known.__getitem__, group)) for group in groups)


def row_type(longs: str, strings: str = "") -> StructType:
    """A schema of long and then string columns; modules can make it without a session."""
    fields = [StructField(name, LongType()) for name in longs.split()]
    return StructType(fields + [StructField(name, StringType()) for name in strings.split()])


def streamed_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches one by one, with None for null."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def row_batches(rows: Iterable[tuple], schema: StructType, most: int = 4096) -> Iterator[pa.RecordBatch]:
    """Rows gathered into Arrow batches of a Spark schema, ``most`` rows each."""
    fields = to_arrow_schema(schema)
    rows = iter(rows)
    while run := list(islice(rows, most)):
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*run), fields)], schema=fields)


def joined_groups(frames: Iterable, key: str) -> Iterator:
    """Frames of rows sorted by ``key``, dealt anew so that no key is split between two frames."""
    import pandas as pd

    rest = None
    for frame in frames:
        if rest is not None:
            frame = pd.concat([rest, frame], ignore_index=True)
            rest = None
        if not len(frame):
            continue
        keys = frame[key].to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
        rest = frame.iloc[cut:]
        if cut:
            yield frame.iloc[:cut].reset_index(drop=True)
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True)
