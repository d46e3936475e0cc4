"""Turns a table of raw documents into packed training sequences.

The stages run in order; each one's result is written as Parquet and read
again, so a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.llm.common import read_table, stored, tokenizer_file
from pagelens.llm.language import fit_languages, identify_languages
from pagelens.llm.packing import pack_documents
from pagelens.llm.repeats import remove_repeats
from pagelens.llm.simhash import simhash_components


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters and doubtful ones go."""
    found = identify_languages(docs, fit_languages(docs, F.lit(True)))
    return found.where("not rejected").select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id. Repeated rows are copies too."""
    row = F.xxhash64("doc_id", "text")
    groups = simhash_components(docs.withColumn("row", row), doc_id="row").select(F.col("doc_id").alias("row"), "component_id")
    named = groups.distinct().join(docs.select(row.alias("row"), "doc_id").distinct(), "row")
    first = named.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    return docs.withColumn("row", row).join(first, "row", "left_semi").dropDuplicates(["row"]).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes that occur elsewhere too; those with nothing left go."""
    left = remove_repeats(docs, length=200).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.where("n_chars > 0")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' pieces in sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), size=1024, end_id=2)


STAGES = [
    ("language identification", known_languages),
    ("near-copy removal", distinct_documents),
    ("repeated-passage removal", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
