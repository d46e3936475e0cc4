"""The corpus operators applied to whole standard tables.

Every function takes a session and the folder that holds the tables
``documents``, ``embeddings``, ``pages`` and ``conversations``, and returns a
DataFrame. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.llm.byte_pairs import byte_pair_digests
from pagelens.llm.common import read_table, remainder_of_id, tokenizer_file
from pagelens.llm.dialogue import rotate_perspectives
from pagelens.llm.language import fit_languages, identify_languages
from pagelens.llm.lm_scoring import score_texts
from pagelens.llm.packing import pack_documents
from pagelens.llm.pieces import piece_digests
from pagelens.llm.repeats import repeat_digests
from pagelens.llm.simhash import simhash_components
from pagelens.llm.vector_links import link_vectors
from pagelens.llm.web_text import extract_main_text


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document under a model learnt from nine tenths of them."""
    part = remainder_of_id("doc_id", 10)
    scores = score_texts(read_table(spark, tables_dir, "documents"), learns=part != 0, tunes=part == 1)
    return scores.withColumn("held_out", ~F.col("learnt")).drop("learnt")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces packed into sequences of 1024 tokens."""
    docs = read_table(spark, tables_dir, "documents")
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), size=1024, end_id=2)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere too."""
    return repeat_digests(read_table(spark, tables_dir, "documents"), length=200)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of near duplicates and group of every embedding, from a cosine of 0.9 on."""
    return link_vectors(read_table(spark, tables_dir, "embeddings"), least=0.9)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = remainder_of_id("doc_id", 4) == 2
    found = identify_languages(docs.select("doc_id", "text"), fit_languages(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def speaker_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation rendered once per speaker, with that speaker as the assistant."""
    return rotate_perspectives(read_table(spark, tables_dir, "conversations"))


def simhash_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy component of every document."""
    return simhash_components(read_table(spark, tables_dir, "documents"))


def page_main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text decoded from them."""
    return piece_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def byte_pair_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes decoded from them."""
    return byte_pair_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
