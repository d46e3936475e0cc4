"""Pattern search in page texts through an index of their trigrams.

Most regular expressions can only match texts that hold certain strings. The
index tells which pages have all trigrams of such strings, and only the parts of
the text table with those pages are read. The pattern itself then decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from itertools import product
from re import _constants as C
from re import _parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagelens.sources.tables import write_table

#: Most alternatives that are told apart in one place of a pattern.
_ALTERNATIVES = 32
#: Syntax that Java and Python read differently: set operations, and escapes other than of signs and plain classes.
_UNSURE = re.compile(r"&&|\[[^\]]*\[|\\[^\W_dDwWsSbB]|\\_")


def _strings(items: Iterable) -> set[str] | None:
    """All strings that a sequence of parsed items matches, or None if they are too many."""
    found = {""}
    for item in items:
        options = _options(*item)
        if options is None or len(found) * len(options) > _ALTERNATIVES:
            return None
        found = {a + b for a in found for b in options}
    return found


def _options(kind, value) -> set[str] | None:
    if kind is C.LITERAL:
        return {chr(value)}
    if kind in (C.AT, C.ASSERT, C.ASSERT_NOT):
        return {""}
    if kind is C.SUBPATTERN:
        return _strings(value[-1])
    if kind is C.BRANCH:
        branches = [_strings(branch) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    if kind is C.IN:
        ends = [(v, v) if k is C.LITERAL else v if k is C.RANGE else (0, _ALTERNATIVES) for k, v in value]
        return {chr(c) for a, b in ends for c in range(a, b + 1)} if sum(b - a + 1 for a, b in ends) <= _ALTERNATIVES else None
    if kind in (C.MAX_REPEAT, C.MIN_REPEAT, C.POSSESSIVE_REPEAT) and value[1] <= 3 and (once := _strings(value[2])):
        return {"".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)}
    return None


def required_strings(pattern: str) -> list[set[str]]:
    """Sets of strings of which any match holds at least one each; each has three characters or more.

    An empty list means that nothing is known, as for syntax that only Java has.
    """
    if _UNSURE.search(pattern):
        return []
    try:
        parsed = _parser.parse(pattern)
    except (re.error, OverflowError):
        return []
    if parsed.state.flags & re.VERBOSE:
        return []
    needs: list[set[str]] = []

    def walk(items: Iterable) -> None:
        run = {""}

        def end() -> None:
            if min(map(len, run)) >= 3:
                needs.append(run)

        for kind, value in items:
            options = _options(kind, value)
            if options and len(run) * len(options) <= _ALTERNATIVES:
                run = {a + b for a in run for b in options}
                continue
            end()
            run = options or {""}
            if options is None and kind is C.SUBPATTERN:
                walk(value[-1])
            elif options is None and kind in (C.MAX_REPEAT, C.MIN_REPEAT, C.POSSESSIVE_REPEAT) and value[0]:
                walk(value[2])
        end()

    walk(parsed)
    return needs


def trigrams(text: str | Column) -> Column:
    """Distinct runs of three characters, with the case of letters taken away as case-blind patterns do."""
    plain = F.upper(F.lower(F.translate(text, "İ", "I")))
    return F.array_distinct(F.regexp_extract_all(plain, F.lit("(?s)(?=(.{3}))"), F.lit(1)))


def build_text_index(texts: DataFrame, out_dir: str, parts: int | None = None) -> None:
    """Write ``doc_id, text_ocr`` rows in ``parts`` parts, and the pages of every trigram in its order.

    By default a part has about four million characters, within 32 to 10,000
    parts. Both tables are spread by hash or range over as many tasks as parts,
    also if one trigram is in most texts, so a task's work and memory do not grow
    with the table.
    """
    if parts is None:
        size = texts.agg(F.sum(F.length("text_ocr").cast("long"))).first()[0] or 0
        parts = min(max(size >> 22, 32), 10_000)
    known = texts.where("text_ocr is not null").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("int"))
    known.repartition(parts, "part").write.mode("overwrite").partitionBy("part").parquet(f"{out_dir}/texts")
    stored = texts.sparkSession.read.schema(known.schema).parquet(f"{out_dir}/texts")
    pages = stored.select(F.explode(trigrams("text_ocr")).alias("trigram"), "doc_id", "part")
    write_table(pages.repartitionByRange(parts, "trigram", "doc_id").sortWithinPartitions("trigram", "doc_id"), f"{out_dir}/trigrams")


def candidate_pages(spark: SparkSession, index_dir: str, patterns: list[str]) -> DataFrame:
    """``doc_id``, ``part`` and ``pattern`` (its number) of the pages that may match patterns with required strings."""
    rows = [(p, need, string) for p, pattern in enumerate(patterns) for need, strings in enumerate(required_strings(pattern)) for string in sorted(strings)]
    schema = "pattern int, need int, string string"
    strings = spark.createDataFrame(rows, schema).withColumn("trigrams", trigrams("string"))
    wanted = [r.t for r in strings.select(F.explode("trigrams").alias("t")).distinct().collect()]  # as long as the patterns
    pages = spark.read.parquet(f"{index_dir}/trigrams").where(F.col("trigram").isin(wanted))
    each = strings.select("pattern", "need", "string", F.size("trigrams").alias("size"), F.explode("trigrams").alias("trigram"))
    hold = pages.join(F.broadcast(each), "trigram").groupBy("doc_id", "part", "pattern", "need", "string", "size").count().where("count = size")
    needs = F.element_at(F.lit([len(required_strings(p)) for p in patterns]), F.col("pattern") + 1)
    met = hold.groupBy("doc_id", "part", "pattern").agg(F.count_distinct("need").alias("met"))
    return met.where(F.col("met") == needs).select("doc_id", "part", "pattern")


def search_texts(spark: SparkSession, index_dir: str, patterns: list[str]) -> DataFrame:
    """Every page whose text holds a pattern: ``pattern, doc_id, occurrences, first_match``.

    ``patterns`` are regular expressions in Java syntax and match whatever the
    case of letters. Of the stored texts, only parts with a page that may match
    are read; a pattern without required strings reads all.
    """
    patterns = list(dict.fromkeys(patterns))
    texts = spark.read.parquet(f"{index_dir}/texts")
    anywhere = [i for i, p in enumerate(patterns) if not required_strings(p)]
    if len(anywhere) < len(patterns):
        some = candidate_pages(spark, index_dir, patterns).groupBy("doc_id", "part").agg(F.collect_set("pattern").alias("try"))
        if not anywhere:
            folders = [f"{index_dir}/texts/part={r.part}" for r in some.select("part").distinct().collect()]  # at most the number of parts
            texts = spark.read.schema(texts.schema).option("basePath", f"{index_dir}/texts").parquet(*folders) if folders else texts.where("false")
        texts = texts.join(some, ["doc_id", "part"], "left" if anywhere else "inner")
    else:
        texts = texts.withColumn("try", F.lit(None).cast("array<int>"))

    def found(i: int, pattern: str) -> Column:
        matches = F.regexp_extract_all("text_ocr", F.lit(f"(?iu){pattern}"), F.lit(0))
        tried = F.lit(True) if i in anywhere else F.coalesce(F.array_contains("try", i), F.lit(False))
        return F.when(tried, F.struct(F.lit(pattern).alias("pattern"), matches.alias("matches")))

    rows = texts.select("doc_id", F.explode(F.array(*(found(i, p) for i, p in enumerate(patterns)))).alias("f")).where(F.size("f.matches") > 0)
    return rows.select("f.pattern", "doc_id", F.size("f.matches").alias("occurrences"), F.col("f.matches")[0].alias("first_match"))
