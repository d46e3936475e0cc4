"""Model stages: OCR, text embedding and image embedding around caller-supplied models.

The caller passes small picklable objects; they run on the executors:

* decoder: ``decode(data: bytes) -> image``, ``size(image) -> (width, height)`` and
  ``resize(image, width, height) -> image``. It may raise on bytes it cannot read.
  :class:`pagelens.functions.png.PngDecoder` is one for PNG files.
* recogniser factory: a callable returning an object with
  ``recognize(images: list) -> list[list[str]]``, one list of lines per image in
  reading order.
* text encoder factory: a callable returning an object with
  ``encode(texts: list[str], max_tokens: int) -> (tokens, mask)``, where
  ``tokens`` is ``(n, t, d)`` and ``mask`` is ``(n, t)``.
* image encoder factory: a callable returning an object with
  ``encode(images: list) -> (n, d)`` array.

Factories are called once per Python worker and the model is cached there. A
model that fails to load fails the job; a batch that fails is retried row by
row so one bad page never blanks the others.

All image models share one step (:func:`_with_images`): it decodes a page,
gates it by size, shrinks it and hands the image to the model in the same
task. Pixels never leave the task, and pages are not shuffled before it.
Payloads that start with their size are gated natively before that, so small
and unreadable ones never reach Python. Only the columns a model needs do, in
Arrow batches that Spark bounds by bytes
(``spark.sql.execution.arrow.maxBytesPerBatch``) as well as by rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from pagelens._workers import ship_package
from pagelens.functions import images as I
from pagelens.functions import text as T
from pagelens.operators.common import one_per_key
from pagelens.operators.layout import flatten_regions, page_categories
from pagelens.operators.pages import select_corpus
from pagelens.operators.queries import drop_blank_texts

DEFAULT_BATCH = 32
#: Models this worker process has loaded, by their pickled factory.
_MODELS: dict[bytes, Any] = {}


def _model(factory: bytes) -> Any:
    """The model of a factory pickled on the driver, loaded once per worker process.

    The pickled factory is the key: equal ones share a model, others never do.
    """
    if factory not in _MODELS:
        _MODELS[factory] = cloudpickle.loads(factory)()
    return _MODELS[factory]


def _batches(n: int, size: int) -> Iterator[tuple[int, int]]:
    for a in range(0, n, size):
        yield a, min(n, a + size)


def _each(model: Callable[[list], Any], inputs: list) -> list:
    """What the model gives for each input; after a failed batch they go one by one, and those that fail give None."""
    try:
        return list(model(inputs))
    except Exception:
        return [_each(model, [one])[0] if len(inputs) > 1 else None for one in inputs]


def _prepared(decoder: Any, data: bytes, min_side: int, max_side: int | None) -> tuple[Any, list[int | None], str | None]:
    """The decoded and shrunk image, its old and new sizes, and why there is none."""
    try:
        image = decoder.decode(data)
        width, height = decoder.size(image)
        if min(width, height) < min_side:
            return None, [width, height, None, None], "too_small"
        scale = 1.0 if max_side is None else min(max_side / max(width, height), 1.0)
        new = int(width * scale), int(height * scale)
        return image if new == (width, height) else decoder.resize(image, *new), [width, height, *new], None
    except Exception:
        return None, [None] * 4, "undecodable"


def _with_images(
    pages: DataFrame,
    decoder: Any,
    model_factory: Callable[[], Any],
    use: Callable[[Any, list], Any],
    found: str,
    failed: str,
    batch_size: int,
    min_side: int = 1,
    max_side: int | None = None,
) -> DataFrame:
    """``pages`` with what a model finds in each page's image, and why it finds nothing.

    ``pages`` has ``image_bytes`` and ``reason``; rows that have a reason already
    pass untouched. ``use(model, images)`` gives one answer per image, of the SQL
    type ``found``. The other columns stay, and ``width``, ``height``,
    ``new_width``, ``new_height``, ``found`` and ``reason`` are added. Pages whose
    rows are copies are handled once per task if they have a ``doc_id``; later
    copies leave no row.
    """
    ship_package()
    packed = cloudpickle.dumps(model_factory)
    kept = [f for f in pages.schema if f.name not in ("image_bytes", "reason")]
    sides = ["width", "height", "new_width", "new_height"]
    schema = StructType([*kept, *(StructField(c, IntegerType()) for c in sides), *StructType.fromDDL(f"found {found}, reason string")])
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen = _model(packed), set()
        for rb in batches:
            if "doc_id" in rb.schema.names:
                new = []
                for i, doc in enumerate(rb.column("doc_id").to_pylist()):
                    if doc not in seen:
                        seen.add(doc)
                        new.append(i)
                rb = rb.take(pa.array(new, pa.int64()))
            data, why = rb.column("image_bytes"), rb.column("reason").to_pylist()
            sizes: list[list[int | None]] = [[None] * 4 for _ in why]
            answers: list[Any] = [None] * len(why)
            todo = [i for i, reason in enumerate(why) if reason is None]
            for a, b in _batches(len(todo), batch_size):
                images = {}
                for i in todo[a:b]:
                    image, sizes[i], why[i] = _prepared(decoder, data[i].as_py(), min_side, max_side)
                    if why[i] is None:
                        images[i] = image
                for i, answer in zip(images, _each(lambda part: use(model, part), list(images.values())) if images else []):
                    answers[i], why[i] = answer, failed if answer is None else None
            made = [*([size[side] for size in sizes] for side in range(4)), answers, why]
            columns = [*(rb.column(f.name) for f in kept), *(pa.array(c, fields.field(len(kept) + i).type) for i, c in enumerate(made))]
            yield pa.RecordBatch.from_arrays(columns, schema=fields)

    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:  # a small table in few files, which all cores should share
        pages = pages.repartition(cores)
    return pages.mapInArrow(run, schema)


def _gated(raw: DataFrame, min_side: int, headers: bool) -> DataFrame:
    """``doc_id``, ``image_bytes``, the ``header`` size and the ``reason`` that is plain before decoding.

    Bytes of pages with a reason are left out.
    """
    pages = select_corpus(raw).withColumn("header", I.image_size("image_bytes") if headers else F.lit(None).cast("struct<width:int,height:int>"))
    missing = F.when(F.col("image_bytes").isNull() | (F.length("image_bytes") == 0), F.lit("no_bytes"))
    reason = I.gate_reason("image_bytes", F.col("header"), min_side) if headers else missing
    return pages.select("doc_id", "header", F.when(reason.isNull(), F.col("image_bytes")).alias("image_bytes"), reason.alias("reason"))


def _lines(recognizer: Any, images: list) -> list[list[str]]:
    return [[str(line) for line in lines or []] for lines in recognizer.recognize(images)]


def _vectors(encoder: Any, images: list) -> list[list[float]]:
    return np.asarray(encoder.encode(images)).tolist()


def ocr_pages(
    raw: DataFrame,
    decoder: Any,
    recognizer_factory: Callable[[], Any],
    batch_size: int = DEFAULT_BATCH,
    min_side: int = I.MIN_SIDE,
    max_side: int = I.MAX_SIDE,
    headers: bool = True,
) -> DataFrame:
    """One cleaned OCR text row per distinct corpus page: ``doc_id, text_ocr, reason``.

    Reasons: ``no_bytes``, ``undecodable``, ``too_small``, ``ocr_failed`` and
    ``too_short`` (cleaning left nothing), each with text ``""``; null when
    text was recognised. With ``headers`` the images are payloads that start
    with their size; without, they are image files, and the decoder tells it.
    """
    pages = _gated(raw, min_side, headers).drop("header")
    read = _with_images(pages, decoder, recognizer_factory, _lines, "array<string>", "ocr_failed", batch_size, min_side, max_side)
    text = T.clean_ocr_text(T.join_lines("found"))
    texts = read.select(
        "doc_id",
        F.when(F.col("reason").isNull(), text).otherwise(F.lit("")).alias("text_ocr"),
        F.when(F.col("reason").isNull() & (text == ""), F.lit("too_short")).otherwise(F.col("reason")).alias("reason"),
    )
    return one_per_key(texts, ["doc_id"])  # after the images are reduced to texts, so none is shuffled


def prepare_images(
    raw: DataFrame,
    decoder: Any,
    encoder_factory: Callable[[], Any] | None = None,
    batch_size: int = DEFAULT_BATCH,
    min_side: int = I.MIN_SIDE,
    max_side: int = I.MAX_SIDE,
    headers: bool = True,
) -> DataFrame:
    """Every page image decoded, gated, shrunk and handed to an encoder, one row per distinct page.

    Returns ``doc_id, width, height, new_width, new_height, reason`` and, with an
    encoder, ``features``: its vector for the prepared image. Reasons are
    ``no_bytes``, ``undecodable``, ``too_small`` and ``encode_failed``. ``headers``
    is as in :func:`ocr_pages`.
    """
    use = _vectors if encoder_factory else lambda _, images: [[]] * len(images)
    pages = _gated(raw, min_side, headers)
    done = _with_images(pages, decoder, encoder_factory or dict, use, "array<double>", "encode_failed", batch_size, min_side, max_side)
    features = [F.col("found").alias("features")] if encoder_factory else []
    old = [F.coalesce(side, f"header.{side}").alias(side) for side in ("width", "height")]
    return one_per_key(done.select("doc_id", *old, "new_width", "new_height", "reason", *features), ["doc_id"])


def pool_and_normalize(tokens: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Masked mean of token vectors (divisor at least 1e-9), then unit length (norm at least 1e-12)."""
    tokens = np.asarray(tokens, dtype=np.float64)
    m = np.asarray(mask, dtype=np.float64)[:, :, None]
    summed = (tokens * m).sum(axis=1)
    pooled = summed / np.maximum(m.sum(axis=1), 1e-9)
    norms = np.sqrt((pooled * pooled).sum(axis=1, keepdims=True))
    return (pooled / np.maximum(norms, 1e-12)).astype(np.float32)


def _with_vectors(df: DataFrame, text_col: str, encoder_factory: Callable[[], Any], max_tokens: int, batch_size: int) -> DataFrame:
    """``df`` with the ``embedding`` of a text column, which is dropped.

    Within an Arrow batch, texts of like length are encoded together, so that
    little of what the encoder works on is padding; rows keep their order.
    """
    ship_package()
    packed = cloudpickle.dumps(encoder_factory)
    schema = StructType([*(f for f in df.schema if f.name != text_col), *StructType.fromDDL("embedding array<float>")])
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _model(packed)
        for rb in batches:
            texts = rb.column(text_col).to_pylist()
            order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
            vectors: list[list[float]] = [[]] * len(texts)
            for a, b in _batches(len(texts), batch_size):
                tokens, mask = encoder.encode([texts[i] for i in order[a:b]], max_tokens)
                for i, vector in zip(order[a:b], pool_and_normalize(tokens, mask).tolist()):
                    vectors[i] = vector
            yield pa.RecordBatch.from_arrays([*(rb.column(f.name) for f in schema[:-1]), pa.array(vectors, fields.field(-1).type)], schema=fields)

    return df.mapInArrow(run, schema)


def embed_texts(
    df: DataFrame,
    id_col: str,
    text_col: str,
    encoder_factory: Callable[[], Any],
    max_chars: int = T.EMBED_MAX_CHARS,
    max_tokens: int = 128,
    batch_size: int = DEFAULT_BATCH,
    out_id: str | None = None,
) -> DataFrame:
    """``(id, text_content, embedding)`` for every row whose text is not blank.

    Blank texts are filtered before the Python stage, so the encoder runs
    once per kept row. The encoder sees the untrimmed first ``max_chars``
    characters; ``text_content`` keeps the full text.
    """
    kept = drop_blank_texts(df.select(F.col(id_col).alias(out_id or id_col), F.col(text_col).alias("text_content")), "text_content")
    staged = kept.withColumn("_input", F.substring("text_content", 1, max_chars))
    return _with_vectors(staged, "_input", encoder_factory, max_tokens, batch_size)


def embed_passages(
    df: DataFrame,
    id_col: str,
    text_col: str,
    encoder_factory: Callable[[], Any],
    passage_chars: int = T.EMBED_MAX_CHARS,
    max_tokens: int = 128,
    batch_size: int = DEFAULT_BATCH,
) -> DataFrame:
    """``(id, passage, passage_text, embedding)``: whole texts in passages of ``passage_chars`` characters.

    Passages are numbered from 1 and cover the text without overlap. Blank ones
    keep their number but have no row. In vector search a page with several
    vectors counts with its best one, so the result can serve as page vectors.
    """
    passages = F.regexp_extract_all(text_col, F.lit(f"(?s).{{1,{passage_chars}}}"), F.lit(0))
    rows = df.select(id_col, F.posexplode(passages).alias("passage", "passage_text")).withColumn("passage", F.col("passage") + 1)
    staged = drop_blank_texts(rows, "passage_text").withColumn("_input", F.col("passage_text"))
    return _with_vectors(staged, "_input", encoder_factory, max_tokens, batch_size)


def embed_page_images(
    pages: DataFrame,
    files: DataFrame,
    root: str,
    decoder: Any,
    encoder_factory: Callable[[], Any],
    batch_size: int = DEFAULT_BATCH,
    stage_path: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Whole-page image vectors, one row per page and category, plus the dropped pages.

    Each distinct page is decoded and encoded once; the vector is then joined
    back to the page's distinct ``(image_id, image_path, category_id)`` pairs.
    Returns ``(vectors, rejects)``; rejects carry ``image_id, image_path, reason``
    with reason ``no_path``, ``no_file``, ``undecodable`` or ``encode_failed``.
    With ``stage_path`` the encoder output is written there once and both
    results read it, so no page is encoded twice.
    """
    pairs = page_categories(flatten_regions(pages))
    distinct_paths = pairs.select("image_id", "image_path").distinct()
    with_path = distinct_paths.where(F.col("image_path").isNotNull() & (F.col("image_path") != ""))
    located = with_path.withColumn("path", F.concat(F.lit(root), F.col("image_path"))).join(
        files.select("path", F.col("content").alias("image_bytes")), "path", "left"
    )
    reason = F.when(F.col("image_bytes").isNull(), F.lit("no_file"))
    found = _with_images(
        located.select("image_id", "image_path", "image_bytes", reason.alias("reason")), decoder, encoder_factory, _vectors, "array<float>", "encode_failed", batch_size
    )
    encoded = found.select("image_id", "image_path", F.col("found").alias("image_embedding"), "reason")
    if stage_path is not None:
        encoded.write.mode("overwrite").parquet(stage_path)
        encoded = pages.sparkSession.read.parquet(stage_path)
    vectors = (
        encoded.where(F.col("reason").isNull())
        .join(pairs, ["image_id", "image_path"])
        .select(
            F.col("image_id").cast("string").alias("image_id"),
            "category_id",
            "image_path",
            "image_embedding",
        )
    )
    no_path = distinct_paths.where(F.col("image_path").isNull() | (F.col("image_path") == "")).select(
        "image_id", "image_path", F.lit("no_path").alias("reason")
    )
    rejects = encoded.where(F.col("reason").isNotNull()).select("image_id", "image_path", "reason").unionByName(no_path)
    return vectors, rejects


def token_vectors(
    df: DataFrame, id_col: str, text_col: str, encoder_factory: Callable[[], Any], max_tokens: int = 128, batch_size: int = DEFAULT_BATCH
) -> DataFrame:
    """``(id, tokens, mask)``: the encoder's token vectors and attention mask per text."""
    ship_package()
    packed = cloudpickle.dumps(encoder_factory)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _model(packed)
        for rb in batches:
            texts = rb.column(text_col).to_pylist()
            toks: list = []
            masks: list = []
            for a, b in _batches(len(texts), batch_size):
                t, m = encoder.encode(texts[a:b], max_tokens)
                toks.extend(np.asarray(t, dtype=np.float32).tolist())
                masks.extend(np.asarray(m, dtype=np.int32).tolist())
            yield pa.RecordBatch.from_arrays(
                [rb.column(id_col), pa.array(toks, pa.list_(pa.list_(pa.float32()))), pa.array(masks, pa.list_(pa.int32()))],
                names=[id_col, "tokens", "mask"],
            )

    return df.select(id_col, text_col).mapInArrow(run, f"{id_col} string, tokens array<array<float>>, mask array<int>")


def pooled_tokens(df: DataFrame, id_col: str, text_col: str, encoder_factory: Callable[[], Any], max_tokens: int = 128) -> DataFrame:
    """``(id, embedding)``: token vectors pooled natively under their mask (not normalised)."""
    from pagelens.functions import vectors as V

    tv = token_vectors(df, id_col, text_col, encoder_factory, max_tokens)
    return tv.select(id_col, V.masked_mean("tokens", "mask").alias("embedding"))
