"""Text quality from compressed sizes.

Text compresses better with a dictionary of text like it. One pair of zstandard dictionaries
holds good and bad text, another pair its shape (letters reduced to runs, case and marks kept).
The differences between compressed sizes, divided by the text's size, become a probability by a
logistic curve fitted on labelled texts that are in no dictionary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.frames import slices

LETTER_CLASSES = bytes(ord("a") if chr(b).islower() and b < 128 or b >= 128 else
                       ord("A") if chr(b).isupper() else ord("0") if chr(b).isdigit() else b
                       for b in range(256))
LETTER_RUN = re.compile(rb"a{2,}")
PIECE_BYTES = 4000


def shape(text: bytes) -> bytes:
    """The text with its lower-case letters reduced to one per run."""
    return LETTER_RUN.sub(b"a", text.translate(LETTER_CLASSES))


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good text and shape, and the fitted curve's weights."""
    text: tuple[bytes, bytes]
    shape: tuple[bytes, bytes]
    weights: tuple[float, ...] = ()


@lru_cache(maxsize=4)
def _compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    out = []
    for content in dictionaries:
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(level=3)
        out.append(zstandard.ZstdCompressor(dict_data=words, level=3, write_content_size=False,
                                            write_dict_id=False))
    return out


def features(model: QualityModel, text: str) -> list[float]:
    """Size differences of text and shape, and the compressed share, over the whole text."""
    data = text.encode()
    sizes = np.zeros(4)
    compressors = _compressors(model.text) + _compressors(model.shape)
    for at in range(0, len(data), PIECE_BYTES):
        piece = data[at:at + PIECE_BYTES]
        shaped = shape(piece)
        sizes += [len(c.compress(piece if i < 2 else shaped)) for i, c in enumerate(compressors)]
    bad, good, bad_shape, good_shape = sizes
    return [(bad - good) / (len(data) + 50), (bad_shape - good_shape) / (len(data) + 50),
            (bad_shape - good_shape) / (bad_shape + good_shape + 1), good / (len(data) + 50)]


def _with_features(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and the features of every whole text."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text="text"):
            values = [features(model, t or "") for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values, pa.list_(pa.float64()))],
                ["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        measure, "doc_id long, features array<double>")


def _curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Weights of a slightly regularised logistic curve, by Newton's method."""
    w, ridge = np.zeros(x.shape[1]), 0.5 * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = (x * (weight * p * (1 - p))[:, None]).T @ x + ridge
        w += np.linalg.solve(slope, x.T @ (weight * (y - p)) - ridge @ w)
    return w


def _filled(pieces: DataFrame, text_bytes: int, shape_bytes: int) -> tuple[bytes, bytes]:
    """Different pieces in the order of their hashes, and their shapes, until both sizes are reached."""
    text, shapes = bytearray(), bytearray()
    for row in pieces.distinct().orderBy(F.xxhash64("piece"), "piece").toLocalIterator():
        piece = row["piece"].encode()
        if len(text) < text_bytes:
            text += piece
        shapes += shape(piece)
        if len(text) >= text_bytes and len(shapes) >= shape_bytes:
            break
    return bytes(text[:text_bytes]), bytes(shapes[:shape_bytes])


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 4000,
                text_bytes: int = 131_072, shape_bytes: int = 32_768) -> QualityModel | None:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1) of documents.

    At most ``per_class`` labelled documents of each class take part, chosen by a hash of their
    id. Half of them fill the dictionaries, the others fit the curve, weighted to the shares of
    all labels. Dictionaries hold ``text_bytes`` of text and ``shape_bytes`` of its shape at most, in
    pieces of up to 1,000 characters; copies of a piece count once. Without labelled documents of both classes there is no model (None).
    """
    labels = labels.select("doc_id", "quality").filter(F.col("quality").isin(0, 1))
    counts = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    order = F.xxhash64("doc_id")
    chosen = None
    for quality in (0, 1):
        part = labels.filter(F.col("quality") == quality).orderBy(order).limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    sample = (docs.select("doc_id", "text").filter(F.length("text") > 0)
              .join(F.broadcast(chosen), "doc_id"))  # at most per_class ids of each class
    for_dictionary = order.bitwiseAND(F.lit(1)) == 0
    pieces = (sample.filter(for_dictionary)
              .select("quality", F.explode(F.regexp_extract_all("text", F.lit("(?s).{1,1000}"),
                                                                F.lit(0))).alias("piece")))
    text, shapes = zip(*(_filled(pieces.filter(F.col("quality") == quality).select("piece"),
                                 text_bytes, shape_bytes) for quality in (0, 1)))
    if min(map(len, text)) < 8:
        return None
    model = QualityModel(text, shapes)
    rest = sample.filter(~for_dictionary)
    rows = _with_features(rest, model).join(F.broadcast(chosen), "doc_id").collect()
    y = np.array([r["quality"] for r in rows], float)
    if len(set(y)) < 2:
        return None
    x = np.c_[np.ones(len(rows)), np.array([r["features"] for r in rows])]
    scale = np.r_[1.0, x[:, 1:].std(0) + 1e-9]
    share = {q: counts[q] / max(1, (y == q).sum()) for q in (0, 1)}
    weight = np.where(y == 1, share[1], share[0])
    w = _curve(x / scale, y, weight / weight.mean()) / scale
    return QualityModel(model.text, model.shape, tuple(w.tolist()))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """``doc_id`` and ``score``: the probability that a whole text is good.

    Null and empty texts get the score of a text of no length. Without a model every score is
    0.5. Repeated rows are scored each; an empty table gives no rows; columns other than
    ``doc_id`` and ``text`` are left out.
    """
    if model is None:
        return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                           F.lit(0.5).alias("score"))
    intercept, *weights = model.weights
    total = sum((F.col("features")[i] * w for i, w in enumerate(weights)), F.lit(intercept))
    return _with_features(docs, model).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))


def keep_good(docs: DataFrame, model: QualityModel | None, threshold: float = 0.5) -> DataFrame:
    """The documents whose text scores ``threshold`` or more, with all their columns."""
    if model is None:
        return docs
    intercept, *weights = model.weights

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(lambda t: 1 / (1 + np.exp(-intercept - np.dot(
            weights, features(model, t or "")))))

    return docs.filter(score("text") >= threshold)
