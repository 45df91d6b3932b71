"""Text quality by how well a text compresses with dictionaries of good and of bad text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.llm.shared import cut_lineage

#: Bytes of each dictionary, and of the pieces of text it is trained on.
DICTIONARY_BYTES, PIECE_BYTES = 1 << 16, 2000
#: Keeps the calibration's weights small where few labels decide them.
RIDGE = 1e-3


def _dictionary(texts: Sequence[bytes]) -> zstandard.ZstdCompressionDict:
    pieces = [text[i:i + PIECE_BYTES] for text in texts for i in range(0, len(text), PIECE_BYTES)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces)
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        return zstandard.ZstdCompressionDict(b"".join(pieces)[:DICTIONARY_BYTES] or b"\0" * 8, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic calibration of what they make of a text."""

    good: bytes
    bad: bytes
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        return tuple(
            zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_content_size=False, write_dict_id=False)
            for d in (self.good, self.bad))

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """Probability that each text is good."""
        return _logistic(_with_constant((features(texts, *self.compressors()) - self.center) / self.scale) @ self.weights)


def features(texts: Sequence[bytes], good: zstandard.ZstdCompressor, bad: zstandard.ZstdCompressor) -> np.ndarray:
    """Per text: the normalised difference of its two compressed sizes, and both sizes for each byte of text."""
    sizes = np.array([(len(good.compress(t)), len(bad.compress(t)), len(t) + 1) for t in texts], float).reshape(-1, 3)
    small, large, length = sizes.T
    return np.stack([(large - small) / (large + small), small / length, large / length], axis=1)


def _with_constant(x: np.ndarray) -> np.ndarray:
    return np.c_[np.ones(len(x)), x]


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_quality_model(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      label_column: str = "quality", texts_per_label: int = 4000, max_chars: int = 20_000) -> QualityModel:
    """Train the dictionaries and their calibration on documents with labels (1 good, 0 bad).

    Fits on a bounded sample: per label, the ``texts_per_label`` documents with the smallest
    hashed ids, among those of at most ``max_chars`` characters. Half of them train the
    dictionaries and the other half, which these haven't seen, the calibration. The
    calibration keeps the labels' shares in the whole table. Only ids are shuffled to
    choose the sample; its texts are then picked out during a scan.

    Rows without an id, text or label are ignored. Of rows that repeat an id, one text
    counts. Without texts of both labels there is nothing to learn, and every text scores one half.
    """
    short = documents.where(F.length(text_column) <= max_chars).select(id_column).distinct()
    usable = cut_lineage(labels.where(F.col(label_column).isin(0, 1)).select(
        id_column, F.col(label_column).alias("label")).distinct().join(short, id_column))
    share = {row[0]: row[1] for row in usable.groupBy("label").count().collect()}
    chosen = [usable.where(F.col("label") == label).orderBy(F.xxhash64(id_column), id_column).limit(texts_per_label) for label in (0, 1)]
    texts = documents.where(F.length(text_column) <= max_chars).select(id_column, text_column).join(
        F.broadcast(chosen[0].union(chosen[1])), id_column).groupBy(id_column, "label").agg(F.min(text_column).alias("text"))
    samples: dict[int, list[bytes]] = {0: [], 1: []}
    for row in texts.orderBy(F.xxhash64(id_column), id_column).collect():
        samples[row["label"]].append(row["text"].encode())
    if not samples[0] or not samples[1]:
        return QualityModel(_dictionary([]).as_bytes(), _dictionary([]).as_bytes(), np.zeros(3), np.ones(3), np.zeros(4))
    good, bad = _dictionary(samples[1][::2]), _dictionary(samples[0][::2])
    held = {label: texts[1::2] or texts for label, texts in samples.items()}
    untrained = QualityModel(good.as_bytes(), bad.as_bytes(), np.zeros(3), np.ones(3), np.zeros(4))
    x = features(held[0] + held[1], *untrained.compressors())
    label = np.repeat([0.0, 1.0], [len(held[0]), len(held[1])])
    weight = np.repeat([share[0] / len(held[0]), share[1] / len(held[1])], [len(held[0]), len(held[1])])
    weight *= len(label) / weight.sum()
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    x, weights = _with_constant((x - center) / scale), np.zeros(4)
    for _ in range(50):
        p = _logistic(x @ weights)
        curvature = x.T @ (x * (weight * p * (1 - p))[:, None]) + RIDGE * np.eye(4)
        weights = weights + np.linalg.solve(curvature, x.T @ (weight * (label - p)) - RIDGE * weights)
    return QualityModel(good.as_bytes(), bad.as_bytes(), center, scale, weights)


def quality_score(text: Column, model: QualityModel) -> Column:
    """Score from 0 to 1 for every whole text, higher for better ones; a null text counts as empty."""
    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.scores([(t.as_py() or "").encode() for t in texts[start:start + 512]])
                     for start in range(0, len(texts), 512)]
            yield pa.array(np.concatenate(parts) if parts else np.empty(0))

    return score(text)
