"""Document quality by attention over passages.

Only whole documents are labelled, but what makes one bad may fill just a part of it.  Every passage
is encoded from what its letters and words look like.  A gated attention, learnt from the document
labels alone, weighs the passages, and the weighted sum of their encodings gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.llm.tables import texts
from silt.llm.words import Hasher, Words, find_words, slices
from silt.sources.tables import read_table

PASSAGE_WORDS = 64
# The model is fitted on so many labelled documents at most, chosen by a hash of doc_id, and on so
# many passages of each, evenly spread.  Scores always use all passages.
TRAIN_DOCUMENTS, TRAIN_PASSAGES = 8000, 128
GOOD = 0.3

CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",;:", "!?", "|\t",
           "#$%&*@^~+=<>", "'\"()[]{}-_/\\`"]
BYTE_CLASS = np.full(256, len(CLASSES), np.int64)
BYTE_CLASS[:33] = len(CLASSES) + 1
for number, members in enumerate(CLASSES):
    BYTE_CLASS[list(members.encode())] = number
KINDS = len(CLASSES) + 2
FEATURES = KINDS + 4


class Passages(NamedTuple):
    features: np.ndarray
    #: Where each row's passages begin; every row has at least one.
    starts: np.ndarray


def passages(words: Words, hashes: np.ndarray, size: int = PASSAGE_WORDS) -> Passages:
    """Features of every run of ``size`` words: kinds of letters, word length, repeats and variety."""
    counts = np.diff(words.bounds)
    each = np.maximum(-(-counts // size), 1)
    starts = np.cumsum(each) - each
    features = np.zeros((each.sum(), FEATURES))
    if len(hashes):
        place = starts[words.rows] + (np.arange(len(hashes)) - words.bounds[words.rows]) // size
        lengths = words.ends - words.starts
        of_byte = np.repeat(place, lengths)
        inside = np.repeat(words.starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(len(of_byte))
        kinds = np.bincount(of_byte * KINDS + BYTE_CLASS[words.data[inside]], minlength=len(features) * KINDS)
        total = np.maximum(np.bincount(place, minlength=len(features)), 1)
        letters = np.bincount(place, lengths, len(features))
        features[:, :KINDS] = kinds.reshape(-1, KINDS) / np.maximum(letters, 1)[:, None]
        again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (place[1:] == place[:-1]))
        mixed = np.sort((place.astype(np.uint64) << np.uint64(40)) | (hashes >> np.uint64(24)))
        new = mixed[np.concatenate(([True], mixed[1:] != mixed[:-1]))] >> np.uint64(40)
        features[:, KINDS] = np.log1p(letters / total)
        features[:, KINDS + 1] = np.bincount(place[again], minlength=len(features)) / total
        features[:, KINDS + 2] = np.bincount(new.astype(np.int64), minlength=len(features)) / total
        features[:, KINDS + 3] = np.log(total) / np.log(size)
    return Passages(features, starts)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(values, -30, 30)))


class AttentionModel:
    """Gated attention over passages, fitted by Adam on whole-document labels."""

    HIDDEN, GATE = 16, 8

    def __init__(self, seed: int = 11):
        draw = np.random.default_rng(seed)
        shape = {"encode": (FEATURES, self.HIDDEN), "encode_bias": (self.HIDDEN,), "look": (self.HIDDEN, self.GATE),
                 "gate": (self.HIDDEN, self.GATE), "weigh": (self.GATE,), "out": (self.HIDDEN,), "out_bias": (1,)}
        self.weights = {name: draw.normal(0, 0 if "bias" in name else size[0] ** -0.5, size) for name, size in shape.items()}
        self.mean, self.scale = np.zeros(FEATURES), np.ones(FEATURES)

    def forward(self, features: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        w, bags = self.weights, np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(features))))
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        look, gate = np.tanh(hidden @ w["look"]), sigmoid(hidden @ w["gate"])
        energy = (look * gate) @ w["weigh"]
        share = np.exp(energy - np.maximum.reduceat(energy, starts)[bags])
        share /= np.add.reduceat(share, starts)[bags]
        pooled = np.add.reduceat(share[:, None] * hidden, starts)
        return {"bags": bags, "x": x, "hidden": hidden, "look": look, "gate": gate, "share": share, "pooled": pooled,
                "score": sigmoid(pooled @ w["out"] + w["out_bias"])}

    def gradient(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, f = self.weights, self.forward(features, starts)
        error = (f["score"] - labels) / len(labels)
        pooled = error[:, None] * w["out"]
        toward = np.einsum("ij,ij->i", f["hidden"], pooled[f["bags"]])
        energy = f["share"] * (toward - np.add.reduceat(f["share"] * toward, starts)[f["bags"]])
        product = energy[:, None] * w["weigh"]
        look = product * f["gate"] * (1 - f["look"] ** 2)
        gate = product * f["look"] * f["gate"] * (1 - f["gate"])
        hidden = f["share"][:, None] * pooled[f["bags"]] + look @ w["look"].T + gate @ w["gate"].T
        hidden *= 1 - f["hidden"] ** 2
        return {"encode": f["x"].T @ hidden, "encode_bias": hidden.sum(0), "look": f["hidden"].T @ look,
                "gate": f["hidden"].T @ gate, "weigh": (f["look"] * f["gate"]).T @ energy,
                "out": f["pooled"].T @ error, "out_bias": error.sum(keepdims=True)}

    def fit(self, features: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02) -> None:
        self.mean, self.scale = features.mean(0), features.std(0) + 0.02
        first = {name: np.zeros_like(value) for name, value in self.weights.items()}
        second = {name: np.zeros_like(value) for name, value in self.weights.items()}
        for step in range(1, steps + 1):
            for name, slope in self.gradient(features, starts, labels).items():
                slope = slope + 1e-4 * self.weights[name]
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.01 * (slope**2 - second[name])
                self.weights[name] -= rate * (first[name] / (1 - 0.9**step)) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-8)


def fit_quality(docs: DataFrame, labels: DataFrame) -> AttentionModel:
    """Fit a model on documents (``doc_id``, ``text``) with a ``quality`` of 0 or 1 in ``labels``.

    Uses ``TRAIN_DOCUMENTS`` labelled documents at most.  Without any, every score is 0.5.
    """
    chosen = (labels.dropna(subset=["doc_id", "quality"]).select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(TRAIN_DOCUMENTS))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for part in slices(batch, 1):
                words = find_words(part.column(1))
                found = passages(words, hasher(words))
                ends = np.append(found.starts[1:], len(found.features))
                rows = [found.features[start:end][::-(-(end - start) // TRAIN_PASSAGES)].tobytes() for start, end in zip(found.starts, ends)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, pa.binary())], names=["quality", "features"])

    rows = (texts(docs, "doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInArrow(encode, "quality int, features binary").toPandas())
    model = AttentionModel()
    if len(rows):
        parts = [np.frombuffer(part, np.float64).reshape(-1, FEATURES) for part in rows["features"]]
        sizes = np.array([len(part) for part in parts])
        model.fit(np.concatenate(parts), np.cumsum(sizes) - sizes, rows["quality"].to_numpy(np.float64))
    else:
        model.weights["out"][:] = 0
    return model


def quality_scores(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row.

    All passages of a text count.  A null or empty text gets the score of an empty passage.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher()
        for batch in batches:
            for part in slices(batch, 1):
                words = find_words(part.column(1))
                found = model.forward(*passages(words, hasher(words)))["score"]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], names=["doc_id", "score"])

    return texts(docs, F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels.

    The held-out fifth is chosen by a checksum of doc_id.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, folder, "documents")
    model = fit_quality(docs, read_table(spark, folder, "labels").where(~held_out))
    return quality_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
