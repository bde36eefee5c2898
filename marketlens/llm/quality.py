"""Score documents for quality with a linear model learned from labelled ones.

Features are hashed words, symbol runs and pairs of neighbours, with a word that
repeats the one before it seen as a repetition, whatever the word. A logistic
regression learns their weights one document at a time by follow-the-regularised-
leader, which keeps most weights at zero; a score is a sparse dot product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from marketlens.llm.shingles import mix, range_hashes
from marketlens.llm.workers import lean

HASH_BITS = 18
TRAINING_ROWS = 10_000
EPOCHS = 4
MIN_SCORE = 0.3
FOLDS = 5
CHUNK_BYTES = 1 << 20

_CLASSES = np.array([0 if c <= 32 or c == 127 else 1 if 48 <= c < 58 or 65 <= c < 91 or 97 <= c < 123 or c >= 128 else 2
                     for c in range(256)], np.uint8)
_REPEATED = np.uint64(0x5BD1E9955BD1E995)


def text_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed feature numbers of a whole text and their values, scaled to length one."""
    data = (text or "").encode()
    found, last, start = [], np.zeros(1, np.uint64), 0
    while start < len(data):
        end = len(data)
        if end - start > CHUNK_BYTES:  # cut where no word is cut
            cut = data.find(b" ", start + CHUNK_BYTES)
            end = cut if cut >= 0 else end
        part = data[start:end]
        start = end
        kinds = _CLASSES[np.frombuffer(part, np.uint8)]
        changes = np.flatnonzero(np.diff(kinds)) + 1
        starts, ends = np.concatenate([[0], changes]), np.concatenate([changes, [len(part)]])
        solid = kinds[starts] > 0
        words = np.concatenate([last, range_hashes(part, starts[solid], ends[solid])])
        if len(words) > 1:
            own = np.where(words[1:] == words[:-1], _REPEATED, words[1:])
            found += [own, mix(words[:-1] * np.uint64(3) + own)]
            last = words[-1:]
    if not found:
        return np.zeros(0, np.int32), np.zeros(0, np.float32)
    numbers, counts = np.unique((mix(np.concatenate(found)) >> np.uint64(64 - HASH_BITS)).astype(np.int32), return_counts=True)
    return numbers, (counts / math.sqrt(float(counts @ counts))).astype(np.float32)


class LeaderRegression:
    """Logistic regression by follow-the-regularised-leader with per-weight learning rates."""

    def __init__(self, size: int, rate: float = 0.5, smoothing: float = 1.0, l1: float = 0.02, l2: float = 0.1):
        self.rate, self.smoothing, self.l1, self.l2 = rate, smoothing, l1, l2
        self.sums, self.squares = np.zeros(size), np.zeros(size)

    def weights(self, numbers: np.ndarray | slice = slice(None)) -> np.ndarray:
        sums = self.sums[numbers]
        shrunk = np.sign(sums) * np.maximum(np.abs(sums) - self.l1, 0)
        return -shrunk / ((self.smoothing + np.sqrt(self.squares[numbers])) / self.rate + self.l2)

    def learn(self, numbers: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(numbers)
        gradient = (float(logistic(weights @ values)) - label) * values
        squares = self.squares[numbers]
        step = (np.sqrt(squares + gradient * gradient) - np.sqrt(squares)) / self.rate
        self.sums[numbers] += gradient - step * weights
        self.squares[numbers] = squares + gradient * gradient


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _with_bias(numbers: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.append(numbers, np.int32(1 << HASH_BITS)), np.append(values, np.float32(1))


def train_quality_model(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights learned from at most ``max_rows`` rows of ``labels`` (doc_id, quality) and their texts in ``docs``.

    Rows are taken in hash order, so the choice does not depend on how the tables
    are stored. NULL ids and labels are left out; without any label all weights are
    zero and every score is one half.
    """
    chosen = (labels.where("doc_id is not null and quality is not null")
              .select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
              .withColumn("place", F.xxhash64("doc_id", "quality")).orderBy("place", "doc_id").limit(max_rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_with_bias(*text_features(text)) for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("place"), batch.column("quality"), pa.array([x[0].tobytes() for x in found], pa.binary()),
                                   pa.array([x[1].tobytes() for x in found], pa.binary())], names=["place", "quality", "numbers", "values"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [((np.frombuffer(row["numbers"], np.int32), np.frombuffer(row["values"], np.float32)), row["quality"])
                for batch in batches for row in batch.to_pylist()]
        model = LeaderRegression((1 << HASH_BITS) + 1)
        for _ in range(EPOCHS):
            for (numbers, values), label in rows:
                model.learn(numbers, values, label)
        yield pa.record_batch([pa.array([model.weights().astype("<f4").tobytes()], pa.binary())], names=["weights"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # The chosen labels are bounded by max_rows, and so is what the one training task reads.
    trained = (texts.join(F.broadcast(chosen), "doc_id").select("place", "quality", "text")
               .mapInArrow(lean(features), "place long, quality int, numbers binary, values binary")
               .repartition(1).sortWithinPartitions("place", "numbers").mapInArrow(lean(train), "weights binary").collect())
    return np.frombuffer(trained[0]["weights"], "<f4") if trained else np.zeros((1 << HASH_BITS) + 1, np.float32)


def score_quality(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``docs`` (with a text column) as (row, score), where ``row`` holds all their columns.

    The score is the likelihood, from 0 to 1, that the text is good. It reads the
    whole text and no other column; NULL and empty texts get the score of a text
    without words.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned = model.value.astype(np.float64)
        for batch in batches:
            sums = [learned[numbers] @ values for numbers, values in map(text_features, batch.column("text").to_pylist())]
            yield pa.record_batch([batch.column("row"), pa.array(logistic(np.array(sums, float) + learned[-1]))], names=["row", "score"])

    rows = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lean(score), StructType([rows.schema["row"], StructField("score", DoubleType())]))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """One fold in five, by the checksum of the id's text, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0


def drop_low_quality(docs: DataFrame, labels: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``docs`` without the texts that score below ``min_score``; columns and all other rows stay as they are."""
    weights = train_quality_model(docs, labels.where(~held_out()))
    return score_quality(docs, weights).where(F.col("score") >= min_score).select("row.*")


def run_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones outside the held-out fold."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out())
    scored = score_quality(docs.select("doc_id", "text"), train_quality_model(docs, labels))
    return scored.select("row.doc_id", "score").select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= MIN_SCORE).cast("int").alias("predicted"))
