"""Scoring document quality from random-indexing word vectors with a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latelens.llm.texts import slices, words

WORDS = 1 << 14   # word buckets
FORMS = 1 << 11   # buckets of how a word is written: capitals, and what follows it
SIZE = 32         # length of a vector
HIDDEN = 24


def _random_index() -> np.ndarray:
    """A sparse random vector of -1, 0 and 1 for each bucket; the last row stands for no neighbour."""
    deal = np.random.default_rng(17)
    table = deal.choice(np.array([-1, 0, 0, 0, 1], np.int8), (WORDS + FORMS + 1, SIZE))
    table[-1] = 0
    return table


def _units(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word bucket, form bucket, text number and repetition flag of every word of some texts."""
    found = words(column, lower=False)
    data = np.concatenate([found.data, np.zeros(3, np.uint8)]).astype(np.int64)
    capital = lambda at: (data[at] >= 0x41) & (data[at] <= 0x5A)
    form = data[found.end] * 131 + data[found.end + 1] * 7 + 2 * capital(found.start) + capital(
        np.minimum(found.start + 1, found.end - 1))
    again = np.zeros(len(found.hash), bool)
    again[1:] = (found.hash[1:] == found.hash[:-1]) & (found.row[1:] == found.row[:-1])
    return (found.hash % np.uint64(WORDS)).astype(np.int64), WORDS + form % FORMS, found.row, again


def word_vectors(docs: DataFrame) -> np.ndarray:
    """A vector for each word bucket: the sum of the random vectors of all its neighbours in all `text`s.

    Each task adds up its own share of the documents; the number of buckets bounds what a task sends
    and what the result holds.
    """
    names = [f"v{i}" for i in range(SIZE)]

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _random_index().astype(np.int16)
        total = np.zeros((SIZE, WORDS), np.int64)
        for batch in slices(batches, "text"):
            word, form, row, _ = _units(batch.column("text"))
            if not len(word):
                continue
            none = len(index) - 1
            joined = row[1:] == row[:-1]
            before, after = np.full(len(word), none), np.full(len(word), none)
            before[1:] = np.where(joined, word[:-1], none)
            after[:-1] = np.where(joined, word[1:], none)
            near = (index[before] + index[after] + index[form]).T
            for i in range(SIZE):
                total[i] += np.bincount(word, near[i], WORDS).astype(np.int64)
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(total[i, used]) for i in range(SIZE))],
                                         names=["bucket", *names])

    schema = T.StructType([T.StructField(n, T.LongType()) for n in ["bucket", *names]])
    sums = docs.select("text").mapInArrow(gathered, schema).groupBy("bucket").agg(*(F.sum(n).alias(n) for n in names))
    found = sums.toPandas()
    out = np.zeros((WORDS, SIZE), np.float32)
    out[found["bucket"]] = found[names].to_numpy(np.float64)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def pooled(column: pa.Array, vectors: np.ndarray, index: np.ndarray) -> np.ndarray:
    """One feature row for each text: mean word vector, mean form vector, repetition, spread and length."""
    word, form, row, again = _units(column)
    out = np.zeros((len(column), 2 * SIZE + 3), np.float32)
    if len(word):
        firsts = np.flatnonzero(np.diff(row, prepend=-1))
        rows, counts = row[firsts], np.diff(np.append(firsts, len(row)))[:, None]
        out[rows, :SIZE] = np.add.reduceat(vectors[word], firsts) / counts
        out[rows, SIZE:2 * SIZE] = np.add.reduceat(index[form], firsts, dtype=np.float32) / counts
        out[rows, -3] = np.add.reduceat(again, firsts, dtype=np.float32) / counts[:, 0]
        out[rows, -2] = np.linalg.norm(out[rows, :SIZE], axis=1)
        out[rows, -1] = np.log1p(counts[:, 0])
    return out


@dataclass
class Network:
    """Two layers; the score is a probability whose temperature is fitted on rows not used for the weights."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray] = field(default_factory=list)
    temperature: float = 1.0
    base: float = 0.5

    def logits(self, x: np.ndarray) -> np.ndarray:
        first, first_bias, second, second_bias = self.weights
        return np.tanh((x - self.mean) / self.scale @ first + first_bias) @ second[:, 0] + second_bias[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        if not self.weights:
            return np.full(len(x), self.base)
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, epochs: int = 40, batch: int = 256) -> Network:
    """Fit on labelled feature rows.  With one class only, every score is that class's smoothed share."""
    net = Network(x.mean(axis=0) if len(x) else np.zeros(x.shape[1]), x.std(axis=0) + 1e-3 if len(x) else np.ones(
        x.shape[1]), base=(y.sum() + 1) / (len(y) + 2))
    if len(set(y.tolist())) < 2:
        return net
    deal = np.random.default_rng(5)
    order = deal.permutation(len(y))
    held, used = order[:len(y) // 5], order[len(y) // 5:]
    net.weights = [deal.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
                   deal.normal(0, HIDDEN ** -0.5, (HIDDEN, 1)), np.zeros(1)]
    z = (x - net.mean) / net.scale
    speed, size = [np.zeros_like(w) for w in net.weights], [np.zeros_like(w) for w in net.weights]
    step = 0
    for _ in range(epochs):
        deal.shuffle(used)
        for at in range(0, len(used), batch):
            rows, step = used[at:at + batch], step + 1
            first, first_bias, second, second_bias = net.weights
            hidden = np.tanh(z[rows] @ first + first_bias)
            error = (1 / (1 + np.exp(-np.clip(hidden @ second[:, 0] + second_bias, -30, 30))) - y[rows]) / len(rows)
            back = error[:, None] * second[:, 0] * (1 - hidden ** 2)
            slopes = [z[rows].T @ back + 1e-4 * first, back.sum(axis=0), hidden.T @ error[:, None] + 1e-4 * second,
                      np.array([error.sum()])]
            for i, g in enumerate(slopes):
                speed[i] = 0.9 * speed[i] + 0.1 * g
                size[i] = 0.999 * size[i] + 0.001 * g * g
                net.weights[i] = net.weights[i] - 0.005 * speed[i] / (1 - 0.9 ** step) / (
                    np.sqrt(size[i] / (1 - 0.999 ** step)) + 1e-8)
    if len(held):
        logits = net.logits(x[held])
        loss = lambda t: np.logaddexp(0, np.where(y[held] > 0, -logits, logits) / t).mean()
        net.temperature = float(min(np.geomspace(0.5, 8, 60), key=loss))
    return net


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", max_labelled: int = 12_000,
                  labelled_column: str | None = None) -> DataFrame:
    """A quality `score` from 0 to 1 for every whole text, learned from documents labelled 0 or 1.

    Word vectors come from all documents: random indexing adds up, for each word, fixed random
    vectors of its neighbours and of how it is written.  A document is the mean of its words'
    vectors, and a two-layer network with temperature-calibrated probabilities scores it.

    The network is fitted on at most `max_labelled` labelled documents, picked by a hash of their id.
    Null labels and labels without a document are left out.  A null or empty text is scored as a text
    without words.  Every row gives one row.  Labels name documents by `labelled_column`, which is the id
    unless given.
    """
    labelled_column = labelled_column or id_column
    table = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    named = docs.select(F.col(labelled_column).alias("name"), F.col(text_column).cast("string").alias("text"))
    vectors = word_vectors(table)
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((vectors, _random_index()))
    picked = (labels.select(F.col(labelled_column).alias("labelled"), F.col(label_column).cast("double").alias("label"))
              .dropna().orderBy(F.xxhash64("labelled"), "labelled", "label").limit(max_labelled))

    def featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = pooled(batch.column("text"), *shared.value)
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(list(rows), pa.list_(pa.float32()))],
                                             names=["label", "x"])

    sample = (named.join(F.broadcast(picked), F.col("name") == F.col("labelled")).select("text", "label")
              .mapInArrow(featured, "label double, x array<float>").toPandas())
    x = np.array(sample["x"].tolist(), np.float64).reshape(-1, 2 * SIZE + 3)
    order = np.lexsort([*x.T, sample["label"]])   # the same fit however Spark deals out the rows
    network = context.broadcast(fit_network(x[order], sample["label"].to_numpy()[order]))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            scores = network.value.score(pooled(batch.column("text"), *shared.value))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores, pa.float64())],
                                             names=[id_column, "score"])

    return table.mapInArrow(scored, T.StructType([T.StructField(id_column, table.schema["id"].dataType),
                                                  T.StructField("score", T.DoubleType())]))
