"""Tagging toxic words with a linear-chain conditional random field."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latelens.llm.texts import Words, mix, slices, words

WEIGHTS = 1 << 18
STEMS = (4, 6)        # lengths, in bytes, of the beginnings of a word that are features beside the word
CHAIN = 24            # words in a training chain
LANE = 256            # words read one after another while scoring; lanes are read side by side


def features(found: Words) -> np.ndarray:
    """Weight numbers of each word: one for the word itself and one for each beginning."""
    data = np.concatenate([found.data, np.zeros(max(STEMS), np.uint8)]).astype(np.uint64)
    out = [found.hash]
    for size in STEMS:
        stem = np.full(len(found.start), size, np.uint64)
        for k in range(size):
            stem = stem * np.uint64(257) + np.where(found.start + k < found.end, data[found.start + k], np.uint64(0))
        out.append(mix(stem))
    return np.stack(out, axis=1)


def _sliced_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features and text number of all words, found in slices to save memory."""
    units, rows, before = [np.empty((0, 1 + len(STEMS)), np.uint64)], [np.empty(0, np.int64)], 0
    for part in slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
        found = words(part.column("text"))
        units.append(features(found))
        rows.append(found.row + before)
        before += part.num_rows
    return np.concatenate(units), np.concatenate(rows)


def label_tokens(units: np.ndarray, row: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which words of labelled texts are toxic, told from the labels of whole texts.

    A word is toxic if it stands in a toxic text, and the word or its beginning hardly ever occurs in
    others, though it occurs after so many different words that chance can't explain it for any
    word of the texts.  Counting what stands before it, not texts, keeps passages that were copied
    many times from looking toxic.
    """
    before = np.concatenate([[0], units[:-1, 0]]).astype(np.uint64)
    bad = toxic[row]
    if bad.all() or not bad.any():
        return bad & False
    out = np.zeros(len(row), bool)
    for k in range(units.shape[1]):
        unit, place = np.unique(units[:, k], return_inverse=True)
        pairs = np.unique(mix(units[:, k] * np.uint64(31) + before) ^ bad.astype(np.uint64), return_index=True)[1]
        inside = np.bincount(place[pairs], bad[pairs], len(unit))
        outside = np.bincount(place[pairs], ~bad[pairs], len(unit))
        least = np.log(100 * len(unit)) / -np.log(bad.mean())
        out |= ((inside >= least) & (outside <= 0.02 * inside))[place]
    return out & bad


@dataclass
class Tagger:
    """Chain model with the states clean and toxic."""

    weights: np.ndarray   # one for each hashed feature, in favour of toxic
    start: np.ndarray     # log weights of the first state
    change: np.ndarray    # log weights of one state after another

    def evidence(self, units: np.ndarray) -> np.ndarray:
        return self.weights[(units % np.uint64(WEIGHTS - 1)).astype(np.int64)].sum(axis=1) + self.weights[-1]

    def marginals(self, units: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability that each word is toxic; `first` flags the first word of each text.

        Forward and backward messages are products of one small matrix for each word.  The words
        are cut into lanes: the product over each lane is found side by side, the lanes are chained,
        and a second reading gives the messages at every word.
        """
        n = len(units)
        if not n:
            return np.empty(0)
        lanes = -(-n // LANE)
        weight = np.exp(np.clip(self.evidence(units), -30, 30))
        steps = np.tile(np.eye(2), (lanes * LANE, 1, 1))
        steps[:n] = np.where(first[:, None, None], np.exp(self.start), np.exp(self.change))
        steps[:n, :, 1] *= weight[:, None]
        steps[:n] /= steps[:n].sum(axis=(1, 2), keepdims=True)
        steps = np.ascontiguousarray(steps.reshape(lanes, LANE, 2, 2).transpose(1, 2, 3, 0))

        def through(message: np.ndarray, m: np.ndarray) -> np.ndarray:
            out = np.stack([message[0] * m[0, 0] + message[1] * m[1, 0], message[0] * m[0, 1] + message[1] * m[1, 1]])
            return out / (out[0] + out[1])

        def sweep(matrices: np.ndarray) -> np.ndarray:
            """The message after each step, from the first matrix to the last."""
            whole = np.zeros((2, 2, lanes))
            whole[0, 0] = whole[1, 1] = 1
            for m in matrices:
                whole = np.stack([whole[:, 0] * m[0, 0] + whole[:, 1] * m[1, 0],
                                  whole[:, 0] * m[0, 1] + whole[:, 1] * m[1, 1]], axis=1)
                whole /= whole.sum(axis=(0, 1))
            message, at = np.array([0.5, 0.5]), np.empty((2, lanes))
            for lane in range(lanes):
                at[:, lane] = message
                message = message @ whole[:, :, lane]
                message /= message.sum()
            out = np.empty((len(matrices), 2, lanes))
            for k, m in enumerate(matrices):
                out[k] = at = through(at, m)
            return out

        forward = sweep(steps)
        # Backwards, each message has passed the matrices of all later words, but not the word's own.
        backward = sweep(steps[::-1, :, :, ::-1].transpose(0, 2, 1, 3))[::-1, :, ::-1]
        forward, backward = (x.transpose(2, 0, 1).reshape(-1, 2)[:n] for x in (forward, backward))
        backward = np.concatenate([backward[1:], [[0.5, 0.5]]])
        both = forward * backward
        return both[:, 1] / both.sum(axis=1)


def fit_tagger(units: np.ndarray, toxic: np.ndarray, epochs: int = 30) -> Tagger:
    """Fit the chain model to labelled words by gradient ascent on the likelihood of their chains.

    Chains are runs of CHAIN words: all with a toxic word, and five times as many others.
    """
    tagger = Tagger(np.zeros(WEIGHTS), np.log([0.99, 0.01]), np.log([[0.99, 0.01], [0.9, 0.1]]))
    tagger.weights[-1] = -3
    count = len(units) // CHAIN
    if not toxic.any() or not count:
        tagger.weights[-1] = -10
        return tagger
    place = (units[:count * CHAIN] % np.uint64(WEIGHTS - 1)).astype(np.int64).reshape(count, CHAIN, -1)
    truth = toxic[:count * CHAIN].reshape(count, CHAIN).astype(np.int64)
    with_toxic, others = np.flatnonzero(truth.any(axis=1)), np.flatnonzero(~truth.any(axis=1))
    deal = np.random.default_rng(3)
    picked = np.concatenate([with_toxic, deal.permutation(others)[:5 * len(with_toxic) + 100]])
    place, truth = place[picked], truth[picked]
    size = np.full(WEIGHTS, 1e-6)
    for _ in range(epochs):
        score = tagger.weights[place].sum(axis=2) + tagger.weights[-1]
        emit = np.stack([np.zeros_like(score), score], axis=2)
        change = tagger.change
        ahead = np.empty_like(emit)
        ahead[:, 0] = tagger.start + emit[:, 0]
        for k in range(1, CHAIN):
            ahead[:, k] = np.logaddexp(ahead[:, k - 1, :1] + change[0], ahead[:, k - 1, 1:] + change[1]) + emit[:, k]
        behind = np.zeros_like(emit)
        for k in range(CHAIN - 2, -1, -1):
            later = emit[:, k + 1] + behind[:, k + 1]
            behind[:, k] = np.logaddexp(change[:, 0] + later[:, :1], change[:, 1] + later[:, 1:])
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        chance = np.exp(ahead + behind - total[:, None, None])
        slope = truth - chance[:, :, 1]
        g = np.bincount(place.ravel(), np.repeat(slope.ravel(), place.shape[2]), WEIGHTS)
        g[-1] += slope.sum()
        g -= 1e-3 * tagger.weights
        size += g * g
        tagger.weights += 1.0 * g / np.sqrt(size)
        pair = np.zeros((2, 2))
        for k in range(1, CHAIN):
            joint = ahead[:, k - 1, :, None] + change + (emit[:, k] + behind[:, k])[:, None, :] - total[:, None, None]
            pair -= np.exp(joint).sum(axis=0)
            np.add.at(pair, (truth[:, k - 1], truth[:, k]), 1)
        tagger.change = np.clip(change + 0.5 * pair / (len(truth) * CHAIN) ** 0.5 / 10, -8, 2)
    return tagger


def score_toxicity(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   label_column: str = "toxic", max_labelled: int = 2_000, max_chars: int = 20_000) -> DataFrame:
    """Toxic spans and a toxicity `score` from 0 to 1 for every whole text.

    A conditional random field gives each word its probability of being toxic, in view of the whole
    text.  Words above one half are returned as `spans` (`start` and `end` in characters, and
    `probability`).  The score is the probability that at least one of them is toxic; without any,
    it is the highest probability of a word.

    Labels are 0 or 1 for whole documents.  Words are labelled from them (see label_tokens) in at
    most `max_labelled` toxic and twice as many other documents of up to `max_chars` characters,
    picked by a hash of their id, and the model is fitted to these words.  Null labels are left out;
    without toxic examples all scores are near 0.  A null or empty text scores 0.  Every row gives
    one row.
    """
    table = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    known = labels.select(F.col(id_column).alias("labelled"), F.col(label_column).cast("int").alias("label")).dropna()
    by_hash = [F.xxhash64("labelled"), F.col("labelled")]
    picked = (known.where("label = 1").orderBy(*by_hash).limit(max_labelled)
              .union(known.where("label = 0").orderBy(*by_hash).limit(2 * max_labelled)))
    sample = (table.join(F.broadcast(picked), F.col("id") == F.col("labelled"))
              .where(F.length("text") <= max_chars).select("id", "text", "label").toPandas()
              .sort_values(["id", "text", "label"], ignore_index=True))
    units, row = _sliced_features(pa.array(sample["text"], pa.string()))
    marked = label_tokens(units, row, sample["label"].to_numpy(bool)) if len(units) else np.zeros(0, bool)
    tagger = docs.sparkSession.sparkContext.broadcast(fit_tagger(units, marked))

    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])

    def tagged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = words(batch.column("text"))
            first = np.diff(found.row, prepend=-1) > 0
            chance = tagger.value.marginals(features(found), first)
            scores, spans = np.zeros(batch.num_rows), [[] for _ in range(batch.num_rows)]
            np.maximum.at(scores, found.row, chance)
            for i in np.flatnonzero(chance >= 0.5).tolist():
                row, text = found.row[i], found.data[found.bounds[found.row[i]]:found.start[i]].tobytes().decode()
                word = found.data[found.start[i]:found.end[i]].tobytes().decode()
                spans[row].append({"start": len(text), "end": len(text) + len(word), "probability": float(chance[i])})
            for row, own in enumerate(spans):
                if own:
                    scores[row] = 1 - np.prod([1 - s["probability"] for s in own])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(scores), pa.array(spans, pa.list_(span))],
                                             names=[id_column, "score", "spans"])

    return table.mapInArrow(tagged, T.StructType([
        T.StructField(id_column, table.schema["id"].dataType), T.StructField("score", T.DoubleType()),
        T.StructField("spans", T.ArrayType(T.StructType([
            T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
            T.StructField("probability", T.DoubleType())])))]))
