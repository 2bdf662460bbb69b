"""Removing long passages that stand in a collection more than once.

Seed and extend.  Every window of `min_words` words has one anchor: the run of SEED_WORDS words
inside it with the smallest hash.  Equal windows have equal anchors, so a repeat can only be found
at an anchor that occurs twice.  Windows that share an anchor form a stretch of text around it.

Two occurrences of an anchor are first extended both ways over their whole stretches: if these
agree, all their windows are repeats.  Where they differ, as at the ends of a repeated passage, each
anchor is extended window by window.  Repeats that touch join up to maximal ones.  Occurrences are
counted, never paired, so a passage that stands in a million documents costs a million rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latelens.llm.texts import NOT_BLANK, SLICE_BYTES, as_bytes, mix, slices, words
from latelens.session import materialize

SEED_WORDS = 8
# Keys over which copies of one text are dealt.
COPY_SLOTS = 256

_BLANK = re.compile(rb"[ \t-\r]")
# Odd multipliers of two independent hashes.
FACTORS = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
SPANS = pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))


def pieces(text: bytes, overlap: int, size: int = SLICE_BYTES) -> Iterator[tuple[int, bytes]]:
    """Cut a text between words into pieces of about `size` bytes, each with the number of its first word.

    A piece repeats the last `overlap` words of the one before, so every run of `overlap` + 1 words
    lies within one piece.
    """
    first, at, reach = 0, 0, size
    while at + reach < len(text) and (blank := _BLANK.search(text, at + reach)):
        head, *repeated = text[at:blank.start()].rsplit(None, overlap) or [b""]
        if not head or len(repeated) < overlap:
            reach *= 2
            continue
        yield first, text[at:blank.start()]
        first, at, reach = first + len(head.split()), at + len(head), size
    yield first, text[at:]


def _hash(h: np.ndarray, start: np.ndarray, stop: np.ndarray, factor: int) -> np.ndarray:
    """A 64-bit hash for each run of words from `start` up to `stop`."""
    def powers(base: int) -> np.ndarray:
        out = np.full(len(h) + 1, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    total = np.zeros(len(h) + 1, np.uint64)
    np.cumsum(h * powers(factor)[:-1], out=total[1:])
    # Shifted back to where the run starts, equal runs have equal sums.
    run = (total[stop] - total[start]) * powers(pow(factor, -1, 1 << 64))[start]
    return mix(run ^ (stop - start).astype(np.uint64)).view(np.int64)


def _stretches(h: np.ndarray, row: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and anchor hash of every stretch of windows with one anchor."""
    if len(h) < min_words:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    size = min(SEED_WORDS, min_words)
    seeds = np.zeros(len(h) - size + 1, np.uint64)
    for k in range(size):
        seeds = seeds * np.uint64(FACTORS[0]) + h[k:k + len(seeds)]
    seeds = mix(seeds)
    window = np.arange(len(h) - min_words + 1)
    whole = row[window] == row[window + min_words - 1]
    anchor = window + sliding_window_view(seeds, min_words - size + 1).argmin(axis=1)
    breaks = (anchor[1:] != anchor[:-1]) | ~whole[1:] | ~whole[:-1]
    first = np.flatnonzero(whole & np.append(True, breaks))
    last = np.flatnonzero(whole & np.append(breaks, True))
    return first, last - first + 1, seeds[anchor[first]].view(np.int64)


def _worked(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[tuple]:
    """For bounded parts of each batch: the batch, its words, each word's row in it and number in its text."""
    for batch in slices(batches, "text"):
        cut = [(i, first, part) for i, text in enumerate(as_bytes(batch.column("text")))
               for first, part in pieces(text, overlap)]
        at = 0
        while at < len(cut):
            stop, size = at + 1, len(cut[at][2])
            while stop < len(cut) and size + len(cut[stop][2]) <= SLICE_BYTES:
                size += len(cut[stop][2])
                stop += 1
            rows, first, parts = zip(*cut[at:stop], strict=True)
            found = words(pa.array(parts, pa.binary()).cast(pa.string()), False, NOT_BLANK)
            counts = found.counts()
            number = np.arange(len(found.hash)) + np.repeat(np.array(first) - np.cumsum(counts) + counts, counts)
            yield batch, found, np.array(rows)[found.row], number
            at = stop


def _find_stretches(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch, found, row, number in _worked(batches, min_words - 1):
        start, n, anchor = _stretches(found.hash, found.row, min_words)
        kind = _hash(found.hash, start, start + n + min_words - 1, FACTORS[1])
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(row[start])), pa.array(anchor), pa.array(kind),
             pa.array(number[start]), pa.array(n)], names=["key", "anchor", "kind", "start", "windows"])


def _find_windows(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """The windows of those stretches whose first windows are listed in `wanted`."""
    for batch, found, row, number in _worked(batches, min_words - 1):
        start, n, _ = _stretches(found.hash, found.row, min_words)
        wanted = pc.fill_null(batch.column("wanted"), [])
        # Row and number in one value, to look up all stretches at once.
        listed = np.repeat(np.arange(len(wanted)), pc.list_value_length(wanted).to_numpy()) << 40
        asked = np.isin((row[start] << 40) + number[start], listed + wanted.flatten().to_numpy())
        start, n = start[asked], n[asked]
        start = np.repeat(start - np.cumsum(n) + n, n) + np.arange(n.sum())
        yield pa.RecordBatch.from_arrays(
            [batch.column("key").take(pa.array(row[start])), pa.array(number[start]),
             *(pa.array(_hash(found.hash, start, start + min_words, f)) for f in FACTORS)],
            names=["key", "start", "high", "low"])


def _longs(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.LongType()) for n in names]


def _shared_stretches(texts: DataFrame, min_words: int) -> tuple[DataFrame, DataFrame]:
    """Stretches of windows whose anchors occur twice, and the different kinds of stretches among them.

    The first has `key`, `start` (number of the stretch's first word) and `windows`; the second has
    how often each kind occurs (`n`), where it stands once (`at`) and whether its anchor has others (`mixed`).
    """
    key = T.StructField("key", texts.schema["key"].dataType)
    stretches = texts.select("key", "text").mapInArrow(
        partial(_find_stretches, min_words=min_words), T.StructType([key, *_longs("anchor", "kind", "start", "windows")]))
    seeds = stretches.groupBy("anchor").agg(F.count("*").alias("n"), F.min("kind").alias("a"), F.max("kind").alias("b"))
    seeds = materialize(seeds.where("n > 1").select("anchor", (F.col("a") != F.col("b")).alias("mixed")))
    shared = materialize(stretches.join(seeds, "anchor"))
    return shared, materialize(shared.groupBy("anchor", "kind", "mixed").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start")).alias("at")))


def _repeated_runs(texts: DataFrame, min_words: int) -> DataFrame:
    """Columns `key` and `runs`: runs of windows (`start`, `windows`) in `texts` that stand elsewhere too."""
    shared, kinds = _shared_stretches(texts, min_words)
    whole = shared.join(kinds.where("n > 1").select("anchor", "kind"), ["anchor", "kind"], "left_semi")

    # One stretch of each kind stands for all of them.
    ends = kinds.where("mixed").groupBy("at.key").agg(F.collect_set("at.start").alias("wanted"))
    # Joined like the texts that the runs are for, so that Spark moves the texts only once.
    windows = texts.join(ends, "key", "left").mapInArrow(
        partial(_find_windows, min_words=min_words),
        T.StructType([T.StructField("key", texts.schema["key"].dataType), *_longs("start", "high", "low")]))
    again = windows.groupBy("high", "low").agg(F.count("*").alias("n")).where("n > 1").select("high", "low")
    single = windows.join(again, ["high", "low"], "left_semi").select("key", "start", F.lit(1).cast("long"))
    return whole.select("key", "start", "windows").union(single).distinct().groupBy("key").agg(
        F.collect_list(F.struct("start", "windows")).alias("runs"))


def _spans(runs: list[dict] | None, min_words: int) -> list[tuple[int, int]]:
    """First word and word after the last of each maximal repeat, from runs of windows."""
    out: list[tuple[int, int]] = []
    for start, windows in sorted((m["start"], m["windows"]) for m in runs or ()):
        stop = start + windows + min_words - 1
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(stop, out[-1][1])
        else:
            out.append((start, stop))
    return out


def _without(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The words outside of all spans, joined by spaces, and the number of all words."""
    kept, total, at = [], 0, 0
    for first, part in pieces(text, 0):
        found = part.split()
        total = first + len(found)
        left, here = [], first
        while at < len(spans) and spans[at][0] < total:
            left += found[here - first:max(spans[at][0] - first, here - first)]
            here = min(spans[at][1], total)
            if spans[at][1] > total:
                break
            at += 1
        left += found[here - first:]
        if left:
            kept.append(b" ".join(left))
    return b" ".join(kept), total


def drop_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           min_words: int = 35) -> DataFrame:
    """Remove every word that lies in a run of `min_words` words which stands elsewhere too.

    Elsewhere may be in the same document.  All occurrences go, the first included.  Words are
    separated by white space and compared as they are.  Every input row gives one row: the id, the
    remaining `text` (words joined by one space), the counts `n_words` and `n_removed`, and
    `repeats`, the maximal repeated passages as numbers of their first word and of the word after
    their last.

    A null or empty text has no words and comes back empty.  Ids may be null or repeated: a row's
    text alone decides what is removed from it.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    # Equal keys mean equal texts.  Copies of one text are dealt over many keys, to share out the work on them.
    slot = F.lpad(F.pmod(F.xxhash64(id_column), F.lit(COPY_SLOTS)).cast("string"), 3, "0")
    table = docs.select(F.col(id_column).alias("id"), text.alias("text"),
                        F.unhex(F.md5(F.concat(text, slot))).alias("key"))

    def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            spans = [_spans(m, min_words) for m in batch.column("runs").to_pylist()]
            left = [_without(t, s) for t, s in zip(as_bytes(batch.column("text")), spans, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([t for t, _ in left], pa.binary()).cast(pa.string()),
                 pa.array([n for _, n in left], pa.int64()),
                 pa.array([sum(b - a for a, b in s) for s in spans], pa.int64()),
                 pa.array([[{"first": a, "end": b} for a, b in s] for s in spans], SPANS)],
                names=[id_column, "text", "n_words", "n_removed", "repeats"])

    spans_type = T.ArrayType(T.StructType(_longs("first", "end")))
    out = [T.StructField(id_column, table.schema["id"].dataType), T.StructField("text", T.StringType()),
           *_longs("n_words", "n_removed"), T.StructField("repeats", spans_type)]
    return table.join(_repeated_runs(table, min_words), "key", "left").select("id", "text", "runs").mapInArrow(rebuilt, T.StructType(out))
