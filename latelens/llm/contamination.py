"""Finding benchmark items that leaked into training documents."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from latelens.llm.texts import slices, words

_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")

# Benchmark text that is held in memory at once; a larger benchmark is searched block by block.
BLOCK_BYTES = 8 << 20


def word_runs(text: bytes, size: int) -> set[bytes]:
    """The distinct runs of `size` words of a text that is already in lower case."""
    found = _WORD.findall(text)
    return {b" ".join(found[i:i + size]) for i in range(len(found) - size + 1)}


def sketch_size(n: int, containment: float) -> int:
    """How many of an item's `n` shingles a document can't all miss if it holds the given share of them."""
    return n - math.ceil(containment * n - 1e-9) + 1


class ItemIndex:
    """MinHash sketches of a block of benchmark items, partitioned by item size.

    An item with n shingles is sketched by its k smallest shingle hashes.  k depends on n alone, so
    items of one size form a partition with a common sketch size: the smallest one that every
    document holding enough of such an item must hit.
    """

    def __init__(self, items: list[tuple[object, str]], size: int, containment: float):
        self.size, self.containment = size, containment
        column = pa.array([text for _, text in items], pa.string())
        found = words(column)
        hashes, rows = found.shingles(size)
        cuts = np.searchsorted(rows, np.arange(len(items) + 1))
        raw = found.data.tobytes()
        self.ids = [key for key, _ in items]
        self.runs = [word_runs(raw[a:b], size) for a, b in zip(found.bounds[:-1], found.bounds[1:], strict=True)]
        keys, owners = [], []
        for i in range(len(items)):
            own = np.unique(hashes[cuts[i]:cuts[i + 1]])
            if len(own):
                own = own[:sketch_size(len(own), containment)]
                keys.append(own)
                owners.append(np.full(len(own), i))
        self.keys = np.concatenate(keys) if keys else np.empty(0, np.uint64)
        self.owners = np.concatenate(owners) if owners else np.empty(0, np.int64)
        order = np.argsort(self.keys, kind="stable")
        self.keys, self.owners = self.keys[order], self.owners[order]
        bits = max(10, int(len(self.keys) * 16).bit_length())
        self.mask = np.uint64((1 << bits) - 1)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[self.keys & self.mask] = True

    def search(self, column: pa.Array) -> list[tuple[int, int, int]]:
        """Text number, item number and shared shingles of each text that holds enough of an item."""
        found = words(column)
        hashes, rows = found.shingles(self.size)
        maybe = np.flatnonzero(self.seen[hashes & self.mask])
        hashes, rows = hashes[maybe], rows[maybe]
        low, high = np.searchsorted(self.keys, hashes), np.searchsorted(self.keys, hashes, side="right")
        per_text: dict[int, set[int]] = {}
        for row, a, b in zip(rows[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist(),
                             strict=True):
            per_text.setdefault(row, set()).update(self.owners[a:b].tolist())
        hits = []
        for row, items in per_text.items():
            runs = word_runs(found.data[found.bounds[row]:found.bounds[row + 1]].tobytes(), self.size)
            for item in sorted(items):
                shared = len(self.runs[item] & runs)
                if shared >= self.containment * len(self.runs[item]) - 1e-9:
                    hits.append((row, item, shared))
        return hits


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       item_column: str = "item_id", item_text_column: str = "text", shingle_words: int = 5,
                       containment: float = 0.8) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds at least the share `containment`.

    The share is taken over the item's distinct runs of `shingle_words` words, without regard to
    case or punctuation.  A short item is found inside a document of any length: each document's
    shingles are looked up in size-partitioned MinHash sketches of the items (see ItemIndex), which
    can't miss a pair, and each candidate is verified with the words themselves.

    Returns one row per pair: the document's id, the item's id, `n_shingles` of the item, `n_found`
    of them in the document, and `containment`.  Items of fewer words than a shingle, and null or
    empty texts on either side, match nothing.  Repeated benchmark rows count once; repeated
    documents are reported each.

    The benchmark is a stated query set: it is sketched and broadcast in blocks of bounded size,
    and the documents are scanned once for each block, without a shuffle.
    """
    table = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    items = (benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).cast("string").alias("text"))
             .where("length(text) > 0").distinct())
    schema = T.StructType([T.StructField(id_column, table.schema["id"].dataType),
                           T.StructField(item_column, items.schema["item"].dataType),
                           T.StructField("n_shingles", T.LongType()), T.StructField("n_found", T.LongType()),
                           T.StructField("containment", T.DoubleType())])
    item_type = to_arrow_type(items.schema["item"].dataType)
    context = docs.sparkSession.sparkContext

    def scan(block: list[tuple[object, str]]) -> DataFrame:
        index = context.broadcast(ItemIndex(block, shingle_words, containment))

        def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = index.value
            for batch in slices(batches, "text"):
                hits = known.search(batch.column("text"))
                totals = [len(known.runs[item]) for _, item, _ in hits]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array([row for row, _, _ in hits], pa.int64())),
                     pa.array([known.ids[item] for _, item, _ in hits], item_type),
                     pa.array(totals, pa.int64()), pa.array([n for _, _, n in hits], pa.int64()),
                     pa.array([n / t for (_, _, n), t in zip(hits, totals, strict=True)], pa.float64())],
                    names=schema.names)

        return table.mapInArrow(found, schema)

    results, block, held = [], [], 0
    for row in items.toLocalIterator():
        block.append((row["item"], row["text"]))
        held += len(row["text"])
        if held >= BLOCK_BYTES:
            results.append(scan(block))
            block, held = [], 0
    if block:
        results.append(scan(block))
    if not results:
        return docs.sparkSession.createDataFrame([], schema)
    out = results[0]
    for more in results[1:]:
        out = out.union(more)
    return out
