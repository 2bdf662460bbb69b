"""Dropping lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latelens.llm.texts import as_bytes, slices

BLANKS = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes:
    """What makes two lines the same: outer blanks and the case of A-Z don't count."""
    return line.strip(BLANKS).lower()


def _digest(key: bytes) -> bytes:
    return xxhash.xxh3_128_digest(key)


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        min_documents: int = 2, min_chars: int = 10, carry: Sequence[str] = ()) -> DataFrame:
    """Remove every line found in `min_documents` documents or more, except where it first occurs.

    Lines are compared by line_key(); keys under `min_chars` characters always stay.  A frequent
    line stays in the document with the smallest id that holds it (with all its repeats there).
    Returns the id, the remaining `text` with its lines in their old order, the line counts
    `n_lines` and `n_dropped`, and the columns named in `carry` as they were.

    A null or empty text is one empty line and comes back as an empty text.  Rows with the same id
    count as one document; a row whose id is null keeps all its lines.

    Only 128-bit hashes of lines are shuffled.  A line that stands in very many documents is
    counted by partial aggregates, and the documents that hold it are found by a join that can be
    split.  The texts move once, to meet the short list of their lines to drop.
    """
    table = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"),
                        F.struct(F.lit(None).cast("int").alias("_"), *carry).alias("carried"))
    id_type = table.schema["id"].dataType

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            digests, rows = [], []
            for i, text in enumerate(as_bytes(batch.column("text"))):
                keys = {k for line in text.split(b"\n")
                        if len(k := line_key(line)) >= min_chars and len(k.decode()) >= min_chars}
                digests += map(_digest, keys)
                rows += [i] * len(keys)
            pair = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(pair[:, 0].copy()),
                 pa.array(pair[:, 1].copy())], names=["id", "high", "low"])

    fields = [T.StructField("id", id_type), T.StructField("high", T.LongType()), T.StructField("low", T.LongType())]
    lines = table.where("id is not null").select("id", "text").mapInArrow(hashed, T.StructType(fields))
    frequent = (lines.distinct().groupBy("high", "low")
                .agg(F.count("*").alias("documents"), F.min("id").alias("keeper"))
                .where(F.col("documents") >= min_documents).select("high", "low", "keeper"))
    drops = (lines.distinct().join(frequent, ["high", "low"]).where("id != keeper")
             .groupBy("id").agg(F.collect_list(F.struct("high", "low")).alias("drop")))

    def rebuilt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts, totals, dropped = [], [], []
            for text, drop in zip(as_bytes(batch.column("text")), batch.column("drop").to_pylist(), strict=True):
                parts = text.split(b"\n")
                totals.append(len(parts))
                if drop:
                    gone = {np.array([d["high"], d["low"]], np.int64).tobytes() for d in drop}
                    parts = [p for p in parts if len(k := line_key(p)) < min_chars or _digest(k) not in gone]
                    text = b"\n".join(parts)
                dropped.append(totals[-1] - len(parts))
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()), batch.column("carried")],
                names=[id_column, "text", "n_lines", "n_dropped", "carried"])

    out = [T.StructField(id_column, id_type), T.StructField("text", T.StringType()),
           T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType()),
           table.schema["carried"]]
    left = table.join(drops, "id", "left").mapInArrow(rebuilt, T.StructType(out))
    return left.select(id_column, "text", "n_lines", "n_dropped", *(F.col("carried")[c].alias(c) for c in carry))
