"""Encoding texts into token ids and back."""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latelens.llm.bpe import CACHE_WORDS, MergeTable, TextMachine
from latelens.llm.texts import slices

_WIDE = re.compile("[\U00010000-\U0010ffff]")

# Letters and digits of Unicode 16, which tokenizers know and Python's tables lack, as ranges.
NEW_LETTERS = [(0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65),
               (0x10D6F, 0x10D85), (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E),
               (0x11390, 0x113B5), (0x113B7, 0x113B7), (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0),
               (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C), (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED),
               (0x1E5F0, 0x1E5F0)]
NEW_DIGITS = [(0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79),
              (0x1CCF0, 0x1CCF9), (0x1E5F1, 0x1E5FA)]
# Capitals that Python's tables lack, as first, last, and the small letter of the first.
NEW_CAPITALS = [(0x1C89, 0x1C89, 0x1C8A), (0xA7CB, 0xA7CB, 0x264), (0xA7CC, 0xA7CC, 0xA7CD), (0xA7CE, 0xA7CE, 0xA7CF),
                (0xA7D2, 0xA7D2, 0xA7D3), (0xA7D4, 0xA7D4, 0xA7D5), (0xA7DA, 0xA7DA, 0xA7DB), (0xA7DC, 0xA7DC, 0x19B),
                (0x10D50, 0x10D65, 0x10D70), (0x16EA0, 0x16EB8, 0x16EBB)]
_SMALL = {chr(c): chr(small + c - first) for first, last, small in NEW_CAPITALS for c in range(first, last + 1)}
_CAPITAL = re.compile(f"[{''.join(_SMALL)}]")

# Ids that are decoded at once.
DECODE_IDS = 1 << 16


def word_pattern(characters: int) -> re.Pattern:
    """How a text of characters below the given code is cut into words.

    Contractions, runs of letters, single digits, and runs of other signs are words; white space is none.
    """
    def spans(kind: str, more: list[tuple[int, int]]) -> str:
        every = "".join("x" if unicodedata.category(chr(c))[0] == kind else "-" for c in range(characters))
        known = [(m.start(), m.end() - 1) for m in re.finditer("x+", every)]
        return "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in known + more)

    letters, numbers = spans("L", NEW_LETTERS), spans("N", NEW_DIGITS)
    blank = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
    return re.compile(f"[{letters}]+|'(?:[stmd]|re|ve|ll)|[{numbers}]|[^{blank}{letters}{numbers}]+")


class WordEncoder:
    """Encodes texts with a word-based BPE file: lower case, white space dropped, words end in a mark."""

    def __init__(self, table: MergeTable):
        self.table = table
        # The first pattern is faster, and does for texts without rare characters.
        self.words = word_pattern(0x10000), word_pattern(0x110000)
        self.special = re.compile("(" + "|".join(map(re.escape, table.special)) + ")") if table.special else None
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers, back to back."""
        parts = self.special.split(text) if self.special else [text]
        out = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append(array("I", [self.table.special[part]]).tobytes())
            elif part:
                # Letter by letter: a sigma at the end of a word is lowered like any other.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                if not part.isascii():
                    part = _CAPITAL.sub(lambda m: _SMALL[m[0]], part)
                found = self.words[_WIDE.search(part) is not None].findall(part)
                ids = list(map(self.known.get, found))
                if None in ids:
                    ids = [self._word(w) if x is None else x for w, x in zip(found, ids, strict=True)]
                out += ids
        return b"".join(out)

    def _word(self, word: str) -> bytes:
        found = self.known.get(word)
        if found is None:
            found = np.fromiter(map(self.table.ids.__getitem__, self.table.encode(word)), "<u4").tobytes()
            if len(self.known) >= CACHE_WORDS:
                self.known.clear()
            if len(word) <= 64:
                self.known[word] = found
        return found


def encode_texts(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token ids of every whole text with the BPE tokenizer file at `tokenizer_path`.

    Returns the id, `n_tokens`, and `ids`: 32-bit little-endian integers back to back, the form in
    which training shards are stored.  A null or empty text has no tokens; strings of special tokens
    in a text are encoded as those tokens.  Every row is kept, repeated ones too.

    The file is read once, where the job is started.  A word is encoded in a window of fixed size
    (see MergeTable), and workers remember the words they have seen, up to a fixed number.
    """
    table = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(WordEncoder(MergeTable(tokenizer_path)))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = shared.value.encode
        for batch in slices(batches, "text"):
            ids = [encode(t) if t else b"" for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=[id_column, "n_tokens", "ids"])

    return table.mapInArrow(encoded, T.StructType([T.StructField(id_column, table.schema["id"].dataType),
                                                   T.StructField("n_tokens", T.LongType()),
                                                   T.StructField("ids", T.BinaryType())]))


def decode_texts(encoded: DataFrame, tokenizer_path: str, ids_column: str = "ids",
                 into: str = "decoded") -> DataFrame:
    """Add the column `into`: the text that the tokenizer file gives back for packed token ids.

    Null ids give the empty text.  An existing column of that name is replaced.
    """
    kept = encoded.drop(into)
    names = [*kept.columns, into]
    shared = encoded.sparkSession.sparkContext.broadcast(TextMachine(MergeTable(tokenizer_path)))

    def text(packed: bytes | None) -> str:
        ids = np.frombuffer(packed or b"", "<u4")
        return shared.value.decode(ids[at:at + DECODE_IDS].tolist() for at in range(0, len(ids), DECODE_IDS))

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ids_column):
            texts = pa.array(map(text, batch.column(ids_column).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=names)

    return kept.mapInArrow(decoded, T.StructType([*kept.schema.fields, T.StructField(into, T.StringType())]))
