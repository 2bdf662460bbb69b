"""Counting tokens with a compiled finite-state tokenizer."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latelens.llm.bpe import CACHE_WORDS, MergeTable
from latelens.llm.texts import slices

# Characters that one chunk of a text holds; chunks are read side by side.
CHUNK = 512

CLASSES = ["space", "blank", "letter", "number", "sign", "quote", "s", "r", "v", "l", "e", "end"]
STATES = ["fresh", "space", "blank", "letter", "number", "sign", "quote", "quote_r", "quote_v", "quote_l"]
# What a transition tells about where pieces begin: at this character, at the one before.
HERE, BEFORE = 1, 2


def compile_machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state and begun pieces for each character class and state.

    The machine cuts a text as byte-level BPE files do: contractions such as 's and 're, runs of
    letters, of numbers or of other signs, each with one space before it, and runs of white space
    without the last character where a word follows.
    """
    letters = {"letter", "s", "r", "v", "l", "e"}
    opened = {c: "letter" for c in letters} | {c: c for c in ("space", "blank", "number", "sign", "quote")}

    def step(state: str, c: str) -> tuple[str, int]:
        if state.startswith("quote_"):
            if (state, c) in {("quote_r", "e"), ("quote_v", "e"), ("quote_l", "l")}:
                return "fresh", 0
            after, begun = step("letter", c)   # no contraction: the letter began a word of its own
            return after, begun | BEFORE
        if c == "end":
            return "fresh", 0
        if state == "quote":
            if c == "s":
                return "fresh", 0
            if c in ("r", "v", "l"):
                return f"quote_{c}", 0
        if state in ("quote", "sign") and c in ("sign", "quote"):
            return "sign", 0
        if state == "letter" and c in letters or state == "number" == c:
            return state, 0
        if state in ("space", "blank"):
            if c in ("space", "blank"):
                return c, 0
            if state == "space":               # the space belongs to what follows
                return "sign" if c == "quote" else opened[c], BEFORE
            return opened[c], BEFORE | HERE
        return opened[c], HERE

    table = [[step(s, c) for s in STATES] for c in CLASSES]
    return (np.array([[STATES.index(after) for after, _ in row] for row in table], np.uint8),
            np.array([[begun for _, begun in row] for row in table], np.uint8))


def character_classes() -> np.ndarray:
    """The class of every Unicode character."""
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\x00" for c in range(0x110000))
    out = np.full(0x110000, CLASSES.index("sign"), np.uint8)
    for name, pattern in (("letter", r"\p{L}+"), ("number", r"\p{N}+"), ("blank", r"\s+")):
        for m in regex.finditer(pattern, every):
            out[m.start():m.end()] = CLASSES.index(name)
    for name, characters in (("space", " "), ("quote", "'"), ("s", "stmd"), ("r", "r"), ("v", "v"), ("l", "l"),
                             ("e", "e")):
        for c in characters:
            out[ord(c)] = CLASSES.index(name)
    return out


class TokenCounter:
    """A deterministic transducer over characters whose transitions carry token counts.

    Its states say where in a piece of text the reader is.  A transition that closes a piece emits
    the number of tokens the merge list makes of it; these counts are compiled as pieces occur.
    """

    def __init__(self, table: MergeTable):
        self.table = table
        self.after, self.begun = compile_machine()
        self.classes = character_classes()
        self.special = re.compile("|".join(map(re.escape, table.special))) if table.special else None
        self.known: dict[str, int] = {}

    def begins(self, classes: np.ndarray) -> np.ndarray:
        """Where pieces begin in a sequence of character classes, as flags.

        The sequence is cut into equal chunks.  Every chunk is read from all states at once, which
        gives a map from the state before it to the state after it.  Maps of neighbours compose, so
        a prefix scan finds the true state at the start of each chunk, and a second reading from
        there finds the pieces.
        """
        n = len(classes)
        chunks = -(-n // CHUNK)
        padded = np.full(chunks * CHUNK, CLASSES.index("end"), np.uint8)
        padded[:n] = classes
        steps = np.ascontiguousarray(padded.reshape(chunks, CHUNK).T).astype(np.intp) * len(STATES)
        after, begun = self.after.astype(np.intp).ravel(), self.begun.ravel()
        maps = np.repeat(np.arange(len(STATES))[:, None], chunks, axis=1)
        for row in steps:
            maps = after[row + maps]
        maps = maps.T
        reach = 1
        while reach < chunks:
            maps = np.concatenate([maps[:reach], np.take_along_axis(maps[reach:], maps[:-reach], axis=1)])
            reach *= 2
        state = np.concatenate([[0], maps[:-1, 0]])
        marks = np.empty((CHUNK, chunks), np.uint8)
        for k, row in enumerate(steps):
            at = row + state
            marks[k] = begun[at]
            state = after[at]
        marks = marks.T.ravel()
        flags = marks & HERE > 0
        flags[:-1] |= marks[1:] & BEFORE > 0
        return flags[:n]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text; strings of special tokens count as one token each."""
        extra = np.zeros(len(texts), np.int64)
        parts, owner = [], []
        for i, text in enumerate(texts):
            cut = self.special.split(text) if self.special else [text]
            extra[i] = len(cut) - 1
            parts += cut
            owner += [i] * len(cut)
        ends = np.cumsum([len(p) for p in parts], dtype=np.int64)
        line = "".join(parts)
        if not line:
            return extra
        codes = np.frombuffer(line.encode("utf-32-le"), "<u4")
        flags = self.begins(np.insert(self.classes[codes], ends, CLASSES.index("end")))
        flags = np.delete(flags, ends + np.arange(len(ends)))
        starts = np.flatnonzero(flags)
        bounds = [*starts.tolist(), len(line)]
        pieces = [line[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        counts = list(map(self.known.get, pieces))
        if None in counts:
            counts = [self._piece(p) if c is None else c for p, c in zip(pieces, counts, strict=True)]
        rows = np.asarray(owner)[np.searchsorted(ends, starts, side="right")]
        return extra + np.bincount(rows, counts, len(texts)).astype(np.int64)

    def _piece(self, piece: str) -> int:
        found = self.known.get(piece)
        if found is None:
            found = sum(1 for _ in self.table.encode(piece))
            if len(self.known) >= CACHE_WORDS:
                self.known.clear()
            if len(piece) <= 64:
                self.known[piece] = found
        return found


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every whole text under the byte-level BPE tokenizer file at `tokenizer_path`.

    Returns the id, `n_bytes` (UTF-8), `n_tokens`, and `over_limit`: whether there are more than
    `limit` tokens.  A null or empty text has none.  Every row is kept, repeated ones too.
    """
    table = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias(
        "text"))
    shared = docs.sparkSession.sparkContext.broadcast(TokenCounter(MergeTable(tokenizer_path)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            tokens = shared.value.count(texts.to_pylist())
            sizes = pa.compute.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("id"), sizes, pa.array(tokens), pa.array(tokens > limit)],
                                             names=[id_column, "n_bytes", "n_tokens", "over_limit"])

    return table.mapInArrow(counted, T.StructType([
        T.StructField(id_column, table.schema["id"].dataType), T.StructField("n_bytes", T.LongType()),
        T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())]))
