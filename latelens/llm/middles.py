"""Turning documents into fill-in-the-middle training examples.

A text is cut after a whole number of tokens, twice.  Where the k-th token ends is asked of a
wavelet matrix over the text's bytes, each of which belongs to one of four character classes: it
starts a character or not, and it ends a token or not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latelens.llm.texts import NOT_BLANK, slices

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"

# Bits of a character class.
STARTS_CHARACTER, ENDS_TOKEN = 2, 1


class Bits:
    """A row of bits that counts its ones before any place at once: packed, with a total for every 64."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(np.packbits(bits, bitorder="little"), np.zeros(16 - (len(bits) + 7) // 8 % 8, np.uint8))
        self.words = padded.view("<u8")
        self.before = np.cumsum(np.bitwise_count(self.words), dtype=np.int64) - np.bitwise_count(self.words)

    def ones(self, place: np.ndarray) -> np.ndarray:
        """How many of the first `place` bits are set, for each place."""
        word, rest = place >> 6, (place & 63).astype(np.uint64)
        low = self.words[word] & ((np.uint64(1) << rest) - np.uint64(1))
        return self.before[word] + np.bitwise_count(low)


class WaveletMatrix:
    """Counts each of the classes 0 to 3 in any prefix of a sequence.

    The first row holds the upper bit of every class in order.  The second holds the lower bits,
    those of the classes 0 and 1 before those of 2 and 3.
    """

    def __init__(self, classes: np.ndarray):
        upper = classes & 2 > 0
        self.upper = Bits(upper)
        self.zeros = len(classes) - int(np.count_nonzero(upper))
        self.lower = Bits(np.concatenate([classes[~upper], classes[upper]]) & 1 > 0)

    def rank(self, symbol: int, place: np.ndarray) -> np.ndarray:
        """How many of the first `place` classes are `symbol`, for each place."""
        ones = self.upper.ones(place)
        start = np.int64(self.zeros if symbol & 2 else 0)
        count = ones if symbol & 2 else place - ones
        lower = self.lower.ones(start + count) - self.lower.ones(np.array([start]))
        return lower if symbol & 1 else count - lower


def character_classes(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The class of every byte of UTF-8 texts that lie back to back between `bounds`.

    A token is a word with the white space before it; white space at the end of a text is one too.
    """
    word = NOT_BLANK[data]
    ends = np.empty(len(data), bool)
    ends[:-1] = word[:-1] & ~word[1:]
    last = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    ends[last] = True
    return ((data & 0xC0) != 0x80) * np.uint8(STARTS_CHARACTER) + ends * np.uint8(ENDS_TOKEN)


class TokenIndex:
    """Tokens and characters of many texts, counted by combining ranks of character classes."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.bounds = bounds
        self.matrix = WaveletMatrix(character_classes(data, bounds))

    def tokens(self, place: np.ndarray) -> np.ndarray:
        """Token ends among the first `place` bytes: in one-byte characters and in the last bytes of others."""
        return self.matrix.rank(STARTS_CHARACTER | ENDS_TOKEN, place) + self.matrix.rank(ENDS_TOKEN, place)

    def characters(self, place: np.ndarray) -> np.ndarray:
        return (self.matrix.rank(STARTS_CHARACTER | ENDS_TOKEN, place)
                + self.matrix.rank(STARTS_CHARACTER, place))

    def end_of(self, number: np.ndarray) -> np.ndarray:
        """The byte after the `number`-th token of each text; its start for number 0.  Bisects on ranks."""
        low, high = self.bounds[:-1].copy(), self.bounds[1:].copy()
        wanted = self.tokens(low) + number
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            short = self.tokens(middle) < wanted
            low = np.where(open_ & short, middle + 1, low)
            high = np.where(open_ & ~short, middle, high)
        return low


def _draws(key: Column, seed: int) -> list[Column]:
    """Four numbers from 0 to 2**32 - 1 that depend on the key and seed alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25)]


def fill_in_middle(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", rate: int = 50,
                   suffix_first_rate: int = 80, seed: int = 42) -> DataFrame:
    """Rearrange `rate` percent of the texts so that a model learns to fill in their middle.

    Each such text is cut into prefix, middle and suffix after whole tokens: a word with the white
    space before it, or white space at the end.  The form is `spm` for `suffix_first_rate` percent
    of them (marked suffix, prefix, middle) and else `psm` (marked prefix, suffix, middle).  Empty
    texts and those that hold a mark already stay `plain`.  All choices follow from the id and
    `seed`, so rows with one id get the same draws; a null id counts as an empty one.

    Returns the id, `n` (tokens of the text), `form`, `prefix_chars` and `middle_chars` (null if
    plain) and the new `text`, one row for every input row.  A null text counts as an empty one.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    first, second, apply, order = _draws(F.col(id_column), seed)
    marked = F.contains(text, F.lit(PREFIX)) | F.contains(text, F.lit(SUFFIX)) | F.contains(text, F.lit(MIDDLE))
    form = (F.when((text == "") | marked | (apply % 100 >= rate), PLAIN)
            .when(order % 100 < suffix_first_rate, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    table = docs.select(F.col(id_column).alias("id"), text.alias("text"), form.alias("form"),
                        first.alias("first"), second.alias("second"))

    def rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            column = batch.column("text").cast(pa.large_binary())
            bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
            raw = memoryview(column.buffers()[2] or b"")[bounds[0]:bounds[-1]]
            bounds = bounds - bounds[0]
            index = TokenIndex(np.frombuffer(raw, np.uint8), bounds)
            n = index.tokens(bounds[1:]) - index.tokens(bounds[:-1])
            draws = [batch.column(c).to_numpy() % (n + 1) for c in ("first", "second")]
            cuts = [index.end_of(np.minimum(*draws)), index.end_of(np.maximum(*draws))]
            chars = [index.characters(p) for p in (bounds[:-1], *cuts)]
            forms = batch.column("form")
            out = []
            for how, start, a, b, stop in zip(forms.to_pylist(), bounds[:-1].tolist(), *(c.tolist() for c in cuts),
                                              bounds[1:].tolist(), strict=True):
                prefix, middle, suffix = raw[start:a], raw[a:b], raw[b:stop]
                out.append(bytes(raw[start:stop]) if how == PLAIN else
                           b"".join([b"<S>", suffix, b"<P>", prefix, b"<M>", middle]) if how == SUFFIX_FIRST else
                           b"".join([b"<P>", prefix, b"<S>", suffix, b"<M>", middle]))
            plain = np.array([f == PLAIN for f in forms.to_pylist()], bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n), forms, pa.array(chars[1] - chars[0], mask=plain),
                 pa.array(chars[2] - chars[1], mask=plain), pa.array(out, pa.binary()).cast(pa.string())],
                names=[id_column, "n", "form", "prefix_chars", "middle_chars", "text"])

    out = T.StructType([
        T.StructField(id_column, table.schema["id"].dataType), T.StructField("n", T.LongType()),
        T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
        T.StructField("middle_chars", T.LongType()), T.StructField("text", T.StringType())])
    return table.mapInArrow(rearranged, out)


def original_text(text: Column, form: Column) -> Column:
    """The text that fill_in_middle() rearranged, from its result and form alone."""
    part = F.split(text, "<[PSM]>")
    return (F.when(form == PREFIX_FIRST, F.concat(part[1], part[3], part[2]))
            .when(form == SUFFIX_FIRST, F.concat(part[2], part[3], part[1])).otherwise(text))
