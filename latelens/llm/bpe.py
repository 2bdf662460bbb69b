"""Byte-level BPE from a tokenizer file: merging, streaming over long words, decoding."""

from __future__ import annotations

import codecs
import json
import os
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import islice

# Words whose tokens a worker remembers; the store starts anew when it is full.
CACHE_WORDS = 400_000


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all others for U+0100 and the letters after it.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class MergeTable:
    """The merge list and vocabulary of a byte-level BPE tokenizer file.

    `lookahead` is the merge list's sufficient lookahead: how many further bytes settle where a
    token ends.  It lets `encode` read a word of any length through a window of fixed size.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            whole = json.load(file)
        model = whole["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.ending: str = model.get("end_of_word_suffix") or ""
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in reversed([*enumerate(merges)])}
        self.special = {t["content"]: t["id"] for t in whole["added_tokens"]}
        self.decoder = (whole.get("decoder") or {}).get("type")
        self.letters = {b: c for b, c in enumerate(byte_letters())}
        self.longest = max((self._length(t) for t in self.ids), default=1)
        self.lookahead = self._sufficient_lookahead(merges)

    def _length(self, token: str) -> int:
        return len(token.removesuffix(self.ending) if self.ending and token != self.ending else token)

    def _sufficient_lookahead(self, merges: list[tuple[str, str]]) -> int:
        """The longest chain of merges by which later bytes can still move a token's end.

        Whether a pair merges depends on its right part: that part, or a piece at its right edge,
        may have merged with what follows first.  Only merges of higher priority can come first,
        so going through the list in order gives the reach of each merge from those before it.
        """
        split: dict[str, tuple[int, str]] = {}           # token: rank and right part of its merge
        taken: dict[str, tuple[list[int], list[int]]] = {}  # left part: ranks, furthest reach so far

        def reach_beyond(token: str, before: int) -> int:
            ranks, reach = taken.get(token, ((), ()))
            at = bisect_left(ranks, before)
            return reach[at - 1] if at else 0

        most = 0
        for rank, (left, right) in enumerate(merges):
            beyond, edge, before = 0, right, rank
            while True:
                beyond = max(beyond, reach_beyond(edge, before))
                if edge not in split:
                    break
                before, edge = split[edge]
            need = self._length(right) + beyond
            ranks, reach = taken.setdefault(left, ([], []))
            ranks.append(rank)
            reach.append(max(need, reach[-1] if reach else 0))
            split.setdefault(left + right, (rank, right))
            most = max(most, need)
        return most

    def _merged(self, parts: list[str]) -> list[str]:
        """Merge the neighbours of highest priority, leftmost first, until none is in the list."""
        rank, never = self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(parts, parts[1:], strict=False)]
        while ranks and (best := min(ranks)) < never:
            i = ranks.index(best)
            parts[i] += parts.pop(i + 1)
            del ranks[i]
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), never)
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), never)
        return parts

    def encode(self, word: str) -> Iterable[str]:
        """The tokens of one word."""
        data = word.encode()
        if len(data) > self.lookahead:
            return self._stream(data)
        parts = [self.letters[b] for b in data]
        parts[-1] += self.ending
        return self._merged(parts)

    def _stream(self, data: bytes) -> Iterator[str]:
        """Give out each token as soon as later bytes can't change it.

        Holds a window of a few times the lookahead, whatever the length of the word.
        """
        hold = self.lookahead + self.longest
        letters = self._letters(data)
        window = list(islice(letters, 4 * hold))
        while True:
            more = list(islice(letters, 3 * hold)) if len(window) >= 4 * hold else []
            if not more:
                yield from self._merged(window)
                return
            at = 0
            for token in self._merged(list(window)):
                if at + self._length(token) > len(window) - hold:
                    break
                at += self._length(token)
                yield token
            window = window[at:] + more

    def _letters(self, data: bytes) -> Iterator[str]:
        for b in data[:-1]:
            yield self.letters[b]
        yield self.letters[data[-1]] + self.ending


class TextMachine:
    """Turns token ids back into text piece by piece, keeping only an unfinished character between calls.

    A file without a decoder joins its tokens as they stand in the vocabulary with spaces; a
    byte-level decoder gives back the bytes they stand for.
    """

    def __init__(self, table: MergeTable):
        names = {i: t for t, i in [*table.ids.items(), *table.special.items()]}
        if table.decoder == "ByteLevel":
            back = {c: b for b, c in table.letters.items()}
            special = set(table.special)
            self.pieces = {i: t.encode() if t in special else bytes(back[c] for c in t) for i, t in names.items()}
            self.between = b""
        else:
            self.pieces = {i: t.encode() for i, t in names.items()}
            self.between = b" "

    def decode(self, parts: Iterable[list[int]]) -> str:
        machine, out, between = codecs.getincrementaldecoder("utf-8")("replace"), [], b""
        piece = self.pieces.__getitem__
        for ids in parts:
            if ids:
                out.append(machine.decode(between + self.between.join(map(piece, ids))))
                between = self.between
        out.append(machine.decode(b"", final=True))
        return "".join(out)
