"""Repairing conversations so that roles follow a grammar: an optional system turn, then user and assistant in turn.

The rows of a conversation are parsed by a generalised LR parser that may also delete a row, give
it another role or insert an empty one, each at a cost.  All parses in progress share one
graph-structured stack.  Where two of them reach the same stack top only the better one goes on:
the cheaper, or at equal cost the one whose edits spell the smaller text.

Costs are kept relative to the cheapest parse, and one that can't catch up any more is given up.
So few different sets of tops exist; a step from one set to the next is worked out once and then
looked up, and a row adds one small number to what the parser remembers of a conversation.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from latelens.llm.texts import slices

USER, ASSISTANT = "user", "assistant"
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 4, 3, 3, 3

# LR states of the role grammar
#   talk: nothing | pairs | s pairs      pairs: pair | pairs pair      pair: u a
# At the start, after s, after the u of a pair, and after pairs with and without s before them.
START, SYSTEM, HALF, PAIRS, SYSTEM_PAIRS = range(5)
SHIFT = {(START, "s"): SYSTEM, **{(state, "u"): HALF for state in (START, SYSTEM, PAIRS, SYSTEM_PAIRS)}}
# State to push over the uncovered one when `u a` is reduced; pairs absorb another pair.
GOTO = {START: PAIRS, SYSTEM: SYSTEM_PAIRS}
# Inserted turns that complete a conversation from each stack top.
MISSING = {START: 0, SYSTEM: 2, HALF: 1, PAIRS: 0, SYSTEM_PAIRS: 0}
# From the cheapest parse, any other one's stack top can be reached or made up for at this cost.
CATCH_UP = DELETE_COST + INSERT_COST

Stack = tuple[int, ...]


def shift(stack: Stack, role: str) -> Stack | None:
    """The stack after a turn of `role` (its initial) and all reductions; None if the grammar forbids it."""
    if role == "a" and stack[-1] == HALF:
        below = stack[:-1]
        return (*below, GOTO[below[-1]]) if below[-1] in GOTO else below
    state = SHIFT.get((stack[-1], role))
    return None if state is None else (*stack, state)


def wanted(stack: Stack) -> str:
    """The role, other than s, that may come next."""
    return "a" if stack[-1] == HALF else "u"


def moves(stack: Stack, role: str, truncated: bool) -> Iterator[tuple[int, str, Stack]]:
    """Ways to use up a row of text: their cost, edits and resulting stack."""
    extra = TRUNCATED_COST * truncated
    inserted = shift(stack, wanted(stack))
    for before, cost, start in ("", 0, stack), (INSERT, INSERT_COST, inserted):
        if kept := shift(start, role):
            yield cost + extra, before + KEEP, kept
        yield cost + REROLE_COST + extra, before + REROLE, shift(start, wanted(start))


class Parser:
    """Steps between sets of parses.  A set lists (stack, cost over the cheapest) in the order of their edits.

    All parses of a set have used up the same rows and end with one, so none of their edit texts
    begins another; the order of two of them never changes by what follows.
    """

    def __init__(self) -> None:
        self.sets: list[tuple[tuple[Stack, int], ...]] = [(((START,), 0),)]
        self.numbers = {self.sets[0]: 0}
        self.links: list[tuple[tuple[int, str], ...]] = []
        self.steps: dict[tuple, tuple[int, int, int]] = {}

    def step(self, number: int, role: str, must_go: bool, truncated: bool) -> tuple[int, int, int]:
        """The next set, what it adds to the cheapest cost, and the number of its links to the set before."""
        key = number, role, must_go, truncated
        if key not in self.steps:
            tops: dict[int, tuple] = {}
            for at, (stack, cost) in enumerate(self.sets[number]):
                found = [(DELETE_COST, DELETE, stack)]
                if not must_go:
                    found += moves(stack, role, truncated)
                for more, edits, after in found:
                    parse = cost + more, at, edits, after
                    tops[after[-1]] = min(tops.get(after[-1], parse), parse)
            least = min(cost for cost, *_ in tops.values())
            kept = sorted((at, edits, after, cost - least) for cost, at, edits, after in tops.values()
                          if cost <= least + CATCH_UP)
            reached = tuple((after, cost) for _, _, after, cost in kept)
            if reached not in self.numbers:
                self.numbers[reached] = len(self.sets)
                self.sets.append(reached)
            self.links.append(tuple((at, edits) for at, edits, _, _ in kept))
            self.steps[key] = self.numbers[reached], least, len(self.links) - 1
        return self.steps[key]

    def best(self, number: int, cost: int, links: array) -> tuple[int, str]:
        """Cost and edits of the best complete parse, following the links back to the start."""
        more, at, end = min((over + INSERT_COST * MISSING[stack[-1]], at, INSERT * MISSING[stack[-1]])
                            for at, (stack, over) in enumerate(self.sets[number]))
        edits = [end]
        for link in reversed(links):
            at, text = self.links[link][at]
            edits.append(text)
        return cost + more, "".join(reversed(edits))


ORDER = ("turn", "role", "head", "digest")
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reports on conversations whose rows arrive together and in order."""
    parser = Parser()
    legal = {"su", "ua", "au"}
    reports: list[tuple] = []
    current = None

    def report() -> tuple:
        cost, audit = parser.best(number, total, links)
        gaps = 0 if low is None else last - low + 1 - turns
        return current[0], gaps, *counts, illegal, cost, audit

    names = ("id", *COUNTS, "audit")
    for batch in batches:
        schema = pa.schema([("id", batch.schema.field("id").type), *((c, pa.int64()) for c in COUNTS),
                            ("audit", pa.string())])
        for key, turn, role, fault in zip(*(batch.column(c).to_pylist() for c in ("id", "turn", "initial", "fault")),
                                          strict=True):
            if current is None or key != current[0]:
                if current is not None:
                    reports.append(report())
                current = (key,)
                number = total = illegal = turns = 0
                counts, links, before, low, last = [0, 0, 0], array("I"), None, None, None
            if turn is not None and turn != last:
                low, last, turns = turn if low is None else low, turn, turns + 1
            if fault:
                counts[fault - 1] += 1
            illegal += before is not None and before + role not in legal
            before = role
            number, more, link = parser.step(number, role, 0 < fault < 3, fault == 3)
            total += more
            links.append(link)
        if reports:
            yield pa.RecordBatch.from_pylist([dict(zip(names, r, strict=True)) for r in reports], schema)
            reports = []
    if current is not None:
        yield pa.RecordBatch.from_pylist([dict(zip(names, report(), strict=True))], schema)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repaired turns, from conversations that each begin with a row holding their edits."""
    audit, at, place, stack = "", 0, 0, (START,)
    for batch in slices(batches, "text"):
        ids = batch.column("id")
        rows, places, roles, texts = [], [], [], []

        def turn(row: int, role: str, text: str, initial: str) -> None:
            nonlocal place, stack
            rows.append(row)
            places.append(place)
            roles.append(role)
            texts.append(text)
            place, stack = place + 1, shift(stack, initial)

        def insert(row: int) -> None:
            nonlocal at
            while at < len(audit) and audit[at] == INSERT:
                initial = wanted(stack)
                turn(row, USER if initial == "u" else ASSISTANT, "", initial)
                at += 1

        for row, (edits, role, text) in enumerate(zip(*(
                batch.column(c).to_pylist() for c in ("audit", "role", "text")), strict=True)):
            if edits is not None:
                audit, at, place, stack = edits, 0, 0, (START,)
            else:
                edit = audit[at]
                at += 1
                if edit == KEEP:
                    turn(row, role, text, role[:1])
                elif edit == REROLE:
                    initial = wanted(stack)
                    turn(row, USER if initial == "u" else ASSISTANT, text, initial)
            insert(row)
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(rows, pa.int64())), pa.array(places, pa.int64()), pa.array(roles, pa.string()),
             pa.array(texts, pa.string())], names=["id", "place", "role", "text"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the turns of each conversation, which arrive together and in order."""
    current, digest = None, None
    for batch in batches:
        done = []
        for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "role", "text")), strict=True):
            if current is None or key != current[0]:
                if current is not None:
                    done.append((current[0], digest.hexdigest()))
                current, digest = (key,), hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        kind = batch.schema.field("id").type
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], kind), pa.array([d for _, d in done])],
                                             names=["id", "digest"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current[0]], kind), pa.array([digest.hexdigest()])],
                                         names=["id", "digest"])


def _rows(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    return turns.select(F.col(id_column).alias("id"), F.col(turn_column).cast("long").alias("turn"),
                        F.coalesce(F.col(role_column).cast("string"), F.lit("")).alias("role"), text.alias("text"),
                        F.substring(text, 1, 40).alias("head"), F.md5(text).alias("digest"))


def repair_report(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                  role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Faults of every conversation and the cheapest edits that mend it.

    Rows go by turn, those without one first; rows of one turn go by role, then text.  Returns the id,
    `gaps` (missing turn numbers between the first and last), the rows that are `blank`, else a
    `duplicate` of an earlier one, else `truncated` (don't end with `.`, `!` or `?`), `illegal`
    (neighbours whose roles may not follow each other), `cost`, and `audit`: the edits in order.

    Edits: K keeps a row for 0, R makes it user or assistant for 3, D deletes it for 4 and I inserts
    an empty user or assistant turn for 3.  Blank rows and duplicates must be deleted; a truncated
    row that stays costs 3 more.  Among equally cheap edits the least text wins.  Roles count by
    their first letter.  A null role or text counts as empty; rows with a null id are one conversation.

    Only roles, faults and turn numbers are shuffled here, and the parser holds a few bytes for each row.
    """
    rows = _rows(turns, id_column, turn_column, role_column, text_column)
    blank = ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    whole = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    small = rows.select("id", *ORDER, F.substring("role", 1, 1).alias("initial"), blank.alias("blank"),
                        whole.alias("whole")).repartition("id")
    # Everything below sorts within the partitions just made, without moving a row again.
    nth = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy("turn"))
    fault = (F.when(F.col("blank"), 1).when(nth > 1, 2).when(~F.col("whole"), 3).otherwise(0))
    id_type = T.StructField("id", small.schema["id"].dataType)
    out = T.StructType([id_type, *(T.StructField(c, T.LongType()) for c in COUNTS), T.StructField("audit", T.StringType())])
    return (small.withColumn("fault", fault).sortWithinPartitions("id", *ORDER)
            .select("id", "turn", "initial", "fault").mapInArrow(_parse, out)
            .select(F.col("id").alias(id_column), *COUNTS, "audit"))


def repaired_turns(turns: DataFrame, report: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                   role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The turns left and inserted by the edits in `report`: id, `place` from 0, `role` and `text`.

    The turns of a conversation come in order and in one partition.  They stream past its edits, so a
    conversation may be longer than memory.
    """
    edits = report.select(F.col(id_column).alias("id"), "audit")
    rows = _rows(turns, id_column, turn_column, role_column, text_column)
    both = edits.unionByName(rows, allowMissingColumns=True).repartition("id")
    # The edits of a conversation come before its rows.
    ordered = both.sortWithinPartitions("id", F.col("audit").isNull(), *ORDER).select("id", "audit", "role", "text")
    out = T.StructType([T.StructField("id", both.schema["id"].dataType), T.StructField("place", T.LongType()),
                        T.StructField("role", T.StringType()), T.StructField("text", T.StringType())])
    return ordered.mapInArrow(_apply, out).withColumnRenamed("id", id_column)


def transcript_digests(repaired: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """`repaired_sha256` of each conversation in the result of repaired_turns(): `role:text` lines, newline-joined."""
    kind = repaired.schema[id_column].dataType
    found = repaired.select(F.col(id_column).alias("id"), "role", "text").mapInArrow(
        _digest, T.StructType([T.StructField("id", kind), T.StructField("digest", T.StringType())]))
    return found.select(F.col("id").alias(id_column), F.col("digest").alias("repaired_sha256"))
