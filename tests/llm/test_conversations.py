import hashlib
import itertools
import random
import re

from latelens.llm.conversations import repair_report, repaired_turns, transcript_digests

BLANKS = " \t\n\x0b\x0c\r"


def cheapest(rows):
    """Cost, edits and result of the best repair, by trying all edits of a few rows of (role, text, fault)."""
    best = None
    inserts = ["", "I", "II"]
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(f in ("blank", "duplicate") and e != "D" for e, (_, _, f) in zip(edits, rows, strict=True)):
            continue
        for added in itertools.product(inserts, repeat=len(rows) + 1):
            audit = "".join(a + e for a, e in zip(added, (*edits, ""), strict=True))
            cost = sum({"D": 4, "I": 3, "K": 0, "R": 3}[e] for e in audit)
            cost += 3 * sum(e != "D" and f == "truncated" for e, (_, _, f) in zip(edits, rows, strict=True))
            if best and (cost, audit) >= best[:2]:
                continue
            out, left = [], iter(rows)
            for e in audit:
                role, text, _ = (None, "", None) if e == "I" else next(left)
                if e != "D":
                    # An edited turn takes the only role that can make the whole legal.
                    due = "assistant" if out and out[-1][0][:1] == "u" else "user"
                    out.append((role if e == "K" else due, text))
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in out)):
                best = cost, audit, out
    return best


def by_definition(rows):
    """Expected report and digest for the rows (turn, role, text) of one conversation."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    seen, marked = set(), []
    for _, role, text in rows:
        end = text.rstrip(BLANKS)[-1:]
        fault = ("blank" if not text.strip(BLANKS) else "duplicate" if (role, text) in seen
                 else "truncated" if end not in ".!?" else None)
        seen.add((role, text))
        marked.append((role, text, fault))
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    cost, audit, out = cheapest(marked)
    text = "\n".join(f"{r}:{x}" for r, x in out)
    faults = [f for *_, f in marked]
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256(text.encode()).hexdigest())


def test_cheapest_edits_of_made_up_conversations(spark):
    deal = random.Random(5)
    roles = ["user", "user", "assistant", "assistant", "system", "tool", None, "unknown"]
    texts = ["Hello there.", "Why?", "Cut off in the mid", "  ", None, "Yes! \n", "Ein Satz ohne Ende …", "A.", "B."]
    talks = {i: [(deal.choice([None, *range(9)]), deal.choice(roles), deal.choice(texts))
                 for _ in range(deal.randint(1, 5))] for i in range(400)}
    talks[None] = [(0, "user", "No id."), (1, "assistant", "None.")]
    rows = [(i, t, r, x, 1, 2) for i, talk in talks.items() for t, r, x in talk]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int, fault int")
    df = df.repartition(5)
    report = repair_report(df)
    digests = {r[0]: r[1] for r in transcript_digests(repaired_turns(df, report)).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    got = {r[0]: (*r[1:], digests.get(r[0], empty)) for r in report.collect()}
    assert got.keys() == talks.keys()
    for i, talk in talks.items():
        assert got[i] == by_definition(talk), talk


def test_a_long_conversation(spark):
    # Made-up turns; every tenth is missing, so that roles clash.
    rows = [(7, t, "assistant" if t % 2 else "user", f"turn {t}.") for t in range(30_000) if t % 10]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    report = repair_report(df)
    r = report.first()
    assert (r["gaps"], r["blank"], r["duplicate"], r["truncated"]) == (2999, 0, 0, 0)
    turns = repaired_turns(df, report).collect()
    assert [t["place"] for t in turns] == list(range(len(turns)))
    assert re.fullmatch("(ua)+", "".join(t["role"][0] for t in turns))
    assert r["cost"] == 3 * r["audit"].count("I") + 4 * r["audit"].count("D") + 3 * r["audit"].count("R")


def test_empty_table(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(none).collect() == []
    assert transcript_digests(repaired_turns(none, repair_report(none))).collect() == []
